"""Test incident clustering, hotspots, k-means and sampling against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from civiclake.functions.geo import has_coordinates, on_globe
from civiclake.gold.tables import drop_null_districts
from civiclake.operators import components
from civiclake.snapshot import silver_rows
from civiclake.spatial import centres, incidents, queries, regions
from tests.support import (
    assert_matches_sql,
    brute_force_components,
    iso_timestamp,
    record,
    silver,
    values,
)

# Test coordinates are in units of 1/16 of the distance and time thresholds for linking reports.
STEPS = 16


def report_at(key, y, x, t, complaint_type="Crater"):
    return record(
        f"{key:04}",
        complaint_type=complaint_type,
        latitude=repr(y / STEPS / 2048),
        longitude=repr(x / STEPS / 2048),
        created_date=iso_timestamp(hours=1 + 3 * t / STEPS),
    )


def brute_force_incidents(points):
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
        if a[3] == b[3] and all(abs(p - q) <= STEPS for p, q in zip(a[:3], b[:3]))
    ]
    return [
        (f"{members[0]:04}", len(members)) for members in brute_force_components(edges)
    ]


def detected_incidents(spark, points):
    silver_df = silver(
        spark, [report_at(key, *point) for key, point in enumerate(points)]
    )
    return values(incidents.incident_clusters(silver_df), "first_key", "report_count")


def test_incident_clusters_match_brute_force_on_random_points(spark):
    rng = random.Random(1)
    points = [(*rng.choices(range(-90, 90), k=3), rng.choice("ab")) for _ in range(800)]
    assert detected_incidents(spark, points) == brute_force_incidents(points)


def test_links_cells_connected_only_by_interior_points(spark, either_scale):
    """Two cells share a corner, with reports on parallel planes about one link threshold apart."""
    rng, points = random.Random(1), []
    for case in range(60):
        direction = rng.choices([-1, 1], k=3)
        for cell in (0, 1):
            offset_sum = 22 + cell * rng.choice([-1, 0, 1])
            for _ in range(7):
                y, x = rng.choices(range(5, 11), k=2)
                offsets = y, x, offset_sum - y - x
                coords = [
                    (cell * STEPS + offset) * sign
                    for offset, sign in zip(offsets, direction)
                ]
                points.append((*coords, f"case {case}"))
    expected = brute_force_incidents(points)
    assert {size for _, size in expected} == {7, 14}
    assert detected_incidents(spark, points) == expected


@pytest.mark.parametrize("name", ["duplicate_incident_clusters", "hotspot_regions"])
def test_distributed_connected_components_match_sql(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(components, "IN_MEMORY_EDGES", 0)
    actual = getattr(queries, name)(spark, data_dirs["awkward"]).toArrow()
    assert actual.num_rows
    assert_matches_sql(actual, data_dirs["awkward"], name)


def test_duplicates_of_one_request_do_not_form_an_incident(spark):
    silver_df = silver(spark, [report_at(1, 0, 0, 0)] * 50 + [report_at(1, 999, 0, 0)])
    assert incidents.incident_clusters(silver_df).count() == 0


def test_long_diagonal_of_hotspot_cells_forms_one_region(spark):
    def cell_record(y, x):
        return record(latitude=repr(y / 128), longitude=repr(x / 128))

    hot_records = [cell_record(step, -step) for step in range(-150, 150)] + [
        cell_record(0, 5)
    ]
    below_threshold = [cell_record(0, x) for x in range(1, 5)]
    regions_df = regions.hotspot_regions(
        silver(
            spark, [*hot_records, *hot_records, cell_record(7, -7), *below_threshold]
        )
    )
    assert values(regions_df) == [
        ("Crater", -150, 150, 300, 601, 3),
        ("Crater", 0, 5, 1, 2, 2),
    ]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_demand_centres_match_reference_k_means(spark, data_dirs, data):
    geolocated_df = silver_rows(spark, data_dirs[data]).where(on_globe())
    points_pdf = (
        geolocated_df.select("council_district", "latitude", "longitude")
        .toArrow()
        .to_pandas()
    )
    points = points_pdf[["latitude", "longitude"]].to_numpy()
    initial_centres = points_pdf.groupby("council_district").mean()
    expected = initial_centres.to_numpy().copy()
    for _ in range(10):
        assignments = ((points[:, None] - expected) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            expected[cluster] = points[assignments == cluster].mean(axis=0)

    actual = np.array(values(queries.demand_centres(spark, data_dirs[data])))
    assert list(actual[:, 0]) == list(initial_centres.index)
    assert actual[:, 1:3] == pytest.approx(expected, abs=1e-9)
    assert list(actual[:, 3]) == list(np.bincount(assignments, minlength=len(expected)))


def test_cluster_left_empty_by_tie_break_keeps_its_centre(spark):
    records = [
        record(council_district=n, latitude="1", longitude="2")
        for n in ("8", "7", None)
    ]
    centres_df = centres.demand_centres(silver(spark, records), iterations=2)
    assert values(centres_df) == [(7, 1.0, 2.0, 3), (8, 1.0, 2.0, 0)]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_point_sample_is_representative_of_each_district(spark, data_dirs, data):
    sample_df = queries.map_point_sample(spark, data_dirs[data])
    geolocated_df = drop_null_districts(silver_rows(spark, data_dirs[data])).where(
        has_coordinates()
    )
    columns = sample_df.columns[:-2]
    assert not Counter(values(sample_df, *columns)) - Counter(
        values(geolocated_df, *columns)
    )
    samples_by_district = sample_df.toArrow().to_pandas().groupby("council_district")
    for district, population in (
        geolocated_df.select(columns).toArrow().to_pandas().groupby("council_district")
    ):
        sample = samples_by_district.get_group(district)
        assert len(sample) == min(200, len(population))
        assert sample.weight.sum() == pytest.approx(len(population))
        assert sample.is_closed.mean() == pytest.approx(
            population.is_closed.mean(), abs=0.1
        )
        median_date = population.created_date.median()
        share_before_median = (population.created_date < median_date).mean()
        assert (sample.created_date < median_date).mean() == pytest.approx(
            share_before_median, abs=0.1
        )

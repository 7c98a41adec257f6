"""Test Gold tables against hand-computed results, and test versioned publishing."""

import json
import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civiclake.gold import tables
from civiclake.gold.versions import VersionedTable
from civiclake.silver.build import build_silver
from civiclake.silver.merge import merge_refetches
from tests.support import (
    closed_record,
    iso_timestamp,
    raw,
    record,
    refetches,
    silver,
    values,
)


def district(district_id, opened=0, closed=0):
    fields = {"council_district": str(district_id)}
    return [record(**fields)] * opened + [closed_record(**fields)] * closed


def test_district_performance_computes_mean_median_and_top_board(spark):
    board_by_hours = {1: "02 AREA", 2: "02 AREA", 3: "01 AREA", 10: "01 AREA"}
    records = [
        closed_record(hours=hours, council_district="1", community_board=board)
        for hours, board in board_by_hours.items()
    ]
    records += [
        *district(1, opened=1),
        closed_record(1, 0.125, council_district="2"),
        record(),
    ]
    assert values(tables.district_performance(silver(spark, records))) == [
        (1, 5, 4, 4.0, 2.5, "01 AREA"),
        (2, 1, 1, 0.12, 0.12, None),
    ]


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        (district(1, 2, 3), [(0.6667, 0.6667, True)]),
        (
            district(1, 2) + district(2, 1, 2),
            [(0.5, 1.5, False), (float("inf"), 1.5, True)],
        ),
        (district(1, 2) + [closed_record()], [(float("inf"), None, False)]),
    ],
)
def test_bottleneck_flags(spark, records, expected):
    flags_df = tables.bottleneck_analysis(silver(spark, records))
    assert (
        values(flags_df, "open_to_closed_ratio", "citywide_ratio", "exceeds_citywide")
        == expected
    )


def test_request_closed_exactly_at_due_date_meets_sla(spark):
    due_date = iso_timestamp(hours=1)
    records = [
        closed_record(1, 1, due_date=due_date),
        closed_record(2, 1.001, due_date=due_date),
    ]
    records += [
        closed_record(3),
        closed_record(4, due_date=due_date, status="Pending", agency="BINS"),
    ]
    compliance_df = tables.sla_compliance(silver(spark, records))
    assert values(compliance_df) == [("ROAD", "Unknown", 2, 1, 50.0)]


def test_tied_zip_codes_share_a_rank(spark):
    volumes = dict(zip("abcdefg", [9, 9, 8, 7, 6, 5, 4]))
    records = [
        record(incident_zip=code)
        for code, volume in volumes.items()
        for _ in range(volume)
    ]
    assert values(tables.hotspot_zips(silver(spark, records)), "rank") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_geo_density_top_complaint_includes_rows_without_coordinates(spark):
    geocoded_record = record(
        council_district="1", latitude="1", longitude="2", complaint_type="Lamp"
    )
    density_df = tables.geo_density(
        silver(spark, [geocoded_record, *district(1, 2), *district(2, 1)])
    )
    assert values(density_df) == [(1, 1, 1.0, 2.0, None, 0, "Crater", 0.0, None)]


def test_readers_see_only_committed_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert [table.publish(spark.range(size)) for size in (1, 2)] == [1, 2]
    with pytest.raises(PySparkException):
        table.publish(spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    table.stage(spark.range(9))
    assert values(table.history()) == [(1, False, 0), (2, True, 0), (2, True, 1)]
    assert table.publish(spark.range(3)) == 3
    assert (table.read().count(), table.read(1).count()) == (3, 1)

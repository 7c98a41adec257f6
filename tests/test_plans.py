"""Test the physical plan properties required to run at scale."""

import re
import subprocess
import sys
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from civiclake.bronze.ingest import ingest_feed
from civiclake.catalog import discover_queries
from civiclake.dashboard.filters import FilterSet, FilterSets
from civiclake.quality.profiles import column_profile
from civiclake.schemas import SOURCE_FIELDS
from civiclake.session import SHUFFLE_PARTITIONS_KEY, overridden, shuffle_partitions
from civiclake.silver.build import build_silver
from civiclake.silver.merge import merge_refetches
from civiclake.silver.table import SilverTable
from civiclake.silver.versions import field_changes
from civiclake.snapshot import AS_OF, INGEST_CUTOFF, silver_rows
from civiclake.sources import scratch
from civiclake.sources.feeds import TableFeed
from civiclake.sources.http_feed import HttpFeed
from civiclake.sources.tables import REQUEST_REFETCHES, SERVICE_REQUESTS
from civiclake.spatial.maps import Viewport, viewport_requests
from tests.support import (
    data_files,
    iso_timestamp,
    executed_plan,
    raw,
    record,
    refetches,
    rows_read_and_written,
    scratch_entries,
    capture_stage_metrics,
    values,
    version,
)

SINGLE_PASS_QUERIES = [
    "g2_complaint_distribution",
    "g5_bottleneck_analysis",
    "g8_channel_mix_by_district",
    "daily_series",
    "channel_matrix",
    "filtered_hourly_heatmap",
    "category_value_counts",
    "weekly_trends",
    "peak_demand_days",
    "district_complaint_lift",
    "channel_adoption_gaps",
    "daily_backlog",
    "map_point_sample",
    "bronze_field_drift",
    "bronze_page_overlaps",
    "bronze_page_profile",
]


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_query_scans_once_without_python_udfs_or_cross_joins(spark, data_dirs, name):
    plan = executed_plan(discover_queries()[name](spark, data_dirs["small"]))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") <= 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_cleaning_avoids_shuffle_and_prunes_unused_columns(spark, data_dirs):
    df = silver_rows(spark, data_dirs["small"]).filter("latitude BETWEEN 1 AND 50")
    plan = executed_plan(df.select("latitude"))
    assert "Exchange" not in plan
    assert (
        "ReadSchema: struct<unique_key:string,created_date:string,latitude:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(unique_key)]" in plan
    assert (plan.count("regexp_extract_all"), plan.count("RLIKE")) == (1, 1)


def test_date_range_filters_prune_partitions(spark, tmp_path):
    records = [
        record(created_date=iso_timestamp(days=day), latitude="1", longitude="1")
        for day in range(4)
    ]
    build_silver(raw(spark, records), str(tmp_path), AS_OF)
    days = date(2026, 4, 2), date(2026, 4, 3)
    df = viewport_requests(spark, str(tmp_path), Viewport(1, 2, 0, 1), *days)
    assert len(df.inputFiles()) == df.count() == 2
    assert "GreaterThanOrEqual(latitude,1.0)" in executed_plan(df)

    filters = FilterSets.of(
        spark, *[FilterSet(date_from=day, date_to=day) for day in days]
    )
    plan = executed_plan(filters.by_all(SilverTable(spark, str(tmp_path)).read()))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2026-04-02", plan)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    single_day_df = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("unique_key"), F.lit(iso_timestamp()).alias("created_date")
    )
    with overridden(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000):
        manifest = build_silver(single_day_df, str(tmp_path), AS_OF)
    assert (manifest["partition_count"], manifest["output_record_count"]) == (1, 20_000)
    assert len(data_files(tmp_path)) == 4


def test_profiling_memory_per_task_stays_bounded_as_cardinality_grows(spark):
    def measure_task_memory(count):
        keys_df = spark.range(0, count, 1, count // 250_000).select(
            F.xxhash64("id").alias("key")
        )

        def run_profile():
            assert values(column_profile(keys_df), "row_count", "distinct_count") == [
                (count, count)
            ]

        stages = capture_stage_metrics(spark, run_profile)
        return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)

    with overridden(spark, SHUFFLE_PARTITIONS_KEY, 2):
        assert measure_task_memory(8_000_000) < 1.5 * measure_task_memory(2_000_000)
        assert shuffle_partitions(spark) == 2


def test_workers_can_unpickle_feed_without_package_installed(tmp_path):
    # The URL and token are dummy values.
    pickled_feed = cloudpickle.dumps(HttpFeed("https://feed.invalid", "made-up-token"))
    script = "import pickle, sys; sys.modules['civiclake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_feed, cwd=tmp_path, check=True
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = scratch_entries(spark)
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3 and scratch_entries(spark) > before
    assert scratch_entries(spark) == before
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file.startswith(f"{checkpoint_dir.as_uri()}/")


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("g1_district_performance", 2),
        ("g3_agency_efficiency", 2),
        ("g11_geo_density", 1),
    ],
)
def test_gold_query_has_expected_scan_count(spark, data_dirs, name, scans):
    request_count = SERVICE_REQUESTS.read(spark, data_dirs["medium"]).count()
    query = discover_queries()[name]
    rows_read, _ = rows_read_and_written(
        spark, lambda: query(spark, data_dirs["medium"]).toArrow()
    )
    assert round(rows_read / request_count) == scans


def generate_requests(spark, count=60_000):
    """Generate raw records spread evenly over 30 days, with keys in date order."""
    day = F.floor(F.col("id") * 30 / count).cast("int")
    row_id = F.col("id")
    return spark.range(count).select(
        F.format_string("%06d", row_id).alias("unique_key"),
        F.format_string("2026-04-%02dT%02d:00", day + 1, row_id % 3).alias(
            "created_date"
        ),
        F.format_string("2026-05-01T%02d:00", row_id % 7).alias("closed_date"),
        (row_id % 5).alias("council_district"),
        (row_id % 4).alias("incident_zip"),
    )


def test_ingest_scans_feed_twice_and_writes_only_pages(spark, tmp_path):
    feed = TableFeed(scratch.materialize(generate_requests(spark)), "export")
    ingest = partial(ingest_feed, spark, feed, str(tmp_path), INGEST_CUTOFF, 7_000)
    assert [
        round(count / 60_000, 1) for count in rows_read_and_written(spark, ingest)
    ] == [2, 1]


@pytest.mark.parametrize("per_minute", [5, 150])
def test_ingest_shuffles_each_record_once(spark, tmp_path, per_minute):
    minutes = F.floor(F.col("id") / per_minute).cast("int")
    created_at = F.lit(iso_timestamp()).cast("timestamp_ntz") + F.make_dt_interval(
        mins=minutes
    )
    raw_df = spark.range(60_000).select(
        F.format_string("%06d", "id").alias("unique_key"),
        created_at.cast("string").alias("created_date"),
    )
    feed = TableFeed(raw_df, "export")
    ingest = partial(ingest_feed, spark, feed, str(tmp_path), INGEST_CUTOFF, 7_000)
    rows_shuffled = sum(
        stage.shuffleWriteRecords() for stage in capture_stage_metrics(spark, ingest)
    )
    assert round(rows_shuffled / 60_000, 1) == 1


def test_single_record_merge_io_scales_with_partition_size(spark, tmp_path):
    build_silver(generate_requests(spark), str(tmp_path), AS_OF)
    batch_df = refetches(spark, [version(1, 6, record("000007"))])
    merge = partial(merge_refetches, batch_df, str(tmp_path), AS_OF)
    rows_read, rows_written = rows_read_and_written(spark, merge)
    assert round(rows_read / 2_000) <= 3 and round(rows_written / 2_000) == 1


def shuffle_write_bytes(spark, query):
    """Return the total shuffle bytes written while building and running a query."""
    stages = capture_stage_metrics(spark, lambda: query().toArrow())
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_field_changes_shuffles_each_payload_once(spark, data_dirs):
    refetches_df = REQUEST_REFETCHES.read(spark, data_dirs["medium"])
    baseline_bytes = shuffle_write_bytes(
        spark, partial(refetches_df.repartition, "unique_key")
    )
    assert (
        shuffle_write_bytes(spark, partial(field_changes, refetches_df))
        < 1.1 * baseline_bytes
    )


def test_field_changes_deduplicates_redeliveries_before_shuffle(spark):
    versions_df = refetches(
        spark, [version(1, 6, record()), version(2, 12, record(status="Closed"))]
    )
    duplicates_df = scratch.materialize(
        spark.range(30_000).crossJoin(F.broadcast(versions_df)).drop("id")
    )

    def check_changes():
        assert values(field_changes(duplicates_df), "old_value", "new_value") == [
            ("Open", "Closed")
        ]

    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in capture_stage_metrics(spark, check_changes)
        )
        < 600
    )


def test_deduplication_does_not_shuffle_label_strings(spark, data_dirs):
    requests_df = silver_rows(spark, data_dirs["medium"]).select(*SOURCE_FIELDS)
    unencoded_bytes = shuffle_write_bytes(
        spark, partial(requests_df.repartition, "unique_key")
    )
    query = partial(
        discover_queries()["silver_deduplicate"], spark, data_dirs["medium"]
    )
    assert shuffle_write_bytes(spark, query) < 0.7 * unencoded_bytes
    rows_read, _ = rows_read_and_written(spark, lambda: query().toArrow())
    assert round(rows_read / requests_df.count()) == 2

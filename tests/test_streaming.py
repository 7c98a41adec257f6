"""Test that streaming jobs match batch results regardless of arrival order, restarts or replays."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from civiclake.schemas import DAY
from civiclake.silver.cleaning import clean_requests
from civiclake.silver.merge import merge_refetches
from civiclake.silver.table import SilverTable
from civiclake.snapshot import AS_OF, silver_rows
from civiclake.sources import files, tables
from civiclake.sources.tables import BRONZE_FILES, REQUEST_REFETCHES, SERVICE_REQUESTS
from civiclake.streaming import keyed_table
from civiclake.streaming.pages import PageArrivals
from civiclake.streaming.refetches import (
    DistrictBottlenecks,
    OverdueAlerts,
    RequestState,
)
from civiclake.streaming.replay import read_parquet_stream, table_as_stream
from civiclake.streaming.requests import (
    AddressBursts,
    DailyTrends,
    RollingDemand,
    SilverAppend,
)
from tests.support import (
    assert_matches_sql,
    make_input_df,
    iso_timestamp,
    record,
    refetches,
    rows_read_and_written,
    scratch_entries,
    values,
    version,
)

JOBS = {
    "stream_silver_append": (SilverAppend, SERVICE_REQUESTS),
    "stream_daily_trends": (DailyTrends, SERVICE_REQUESTS),
    "stream_rolling_demand": (RollingDemand, SERVICE_REQUESTS),
    "stream_address_bursts": (AddressBursts, SERVICE_REQUESTS),
    "stream_page_arrivals": (PageArrivals, BRONZE_FILES),
    "stream_request_state": (RequestState, REQUEST_REFETCHES),
    "stream_district_bottlenecks": (DistrictBottlenecks, REQUEST_REFETCHES),
    "stream_overdue_alerts": (OverdueAlerts, REQUEST_REFETCHES),
}


def run_micro_batch(job, table, rows):
    """Write the rows as one micro-batch, process all pending input and return the job's result."""
    landing_dir = f"{job.folder}/landing"
    make_input_df(job.spark, table, rows).coalesce(1).write.mode("append").parquet(
        landing_dir
    )
    return job.catch_up(
        read_parquet_stream(job.spark, landing_dir, table.schema, files_per_batch=1)
    )


def test_late_report_merges_two_bursts(spark, tmp_path):
    def make_reports(*hours):
        return [
            record(created_date=iso_timestamp(hours=hour), incident_address="1 Row")
            for hour in hours
        ]

    job = AddressBursts(spark, str(tmp_path), AS_OF)
    bursts_df = run_micro_batch(
        job, SERVICE_REQUESTS, make_reports(0, 0, 1, 13, 14, 15, 21.001)
    )
    assert values(bursts_df, "report_count") == [3, 3]
    assert values(
        run_micro_batch(job, SERVICE_REQUESTS, make_reports(7)), "report_count"
    ) == [7]


def test_alert_fires_on_event_time_and_is_retracted_by_late_closure(
    spark, tmp_path, either_scale
):
    job = OverdueAlerts(spark, str(tmp_path), AS_OF)
    due_date = iso_timestamp(AS_OF, hours=10)
    open_versions = [
        version(refetch_id, 6, record("a", due_date=due_date))
        for refetch_id in range(10, 20)
    ]
    assert values(run_micro_batch(job, REQUEST_REFETCHES, open_versions)) == []
    alerts_df = run_micro_batch(job, REQUEST_REFETCHES, [version(2, 12, record("b"))])
    assert values(alerts_df, "refetch_id", "alert_at", "still_overdue") == [
        (19, AS_OF + timedelta(hours=10), True)
    ]
    closed_version = version(3, 9, record("a", due_date=due_date, status="Closed"))
    assert values(run_micro_batch(job, REQUEST_REFETCHES, [closed_version])) == []


def test_district_is_dropped_when_its_last_request_is_reassigned(
    spark, data_dirs, tmp_path
):
    job = DistrictBottlenecks(
        spark, str(tmp_path), AS_OF, silver_rows(spark, data_dirs["empty"])
    )
    for refetch_id, hours, district, expected in (
        (1, 6, 1, 1),
        (2, 18, 2, 2),
        (3, 12, 3, 2),
    ):
        refetch = version(refetch_id, hours, record(council_district=str(district)))
        counts_df = run_micro_batch(job, REQUEST_REFETCHES, [refetch])
        assert values(counts_df, "council_district", "open_volume") == [(expected, 1)]


def test_keyed_table_compacts_and_ignores_uncommitted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    schema = "key string, value int"
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["key"], schema)
    for batch_id, key in enumerate("abbc"):
        table.upsert(tables.local_table(spark, [(key, batch_id)], schema), batch_id)
    assert values(table.read()) == [("a", 0), ("b", 2), ("c", 3)]
    assert values(table.read(before=2)) == [("a", 0), ("b", 1)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    (tmp_path / "batch=3" / "_SUCCESS").unlink()
    assert values(table.read()) == [("a", 0), ("b", 2)]


def test_compaction_merges_a_bounded_range_of_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["key"], "key int")
    for batch_id in range(8):
        table.upsert(tables.local_table(spark, [(batch_id,)], "key int"), batch_id)
    assert values(table.read(), "key") == list(range(8))
    assert {file.split("/")[-2][-1] for file in table.read().inputFiles()} == {
        "4",
        "6",
        "7",
    }
    assert values(spark.read.parquet(f"{tmp_path}/batch=6"), "key") == [5, 6]


@pytest.mark.parametrize("job_class", [DistrictBottlenecks, OverdueAlerts])
def test_micro_batch_cost_does_not_grow_with_history(
    spark, data_dirs, tmp_path, job_class
):
    extra_args = (
        [silver_rows(spark, data_dirs["small"])]
        if job_class is DistrictBottlenecks
        else []
    )
    job = job_class(spark, str(tmp_path), AS_OF, *extra_args)
    costs = []

    def process_available():
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/in", REQUEST_REFETCHES.schema, files_per_batch=1
        )
        job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    for hour in range(7):
        versions = [version(hour * 200 + key, hour, record(key)) for key in range(200)]
        batch_df = make_input_df(spark, REQUEST_REFETCHES, versions).fillna(
            {"council_district": "1"}
        )
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        costs.append(
            (
                rows_read_and_written(spark, process_available),
                len(scratch_entries(spark)),
            )
        )
    assert len(set(costs[1:])) == 1 and 200 <= costs[-1][0][0] < 300


def test_file_sink_silver_table_uses_metadata_log_and_rejects_merges(spark, tmp_path):
    table = SilverTable(spark, f"{tmp_path}/silver")
    make_input_df(spark, SERVICE_REQUESTS, [record(1)]).write.parquet(f"{tmp_path}/in")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/in", SERVICE_REQUESTS.schema, files_per_batch=9
    )
    writer = (
        clean_requests(stream_df, AS_OF)
        .writeStream.partitionBy(DAY)
        .trigger(availableNow=True)
    )
    writer.start(
        table.folder, checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    # Simulate a failed write that left an orphan file not listed in the sink's metadata log.
    (committed_file,) = tmp_path.glob("silver/*/part-*")
    committed_file.with_name("part-unlisted.parquet").write_bytes(
        committed_file.read_bytes()
    )

    assert table.read().count() == table.read(table.days()).count() == 1
    with pytest.raises(FileExistsError):
        merge_refetches(
            refetches(spark, [version(1, 6, record(1))]), table.folder, AS_OF
        )


def test_append_retry_after_partial_publish_is_idempotent(spark, tmp_path, monkeypatch):
    job = SilverAppend(spark, str(tmp_path), AS_OF)
    remaining_moves = [files.move]
    records = [record(day, created_date=iso_timestamp(days=day)) for day in range(3)]
    run_micro_batch(job, SERVICE_REQUESTS, records[:2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move", lambda *paths: remaining_moves.pop()(*paths))
        run_micro_batch(job, SERVICE_REQUESTS, records)
    assert values(run_micro_batch(job, SERVICE_REQUESTS, []), "unique_key") == [
        "0",
        "0",
        "1",
        "1",
        "2",
    ]


def test_replay_splits_table_into_multiple_micro_batches(spark, data_dirs, tmp_path):
    batch_sizes = []
    stream_df = table_as_stream(
        spark, data_dirs["small"], SERVICE_REQUESTS, ["unique_key"]
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == SERVICE_REQUESTS.read(spark, data_dirs["small"]).count()

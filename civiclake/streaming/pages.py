"""Streaming job that monitors files arriving in Bronze."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.bronze.audits import page_files
from civiclake.functions.json_pages import page_record_count
from civiclake.functions.measures import sum_or_zero
from civiclake.streaming.job import StreamJob
from civiclake.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class PageArrivals(StreamJob):
    """Reconcile the record count of each ingestion run against its manifest.

    Unreadable pages are counted and do not fail the stream. Manifests are joined at read time,
    because a run writes its manifest only after its last page.
    """

    COLUMNS = ("run_id", "file_name", "body")

    manifests: DataFrame

    def result(self) -> DataFrame:
        """Return the actual counts, expected record count and `state` of each run with pages."""
        totals = self.manifests.select(
            "run_id", F.col("total_records").alias("expected_records")
        )
        actual = F.col("records_seen")
        expected = F.col("expected_records")
        state = (
            F.when(expected.isNull(), "no_manifest")
            .when(actual < expected, "waiting")
            .when(actual == expected, "complete")
            .otherwise("excess")
        )
        return (
            self._runs()
            .read()
            .join(totals, "run_id", "left")
            .withColumn("state", state)
        )

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        pages = page_files(stream).withColumn(
            "records", page_record_count(F.col("body"))
        )
        return self._runs().sink(
            pages.groupBy("run_id").agg(
                F.count("*").alias("pages_seen"),
                F.count_if(F.col("records").isNull()).alias("unreadable_pages"),
                sum_or_zero("records").alias("records_seen"),
            )
        )

    def _runs(self) -> KeyedTable:
        schema = "run_id bigint, pages_seen bigint, unreadable_pages bigint, records_seen bigint"
        return KeyedTable(self.spark, f"{self.folder}/runs", ["run_id"], schema)

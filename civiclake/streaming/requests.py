"""Streaming jobs over new raw requests."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.measures import open_volume
from civiclake.functions.times import time_slot
from civiclake.gold.tables import temporal_trends
from civiclake.schemas import CRITICAL_FIELDS, DAY, SILVER_SCHEMA, SOURCE_FIELDS
from civiclake.silver import cleaning
from civiclake.silver.build import append_batch
from civiclake.silver.table import SilverTable
from civiclake.sources import files
from civiclake.sources.tables import local_table
from civiclake.streaming.job import StreamJob
from civiclake.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class SilverAppend(StreamJob):
    """Clean incoming records and append them to the Silver table in `<folder>/silver`.

    The output is a regular Silver table with a manifest and a change log, so it can be validated,
    summarised and merged into. The log records the last batch, so a replayed batch is skipped.
    """

    COLUMNS = SOURCE_FIELDS

    as_of: datetime

    def result(self) -> DataFrame:
        """Read the Silver table. Raises an error if a batch is currently being published."""
        if not files.exists(self.spark, f"{self.folder}/silver"):
            return local_table(self.spark, [], SILVER_SCHEMA)
        return SilverTable(self.spark, f"{self.folder}/silver").read()

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        append = partial(
            append_batch, silver_dir=f"{self.folder}/silver", as_of=self.as_of
        )
        return stream.writeStream.foreachBatch(append)


@dataclass(frozen=True)
class DailyTrends(StreamJob):
    """Update the daily trends table incrementally, with one state row per creation day."""

    COLUMNS = (*CRITICAL_FIELDS, "closed_date", "status")

    as_of: datetime

    def result(self) -> DataFrame:
        """Read the trends table, which has one row per day."""
        return self._days().read()

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return self._days().sink(
            temporal_trends(cleaning.clean_requests(stream, self.as_of))
        )

    def _days(self) -> KeyedTable:
        schema = (
            f"{DAY} date, total_volume bigint, closed_volume bigint, avg_resolution_hours double, "
            "closure_rate double, day_of_week string"
        )
        return KeyedTable(self.spark, f"{self.folder}/days", [DAY], schema)


@dataclass(frozen=True)
class RollingDemand(StreamJob):
    """Count requests per agency in sliding windows that start every hour on the hour."""

    COLUMNS = (*CRITICAL_FIELDS, "agency", "status")

    as_of: datetime
    window_hours: int = 3

    def result(self) -> DataFrame:
        """Return one row per agency and non-empty window."""
        return self._windows().read()

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        counts = (
            cleaning.clean_requests(stream, self.as_of)
            .groupBy(
                "agency",
                F.window("created_date", f"{self.window_hours} hours", "1 hour"),
            )
            .agg(F.count("*").alias("volume"), open_volume())
        )
        bounds = [
            F.col("window")[bound].alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return self._windows().sink(
            counts.select("agency", *bounds, "volume", "open_volume")
        )

    def _windows(self) -> KeyedTable:
        schema = (
            "agency string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "volume bigint, open_volume bigint"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/windows", ["agency", "window_start"], schema
        )


@dataclass(frozen=True)
class AddressBursts(StreamJob):
    """Sessionise reports by address and complaint type; a burst ends after an idle time over `gap`.

    The stream stores the first timestamp, last timestamp and count per time slot of length `gap`.
    Reports in one slot always share a burst, so bursts are derived from the slots at read time.
    Even a hot address has only a few slots per day, and a late report that merges two bursts needs
    no retraction.
    """

    COLUMNS = (*CRITICAL_FIELDS, "complaint_type", "incident_address")

    as_of: datetime
    gap: timedelta = timedelta(hours=6)
    min_reports: int = 3

    def result(self) -> DataFrame:
        """Return one row per burst of at least `min_reports` reports, including ongoing bursts."""
        window = Window.partitionBy("address", "complaint_type").orderBy("slot")
        idle_time = F.col("first_created") - F.lag("last_created").over(window)
        return (
            self._slots()
            .read()
            .withColumn("starts_burst", idle_time > F.lit(self.gap))
            .withColumn("burst", F.count_if("starts_burst").over(window))
            .groupBy("address", "complaint_type", "burst")
            .agg(
                F.min("first_created").alias("first_created"),
                F.max("last_created").alias("last_created"),
                F.sum("reports").alias("report_count"),
            )
            .filter(F.col("report_count") >= self.min_reports)
            .drop("burst")
        )

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        slot = time_slot(F.col("created_date"), self.gap).alias("slot")
        return self._slots().sink(
            cleaning.clean_requests_with_address(stream, self.as_of)
            .groupBy("address", "complaint_type", slot)
            .agg(
                F.min("created_date").alias("first_created"),
                F.max("created_date").alias("last_created"),
                F.count("*").alias("reports"),
            )
        )

    def _slots(self) -> KeyedTable:
        keys = ["address", "complaint_type", "slot"]
        schema = (
            "address string, complaint_type string, slot bigint, "
            "first_created timestamp_ntz, last_created timestamp_ntz, reports bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/slots", keys, schema)

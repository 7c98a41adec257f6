"""Streaming jobs over refetched request versions, which arrive duplicated and out of order."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions import measures
from civiclake.gold.tables import flag_bottlenecks, drop_null_districts
from civiclake.operators.reshaping import explode_variants, union_all
from civiclake.operators.sequences import SkewAwareWindow
from civiclake.schemas import CRITICAL_FIELDS, DISTRICT
from civiclake.silver.versions import VERSION_ORDER, clean_versions
from civiclake.streaming.job import StreamJob
from civiclake.streaming.keyed_table import BatchLog, KeyedTable

_KEY = "unique_key"
_VERSION_COLUMNS = "unique_key string, refetch_id bigint, fetched_at timestamp_ntz"
_VOLUME_COLUMNS = f"{DISTRICT} bigint, open_volume bigint, closed_volume bigint"
_VOLUME_MEASURES = ("open_volume", "closed_volume")


@dataclass(frozen=True)
class RequestState(StreamJob):
    """Maintain one row per request with its latest state and a summary of its versions.

    The state store holds the refetch IDs seen, for deduplication, and one aggregate per request. A
    late-arriving older version is counted but never overwrites a newer one.
    """

    COLUMNS = (*VERSION_ORDER, *CRITICAL_FIELDS, "status", "agency", "closed_date")

    as_of: datetime

    def result(self) -> DataFrame:
        """Read the request state table."""
        return self._requests().read()

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        state_columns = ("status", "agency", "closed_date", "is_closed")
        versions = clean_versions(stream, self.as_of).select(
            _KEY, *VERSION_ORDER, *state_columns
        )
        requests = (
            versions.mapInArrow(_deduplicate_within_batches, versions.schema)
            .dropDuplicates(["refetch_id"])
            .groupBy(_KEY)
            .agg(
                F.max(F.struct(*VERSION_ORDER, *state_columns)).alias("newest"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.count("*").alias("version_count"),
                F.bool_or("is_closed").alias("was_closed"),
            )
        )
        reopened = (F.col("was_closed") & ~F.col("newest.is_closed")).alias("reopened")
        return self._requests().sink(
            requests.select(
                _KEY, "newest.*", "first_fetched_at", "version_count", reopened
            )
        )

    def _requests(self) -> KeyedTable:
        schema = (
            f"{_VERSION_COLUMNS}, status string, agency string, closed_date timestamp_ntz, "
            "is_closed boolean, first_fetched_at timestamp_ntz, version_count bigint, "
            "reopened boolean"
        )
        return KeyedTable(self.spark, f"{self.folder}/requests", [_KEY], schema)


@dataclass(frozen=True)
class DistrictBottlenecks(StreamJob):
    """Maintain the district counts used for bottleneck flags, bootstrapped from Silver.

    For each request, the state store holds its Silver rows and its latest version from each batch
    it appeared in. These give the request's contribution before and after a batch, so a batch
    processes only its own requests and applies the delta to the stored counts.
    """

    COLUMNS = (*VERSION_ORDER, *CRITICAL_FIELDS, "status", DISTRICT)

    as_of: datetime
    silver: DataFrame

    def result(self) -> DataFrame:
        """Return the districts that have requests, with their ratios and bottleneck flags."""
        districts = self._districts().read_last()
        return flag_bottlenecks(
            districts.filter(F.col("open_volume") + F.col("closed_volume") > 0)
        )

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        closed = F.col("is_closed").cast("bigint")
        volumes = (1 - closed).alias("open_volume"), closed.alias("closed_volume")
        versions = clean_versions(stream, self.as_of)
        versions = versions.select(_KEY, *VERSION_ORDER, DISTRICT, *volumes)
        # Deduplicate before and after the shuffle so that few rows remain even for a hot key.
        versions = versions.mapInArrow(
            _keep_latest_versions, versions.schema
        ).repartition(_KEY)
        versions = versions.mapInArrow(_keep_latest_versions, versions.schema)

        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_ts = F.current_timestamp()
        incoming = union_all([versions, self._silver_as_stream()]).withColumn(
            "batch", batch_ts
        )
        entry = F.struct(
            F.struct(*VERSION_ORDER, DISTRICT, *_VOLUME_MEASURES).alias("state"),
            "batch",
        )
        requests = incoming.groupBy(_KEY).agg(F.collect_list(entry).alias("entries"))
        previous = F.filter("entries", lambda x: x["batch"] != batch_ts)
        changes = requests.select(
            _current_states(previous["state"]).alias("old"),
            _current_states(F.col("entries.state")).alias("new"),
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._apply)

    def _silver_as_stream(self) -> DataFrame:
        """Write the per-request Silver counts once and read them as a single-batch stream."""
        seed_log = BatchLog(
            self.spark, f"{self.folder}/start", f"{_KEY} string, {_VOLUME_COLUMNS}"
        )
        if not seed_log.batch_ids():
            by_request = drop_null_districts(self.silver).groupBy(_KEY, DISTRICT)
            seed_log.write(
                by_request.agg(measures.open_volume(), measures.closed_volume()), 0
            )
        return self.spark.readStream.schema(seed_log.schema).parquet(seed_log.path(0))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        signed_states = explode_variants(
            [{"sign": -1, "states": F.col("old")}, {"sign": 1, "states": F.col("new")}]
        )
        deltas = changes.select(signed_states).select("sign", F.inline("states"))
        deltas = deltas.select(
            DISTRICT, *[(F.col("sign") * F.col(c)).alias(c) for c in _VOLUME_MEASURES]
        )
        counts = drop_null_districts(
            union_all([deltas, self._districts().read_last(before=batch_id)])
        )
        totals = counts.groupBy(DISTRICT).agg(
            *[F.sum(name).alias(name) for name in _VOLUME_MEASURES]
        )
        self._districts().write(totals, batch_id)

    def _districts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/districts", _VOLUME_COLUMNS)


@dataclass(frozen=True)
class OverdueAlerts(StreamJob):
    """Emit one alert for each request that was ever open past its due date.

    A version is valid until the next fetch, and the latest version until the maximum fetch time
    across all requests. An alert can therefore fire even if its request is never refetched.

    Among a request's versions with the same fetch time, only two matter: the last, which stays
    valid, and the first that was already overdue. The stream stores those, and alerts are derived
    at read time. A batch therefore never scans earlier batches, and a late version that shortens
    another's validity interval needs no retraction.
    """

    COLUMNS = (*VERSION_ORDER, *CRITICAL_FIELDS, "status", "agency", "due_date")

    as_of: datetime

    def result(self) -> DataFrame:
        """Return each alert's first overdue version and whether the latest is still overdue."""
        fetches = self._fetches().read()
        max_fetched_at = fetches.agg(F.max("fetched_at")).scalar()
        overdue_while_valid = F.col("last.due_date") < F.coalesce(
            "following", max_fetched_at
        )
        breach = F.coalesce("first_overdue", F.when(F.col("runs_over"), F.col("last")))
        requests = (
            SkewAwareWindow(fetches, [_KEY], ["fetched_at"])
            .annotate(fetches, F.col("fetched_at"))
            .withColumn("runs_over", F.coalesce(overdue_while_valid, F.lit(False)))
            .filter(breach.isNotNull())
            .groupBy(_KEY)
            .agg(
                F.min(F.struct("fetched_at", breach.alias("version"))).alias("first"),
                F.bool_or(F.col("runs_over") & F.col("following").isNull()).alias(
                    "still_overdue"
                ),
            )
        )
        alert_at = F.greatest("first.version.due_date", "first.fetched_at").alias(
            "alert_at"
        )
        return requests.select(_KEY, "first.version.*", alert_at, "still_overdue")

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        open_due_date = F.when(~F.col("is_closed"), F.col("due_date"))
        version = F.struct("refetch_id", "agency", open_due_date.alias("due_date"))
        overdue_version = F.when(open_due_date < F.col("fetched_at"), version)
        fetches = clean_versions(stream, self.as_of).groupBy(_KEY, "fetched_at")
        return self._fetches().sink(
            fetches.agg(
                F.min(overdue_version).alias("first_overdue"),
                F.max(version).alias("last"),
            )
        )

    def _fetches(self) -> KeyedTable:
        version_type = (
            "struct<refetch_id bigint, agency string, due_date timestamp_ntz>"
        )
        schema = f"{_KEY} string, fetched_at timestamp_ntz, first_overdue {version_type}, last {version_type}"
        return KeyedTable(
            self.spark, f"{self.folder}/fetches", [_KEY, "fetched_at"], schema
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `refetch_id` before the shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a row would go to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["refetch_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _keep_latest_versions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by([(name, "descending") for name in VERSION_ORDER])
        _, first_indices = np.unique(
            batch[_KEY].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)


def _current_states(states: Column) -> Column:
    """Return an array of a request's latest state, or all its Silver states if never refetched."""
    latest = F.array_max(states)
    return F.when(latest["refetch_id"].isNull(), states).otherwise(F.array(latest))

"""A Parquet table that supports streaming upserts by key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.sources import files
from civiclake.sources.tables import local_table

COMPACT_EVERY = 32


@dataclass(frozen=True)
class BatchLog:
    """Micro-batch output partitioned as `batch=<id>/`. A replayed batch overwrites its own rows."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch to its partition."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self.path(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of committed batches. Only the last write can be incomplete."""
        names = files.list_names(self.spark, self.folder)
        ids = sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("batch=")
        )
        if ids and not files.exists(self.spark, f"{self.path(ids[-1])}/_SUCCESS"):
            ids.pop()
        return ids

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self.path, batch_ids))

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read only the latest batch, for logs in which each batch is a full snapshot."""
        return self.read([n for n in self.batch_ids() if n < before][-1:]).drop("batch")

    def path(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.folder}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table in which a batch's rows for a key replace all earlier rows of that key.

    A batch writes only the keys it changed, and readers select the latest batch per key. A batch
    whose ID is divisible by a power of `COMPACT_EVERY` also compacts that many batches. This keeps
    both the rewrites per row and the directories per read logarithmic in the number of batches.
    Superseded directories are not deleted; cleanup is left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: str
    ):
        self._log = BatchLog(spark, folder, schema)
        self._keys = list(keys)

    def sink(self, aggregates: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation grouped by the table's keys."""
        return aggregates.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one batch of changes idempotently."""
        if (first_batch_id := _first_covered_batch_id(batch_id)) < batch_id:
            to_compact = self._log.read(
                [n for n in self._current(batch_id) if n >= first_batch_id]
            )
            changes = changes.withColumn("batch", F.lit(batch_id))
            changes = self._latest(to_compact.unionByName(changes))
        self._log.write(changes, batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID `before`."""
        return self._latest(self._log.read(self._current(before)))

    def _current(self, before: float) -> list[int]:
        """Return the batch IDs below `before`, skipping those already superseded by compaction."""
        active_ids = []
        for batch_id in reversed(self._log.batch_ids()):
            if batch_id < before:
                active_ids.append(batch_id)
                before = _first_covered_batch_id(batch_id)
        return active_ids

    def _latest(self, history: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self._keys).orderBy(F.desc("batch")))
        return (
            history.withColumn("_age", rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "batch")
        )


def _first_covered_batch_id(batch_id: int) -> int:
    """Return the ID of the earliest batch whose rows are stored in this batch's partition."""
    span = 1
    while batch_id and batch_id % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return 0 if batch_id == span > 1 else batch_id - span + 1

"""Spark session setup and tuning. None of these settings affect query results."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and cleaning all columns at once generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A Gold build alone overflows Spark's default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without Hadoop's native library, the default manager spawns several processes for each rename.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Streams accept arbitrarily late data, so their state outgrows the executor heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_override_lock = RLock()


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("civiclake").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
    if local_match := re.fullmatch(r"local\[(\d+|\*)\]", master or ""):
        cores = os.cpu_count() if local_match[1] == "*" else local_match[1]
        builder = builder.config(map=_LOCAL_SETTINGS).config(
            SHUFFLE_PARTITIONS_KEY, cores
        )
    else:
        builder = builder.config(map=_CLUSTER_SETTINGS)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine and therefore share its local disk."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a session config for which Spark has no per-query option."""
    with _override_lock:
        previous_value = spark.conf.get(setting, None)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism; a task per directory costs far more than the listing."""
    parallelism = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return overridden(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )

"""File stream sources: read a landing directory, or replay a table to rebuild a job's result."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.session import shuffle_partitions
from civiclake.sources import files
from civiclake.sources.scratch import scratch_path
from civiclake.sources.tables import InputTable
from civiclake.streaming.job import StreamJob

_FILES_PER_COPIED_BATCH = 4
_BYTES_PER_STATE_PARTITION = 32 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that land in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay(job: StreamJob, data_dir: str, table: InputTable) -> DataFrame:
    """Stream an entire stored table through the job and return the job's result.

    Spark does not coalesce small partitions in a stateful stream, so small tables are given fewer.
    """
    spark = job.spark
    partitions_by_size = (
        files.size_in_bytes(spark, table.path(data_dir)) // _BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        shuffle_partitions(spark),
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
    )
    return job.catch_up(
        table_as_stream(spark, data_dir, table, job.COLUMNS), num_partitions
    )


def table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    columns: Sequence[str],
    num_batches: int = 3,
) -> DataFrame:
    """Stream the selected columns of a table in approximately `num_batches` micro-batches.

    A batch consists of whole files, so a table with too few files is first copied to smaller ones.
    """
    path = table.path(data_dir)
    df = spark.read.schema(table.schema).parquet(path).select(*columns)
    if len(df.inputFiles()) < num_batches:
        path = scratch_path(spark, "replay")
        records_per_file = math.ceil(
            df.count() / (num_batches * _FILES_PER_COPIED_BATCH)
        )
        df.write.option("maxRecordsPerFile", records_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / num_batches))
    return read_parquet_stream(spark, path, df.schema, files_per_batch)

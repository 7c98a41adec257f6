"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civiclake.session import is_single_machine
from civiclake.sources import files

_app_scratch_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts as long as the application."""
    return f"{_get_app_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Besides truncating the lineage, a Parquet copy enables column pruning downstream and gives the
    optimizer accurate size statistics.
    """
    return _read_materialized(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy after the block, for jobs that create many copies."""
    spark = rows.sparkSession
    with files.staging_folder(spark, _get_app_scratch_folder(spark)) as folder:
        yield _read_materialized(rows, f"{folder}/rows")


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_app_scratch_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _app_scratch_folders:
        _app_scratch_folders[scratch_root] = files.create_app_temp_folder(
            spark, scratch_root
        )
    return _app_scratch_folders[scratch_root]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"

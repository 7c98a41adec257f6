"""Read and restore Bronze page files: `run_id=<id>/bronze_page_*.json`, one JSON array each."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.json_pages import (
    PAGE_FILE_PREFIX,
    PAGE_FILE_SUFFIX,
    is_page_file,
)
from civiclake.operators.lookups import Lookup
from civiclake.session import batched_listing
from civiclake.sources import files

_LISTING_SCHEMA = "path string, is_file boolean"


class PageFolder:
    """Reader for the page files under a folder. Raises FileNotFoundError if there are none.

    The folder contains either one `run_id=<id>` subfolder per run or the files of a single run, in
    which case `run_id` is null. Other files are never opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pattern = f"{PAGE_FILE_PREFIX}*{PAGE_FILE_SUFFIX}"
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        with batched_listing(spark):
            self._texts = reader.text(folder, wholetext=True)
        self._folder = files.qualify_path(spark, folder)
        if self._texts.isEmpty() and self.empty_files().isEmpty():
            raise FileNotFoundError(f"there is no page file under {folder}")

    def read(self) -> DataFrame:
        """Return one row per file: `file_id`, `run_id`, `file_name` and the full text as `body`."""
        # Escape "+" before decoding: it is a literal in a URI path, unlike in a query string.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return self._texts.select(
            *_file_metadata_columns(path), F.col("value").alias("body")
        )

    def empty_files(self) -> DataFrame:
        """Return zero-byte page files, which scans skip. Tasks list one run folder at a time."""
        spark = self._texts.sparkSession
        root_listing_df = spark.range(0, 1, 1, 1).mapInArrow(
            partial(_list_root, self._folder), _LISTING_SCHEMA
        )
        listing_df = root_listing_df.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(partial(_list_run_folders, self._folder), _LISTING_SCHEMA)
        metadata_df = listing_df.filter("is_file").select(
            *_file_metadata_columns(F.col("path"))
        )
        return metadata_df.filter(is_page_file(F.col("file_name")))


def restore_page_files(archive_df: DataFrame, folder: str) -> None:
    """Restore page files from an archive table into one folder per run.

    Spark writers generate their own file names, so the executors write these files directly. Writes
    are idempotent under task retries. Files with duplicate names within a run each get their own
    subfolder so that they do not overwrite each other.
    """
    join_keys = ["run_id", "file_name"]
    pages_df = archive_df.filter(is_page_file(F.col("file_name")))
    duplicates = Lookup(
        pages_df.groupBy(*join_keys).count().filter(F.col("count") > 1), join_keys
    )
    subfolder = F.when(F.col("count").isNotNull(), F.col("file_id").cast("string"))
    relative_dir = F.concat_ws(
        "/", F.format_string("run_id=%d", "run_id"), subfolder
    ).alias("place")
    output_df = duplicates.join(pages_df, "left").select(
        relative_dir, "file_name", "body"
    )

    write_partition = partial(
        _write_files, files.qualify_path(archive_df.sparkSession, folder)
    )
    output_df.mapInArrow(write_partition, "files bigint").agg(F.sum("files")).first()


def _file_metadata_columns(path: Column) -> list[Column]:
    return [
        F.xxhash64(path).alias("file_id"),
        F.regexp_substr(path, F.lit(r"(?<=/run_id=)-?\d+(?=/)"))
        .cast("bigint")
        .alias("run_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
    ]


def _list_root(folder: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = files.resolve_arrow_filesystem(folder)
    yield _folders_and_empty_files(root, file_system.get_file_info(FileSelector(root)))


def _list_run_folders(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = files.resolve_arrow_filesystem(folder)
    for batch in batches:
        yield batch
        run_dirs = [
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ]
        listings = (
            file_system.get_file_info(FileSelector(run_dir, recursive=True))
            for run_dir in run_dirs
        )
        yield _folders_and_empty_files(root, chain.from_iterable(listings))


def _folders_and_empty_files(root: str, entries: Iterator[FileInfo]) -> pa.RecordBatch:
    """Return folders and empty files, excluding paths that Spark treats as hidden."""
    rows = [
        {"path": entry.path, "is_file": entry.is_file}
        for entry in entries
        if not entry.size and not re.search("/[._]", entry.path.removeprefix(root))
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"path": pa.utf8(), "is_file": pa.bool_()})
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = files.resolve_arrow_filesystem(folder)
    for batch in batches:
        for relative_dir, file_name, body in zip(*batch.columns, strict=True):
            if "/" in file_name.as_py():
                raise ValueError(
                    f"{file_name} is not the name of a file within {relative_dir}"
                )
            file_system.create_dir(f"{root}/{relative_dir}")
            with file_system.open_output_stream(
                f"{root}/{relative_dir}/{file_name}"
            ) as file:
                file.write(body.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})

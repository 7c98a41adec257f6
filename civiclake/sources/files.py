"""Small-file and folder utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all nodes resolve it alike."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and the path within it, for use without a SparkSession."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def require_only_table_entries(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise if the folder contains non-hidden entries that do not start with the table's prefix.

    Overwriting a table replaces its entire folder, so this guards against a mistyped path.
    """
    names = list_names(spark, folder)
    if unexpected := [
        name for name in names if not name.startswith((prefix, "_", "."))
    ]:
        raise FileExistsError(
            f"will not overwrite {folder}, which holds {unexpected[0]}"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, creating parent folders as needed. Raise if the target exists."""
    file_system, target_path = _locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _locate(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def parquet_row_groups(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a Parquet file's row group count and row count, or None if the path is a folder."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.getFileStatus(hadoop_path).isFile():
        return None
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(file_system.getConf(), hadoop_path)) as reader:
        return reader.getRowGroups().size(), reader.getRecordCount()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON document, or return None if the file does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(
    spark: SparkSession, path: str, document: dict[str, Any], replace: bool = True
) -> None:
    """Write a small JSON document atomically, so readers never see a partial write.

    If `replace` is False, the write fails when the file already exists.
    """
    file_system, hadoop_path = _locate(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(document, indent=2).encode())
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging folder hidden from scans of `parent`, and delete it on success.

    On failure the folder is kept so that the next run can recover from it.
    """
    folder = _make_folder(spark, parent, "_staging")
    yield folder
    file_system, hadoop_path = _locate(spark, folder)
    file_system.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    folder = _make_folder(spark, parent, "civiclake")
    file_system, hadoop_path = _locate(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, folder)


def _make_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _locate(spark, folder)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {folder}")
    return folder


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_fs_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")

"""Silver table storage: Parquet partitioned by creation day, with a manifest and a change log."""

import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civiclake.functions.times import is_in_dates
from civiclake.schemas import DAY, SILVER_COLUMNS, SILVER_SCHEMA, VERSION_SCHEMA
from civiclake.session import batched_listing
from civiclake.sources import files
from civiclake.sources.manifests import (
    Manifest,
    has_manifest,
    read_manifest,
    write_manifest,
)
from civiclake.sources.tables import local_table

MAX_ROWS_PER_FILE = 5_000_000
REPLACED_DIR = "_replaced"

_CHANGE_LOG = "_changes.json"
# Spark's name for a null partition value. An empty table stores its only file in this partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


def manifest_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute manifest counts from Silver rows."""
    return [
        F.count("*").alias("output_record_count"),
        F.count_if("is_data_quality_issue").alias("rows_flagged_data_quality_issue"),
        F.count_if("is_closed").alias("rows_closed"),
        F.count_if("is_overdue").alias("rows_overdue_open"),
    ]


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by day for writing. Spark coalesces small partitions and splits skewed ones."""
    return df.withColumn(DAY, F.col("created_date").cast("date")).hint("rebalance", DAY)


@dataclass(frozen=True)
class Revision:
    """A table version: the ID of its full build and the number of changes committed since."""

    build: str
    number: int


@dataclass(frozen=True)
class SilverTable:
    """A Silver table stored in a directory. Concurrent writers are not supported.

    The partition directories alone form a readable table, even if another tool wrote them. Each
    change is written once to a staging directory, recorded in the change log and then committed by
    renames, which `recover` can complete after an interruption. Superseded partitions are archived
    under `REPLACED_DIR`.
    """

    spark: SparkSession
    folder: str

    def manifest(self) -> Manifest:
        """Return the manifest of the last completed write."""
        return read_manifest(self.spark, self.folder)

    def schema(self) -> StructType:
        """Return the table schema: any lineage columns, followed by the Silver columns."""
        lineage_fields = (
            self.manifest()["lineage_fields"]
            if has_manifest(self.spark, self.folder)
            else []
        )
        return StructType([*map(StructField.fromJson, lineage_fields), *SILVER_SCHEMA])

    def days(self) -> list[date]:
        """List the days that have a partition directory."""
        return _list_partition_days(self.spark, self.folder)

    def has_files(self) -> bool:
        """Return whether any data file exists. An intentionally empty table has a zero-row file."""
        partition_dirs = [
            name for name in files.list_names(self.spark, self.folder) if DAY in name
        ]
        listings = (
            files.list_names(self.spark, f"{self.folder}/{name}")
            for name in partition_dirs
        )
        return any(_is_visible(name) for names in listings for name in names)

    def read(
        self, days: Collection[date] | None = None, with_versions: bool = False
    ) -> DataFrame:
        """Read the whole table, or only `days` without listing the files of other partitions.

        `with_versions` adds the fetch time and refetch ID, which are null except on merged rows.
        """
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no Silver table in {self.folder}")
        if self._changes()["pending"]:
            raise RuntimeError(
                f"a change to {self.folder} is under way or was interrupted"
            )
        schema = StructType(
            [*self.schema(), *(VERSION_SCHEMA if with_versions else [])]
        )
        paths = [self.folder]
        # Spark only uses a streaming file sink's metadata log when scanning the table root.
        if days is not None and not self._belongs_to_file_sink():
            paths = [
                f"{self.folder}/{DAY}={day}"
                for day in sorted(set(days) & set(self.days()))
            ]
        if not paths:
            return local_table(self.spark, [], schema)
        df = self._scan(self.spark.read.schema(schema), *paths).select(*schema.names)
        return df if days is None else df.filter(is_in_dates(F.col(DAY), days))

    def read_as_stored(self) -> DataFrame:
        """Read all rows using the merged schema of the files, excluding the version columns."""
        if not self.has_files():
            return local_table(self.spark, [], self.schema())
        stored_df = self._scan(self.spark.read.option("mergeSchema", True), self.folder)
        return stored_df.drop(*VERSION_SCHEMA.names)

    def replace_all(self, clustered_df: DataFrame) -> None:
        """Overwrite the whole table. The caller must write the manifest afterwards."""
        files.require_only_table_entries(self.spark, self.folder, f"{DAY}=")
        _partitioned_writer(clustered_df).mode("overwrite").parquet(self.folder)
        self._keep_a_file(clustered_df.schema)
        self._log_changes(_new_change_log())

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite only the partitions listed in `days` or present in `df` with the rows of `df`.

        `df` may be derived from the partitions it replaces. Manifest counts are adjusted by the
        difference between the old and new rows, so no other partition is read.
        """
        with files.staging_folder(self.spark, self.folder) as staging_dir:
            added_counts = _write_staging(cluster_by_day(df), staging_dir)
            replaced_days = {*days, *_list_partition_days(self.spark, staging_dir)}
            removed_counts = _compute_manifest_counts(self.read(replaced_days))
            manifest = self._known_counts()
            for name, count in added_counts.items():
                manifest[name] += count - removed_counts[name]
            self._publish(staging_dir, manifest, replaced_days)

    def append(
        self, clustered_df: DataFrame, batch_id: int, get_input_count: Callable[[], int]
    ) -> None:
        """Append a streaming micro-batch, unless it or a later batch is already committed.

        `get_input_count` is called after the write and returns the batch's raw record count.
        """
        self.recover()
        if batch_id <= self._changes().get("last_batch", -1):
            return
        with files.staging_folder(self.spark, self.folder) as staging_dir:
            added_counts = _write_staging(clustered_df, staging_dir)
            manifest = self._known_counts()
            dropped_count = get_input_count() - added_counts["output_record_count"]
            for name, count in {
                **added_counts,
                "rows_dropped_null_critical_fields": dropped_count,
            }.items():
                manifest[name] += count
            self._publish(staging_dir, manifest, replaced=[], last_batch=batch_id)

    def recover(self) -> None:
        """Commit the pending staged change, if any. Every step is idempotent."""
        change_log = self._changes()
        if not (pending := change_log["pending"]):
            return
        next_revision = change_log["revision"] + 1
        staging_dir = f"{self.folder}/{pending['staging']}"
        archive_dir = f"{self.folder}/{REPLACED_DIR}/revision={change_log['revision']}"
        existing_days, staged_days, archived_days = (
            set(map(str, _list_partition_days(self.spark, folder)))
            for folder in (self.folder, staging_dir, archive_dir)
        )
        for day in set(pending["superseded"]) - archived_days:
            files.move(
                self.spark, f"{self.folder}/{DAY}={day}", f"{archive_dir}/{DAY}={day}"
            )
            existing_days.remove(day)
        for day in staged_days:
            relative_paths = [f"{DAY}={day}"]
            if day in existing_days:
                file_names = filter(
                    _is_visible,
                    files.list_names(self.spark, f"{staging_dir}/{relative_paths[0]}"),
                )
                relative_paths = [f"{relative_paths[0]}/{name}" for name in file_names]
            for path in relative_paths:
                files.move(self.spark, f"{staging_dir}/{path}", f"{self.folder}/{path}")

        self._keep_a_file(self.schema())
        self.write_manifest(pending["manifest"])
        revision_by_day = change_log["days"] | dict.fromkeys(
            pending["changed"], next_revision
        )
        self._log_changes(
            {
                **change_log,
                "revision": next_revision,
                "days": revision_by_day,
                "pending": None,
            }
        )
        log.info("changed %d days of %s", len(pending["changed"]), self.folder)

    def write_manifest(self, counts: Manifest) -> Manifest:
        """Write a manifest containing `counts` plus the table's layout and size."""
        input_count = (
            counts["output_record_count"] + counts["rows_dropped_null_critical_fields"]
        )
        size_bytes = files.size_in_bytes(self.spark, self.folder)
        archive_dir = f"{self.folder}/{REPLACED_DIR}"
        if files.exists(self.spark, archive_dir):
            size_bytes -= files.size_in_bytes(self.spark, archive_dir)
        metadata = {
            "source_layer": "bronze",
            **counts,
            "source_bronze_record_count": input_count,
            "output_column_count": len(SILVER_COLUMNS) + len(counts["lineage_fields"]),
            "partition_column": DAY,
            "partition_count": len(self.days()),
            "total_size_mb": round(size_bytes / 2**20, 2),
        }
        return write_manifest(self.spark, self.folder, "silver", metadata)

    def revision(self) -> Revision:
        """Return the current revision, for later use with `days_changed_since`."""
        change_log = self._changes()
        return Revision(change_log["build"], change_log["revision"])

    def days_changed_since(self, base_revision: Revision) -> list[date] | None:
        """Return the days changed since `base_revision`, or None if all days may have changed."""
        change_log = self._changes()
        if change_log["build"] != base_revision.build:
            return None
        changed_days = [
            day
            for day, revision in change_log["days"].items()
            if revision > base_revision.number
        ]
        return sorted(map(date.fromisoformat, changed_days))

    def _publish(
        self,
        staging_dir: str,
        manifest: Manifest,
        replaced: Collection[date],
        **log_fields: int,
    ) -> None:
        if self._belongs_to_file_sink():
            raise FileExistsError(
                f"will not change {self.folder}, whose files a sink's log lists"
            )
        pending = {
            "staging": staging_dir.rpartition("/")[2],
            "superseded": [str(day) for day in self.days() if day in replaced],
            "changed": sorted(
                map(str, {*replaced, *_list_partition_days(self.spark, staging_dir)})
            ),
            "manifest": manifest,
        }
        self._log_changes({**self._changes(), **log_fields, "pending": pending})
        self.recover()

    def _belongs_to_file_sink(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/_spark_metadata")

    def _keep_a_file(self, schema: StructType) -> None:
        if not self.has_files():
            empty_df = local_table(self.spark, [], schema).drop(DAY)
            empty_df.write.mode("append").parquet(
                f"{self.folder}/{DAY}={_NULL_PARTITION}"
            )

    def _known_counts(self) -> Manifest:
        if has_manifest(self.spark, self.folder):
            return self.manifest()
        return {
            **_compute_manifest_counts(self.read()),
            "rows_dropped_null_critical_fields": 0,
            "lineage_fields": [],
        }

    def _scan(self, reader: DataFrameReader, *paths: str) -> DataFrame:
        with batched_listing(self.spark):
            return reader.option("basePath", self.folder).parquet(*paths)

    def _changes(self) -> dict:
        """Read the change log. If missing, history is unknown, so each call gets a new build ID."""
        return (
            files.read_json(self.spark, f"{self.folder}/{_CHANGE_LOG}")
            or _new_change_log()
        )

    def _log_changes(self, change_log: dict) -> None:
        files.write_json(self.spark, f"{self.folder}/{_CHANGE_LOG}", change_log)


def _new_change_log() -> dict:
    return {"build": uuid.uuid4().hex, "revision": 0, "days": {}, "pending": None}


def _write_staging(clustered_df: DataFrame, staging_dir: str) -> Manifest:
    observation = Observation()
    _partitioned_writer(clustered_df.observe(observation, *manifest_aggregates())).mode(
        "append"
    ).parquet(staging_dir)
    return observation.get


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    options = {
        "partitionOverwriteMode": "static",
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    }
    return df.write.options(**options).partitionBy(DAY)


def _compute_manifest_counts(df: DataFrame) -> Manifest:
    return df.agg(*manifest_aggregates()).first().asDict()


def _list_partition_days(spark: SparkSession, folder: str) -> list[date]:
    entries = [name.partition("=") for name in files.list_names(spark, folder)]
    return [
        date.fromisoformat(day)
        for name, _, day in entries
        if name == DAY and day != _NULL_PARTITION
    ]


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))

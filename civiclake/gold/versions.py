"""Versioned table publishing, so readers never see a missing or partially written table.

Each version is written to its own immutable directory. It becomes visible through a small commit
marker under `_versions`, which is written only after all the data. The highest-numbered marker is
the current version.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.reshaping import union_all
from civiclake.sources import files


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as immutable versions under one directory."""

    spark: SparkSession
    folder: str

    def publish(self, df: DataFrame) -> int:
        """Stage and commit `df`, and return the new version number."""
        return self.commit(self.stage(df))

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a directory not yet visible to readers, and return the directory name."""
        staged_dir = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{staged_dir}")
        return staged_dir

    def commit(self, staged_dir: str) -> int:
        """Commit staged data as the next version. Fails if a concurrent writer took that number."""
        version = max(self.versions(), default=0) + 1
        files.write_json(
            self.spark, self._marker(version), {"rows": staged_dir}, replace=False
        )
        return version

    def versions(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.folder}/_versions")
        return sorted(
            int(m[1]) for name in names if (m := re.fullmatch(r"(\d+)\.json", name))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or max(self.versions(), default=1)
        marker = files.read_json(self.spark, self._marker(version))
        if marker is None:
            raise FileNotFoundError(f"{self.folder} has no version {version}")
        return self.spark.read.parquet(f"{self.folder}/{marker['rows']}")

    def history(self) -> DataFrame:
        """Union all committed versions, adding `version` and `is_current` columns."""
        versions = self.versions()
        return union_all(
            self.read(version).select(
                F.lit(version).alias("version"),
                F.lit(version == versions[-1]).alias("is_current"),
                "*",
            )
            for version in versions
        )

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_versions/{version}.json"

"""Read and write the JSON manifest that describes a completed run's output in each layer."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from civiclake.schemas import SCHEMA_VERSION
from civiclake.sources import files

# Spark scans ignore files whose names start with an underscore.
MANIFEST_NAME = "_manifest.json"

Manifest = dict[str, Any]


def write_manifest(
    spark: SparkSession,
    folder: str,
    layer: str,
    metadata: Manifest,
    file_name: str = MANIFEST_NAME,
) -> Manifest:
    """Overwrite the folder's manifest with the metadata, layer, schema version and timestamp."""
    manifest = {
        "layer": layer,
        "schema_version": SCHEMA_VERSION,
        **metadata,
        "run_timestamp_utc": datetime.now(UTC).isoformat(),
    }
    files.write_json(spark, f"{folder}/{file_name}", manifest)
    return manifest


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a manifest, which marks a completed run."""
    return files.exists(spark, f"{folder}/{MANIFEST_NAME}")


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the folder's manifest, raising FileNotFoundError if no run has completed there."""
    manifest = files.read_json(spark, f"{folder}/{MANIFEST_NAME}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} has no manifest: no run has finished there")
    return manifest

"""Validate a stored Silver table against its manifest and data quality rules."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.checks import Check
from civiclake.schemas import CRITICAL_FIELDS
from civiclake.silver.table import SilverTable

log = logging.getLogger(__name__)


def validate_silver(spark: SparkSession, silver_dir: str) -> list[Check]:
    """Run all five checks in a single scan, without stopping at the first failure.

    `row_count` and `quality_count` compare the total and flagged row counts with the manifest.
    `columns` counts missing and extra columns, `critical_nulls` counts null keys and creation
    times, and `flagged_nulled` counts flagged rows that still have a resolution time.
    """
    silver = SilverTable(spark, silver_dir)
    manifest = silver.manifest()
    expected_schema = silver.schema()
    stored_df = silver.read_as_stored()
    missing = sorted(set(expected_schema.names) - set(stored_df.columns))
    extra = sorted(set(stored_df.columns) - set(expected_schema.names))
    schema_mismatch = f"missing {missing}, extra {extra}" if missing or extra else None

    is_flagged = _column_or_null(stored_df, "is_data_quality_issue").cast("boolean")
    has_resolution_time = _column_or_null(
        stored_df, "resolution_time_hours"
    ).isNotNull()
    row_count, critical_null_count, flagged_count, flagged_with_hours_count = (
        stored_df.agg(
            F.count("*"),
            sum(
                F.count_if(_column_or_null(stored_df, name).isNull())
                for name in CRITICAL_FIELDS
            ),
            F.count_if(is_flagged),
            F.count_if(is_flagged & has_resolution_time),
        ).first()
    )
    checks = [
        Check("row_count", manifest["output_record_count"], row_count),
        Check("columns", 0, len(missing) + len(extra), schema_mismatch),
        Check("critical_nulls", 0, critical_null_count),
        Check(
            "quality_count", manifest["rows_flagged_data_quality_issue"], flagged_count
        ),
        Check("flagged_nulled", 0, flagged_with_hours_count),
    ]
    for check in checks:
        if not check.passed:
            log.warning("%s fails %s", silver_dir, check)
    return checks


def _column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None)

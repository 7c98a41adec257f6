"""Named data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.quality import consistency, labels, profiles
from civiclake.snapshot import AS_OF, silver_rows
from civiclake.sources.tables import DATA_DICTIONARY, SERVICE_REQUESTS


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable raw timestamps and numbers that cleaning silently converts to null."""
    return consistency.unreadable_values(SERVICE_REQUESTS.read(spark, data_dir))


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with inconsistent dates, status or coordinates per agency."""
    return consistency.cross_field_checks(silver_rows(spark, data_dir), AS_OF)


def location_point_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nested location point with the latitude and longitude fields."""
    return consistency.location_point_audit(SERVICE_REQUESTS.read(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values per categorical field to surface unexpected labels before cleaning."""
    return labels.raw_value_counts(SERVICE_REQUESTS.read(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that still have multiple spellings after cleaning."""
    return labels.label_variants(silver_rows(spark, data_dir))


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the cleaned labels and the publisher's data dictionary."""
    dictionary_df = DATA_DICTIONARY.read(spark, data_dir)
    return labels.dictionary_violations(silver_rows(spark, data_dir), dictionary_df)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and value range of every Silver column."""
    return profiles.column_profile(silver_rows(spark, data_dir, costly=True))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew from partitioning the Silver table by day, borough or complaint type."""
    return profiles.partition_balance(silver_rows(spark, data_dir))

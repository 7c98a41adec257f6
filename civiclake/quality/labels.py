"""Reports on the labels in categorical fields, before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.text import normalize_label
from civiclake.operators.ranking import commonest, with_dense_rank
from civiclake.schemas import CHANNEL, LABEL_FIELDS

CATEGORICAL_FIELDS = (
    *LABEL_FIELDS,
    "borough",
    "community_board",
    "incident_zip",
    CHANNEL,
)
DICTIONARY_FIELDS = ("agency", "borough", "complaint_type", CHANNEL, "status")


def raw_value_counts(
    raw_df: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Return the count, share and dense rank of every raw value per field, including null.

    Invalid values can give a raw field unbounded cardinality, but it has few distinct counts. The
    counts are therefore ranked first and then joined back to the values.
    """
    values_df = _value_counts(raw_df, fields, "column_name", "raw_value")
    counts_df = values_df.groupBy("column_name", "row_count").agg(
        F.sum("row_count").alias("rows")
    )
    share = F.col("row_count") / F.sum("rows").over(Window.partitionBy("column_name"))
    ranks_df = with_dense_rank(
        counts_df.withColumn("share", share), "column_name", "row_count"
    )
    return values_df.join(ranks_df, ["column_name", "row_count"]).select(
        *values_df.columns, "share", "rank"
    )


def label_variants(silver_df: DataFrame) -> DataFrame:
    """Find cleaned labels that differ only in case or inner whitespace and so split Gold counts."""
    spellings_df = _value_counts(
        silver_df, LABEL_FIELDS, "column_name", "spelling"
    ).select(
        "column_name",
        "spelling",
        normalize_label(F.col("spelling")).alias("folded_label"),
        "row_count",
    )
    label_window = Window.partitionBy("column_name", "folded_label")
    return (
        spellings_df.withColumn("spellings", F.count("*").over(label_window))
        .withColumn(
            "commonest_spelling", commonest("spelling", "row_count", over=label_window)
        )
        .filter(F.col("spellings") > 1)
        .drop("spellings")
    )


def dictionary_violations(
    silver_df: DataFrame,
    dictionary_df: DataFrame,
    fields: Sequence[str] = DICTIONARY_FIELDS,
) -> DataFrame:
    """Find labels missing from the data dictionary (`unlisted`) or from the data (`unused`)."""
    observed_df = _value_counts(silver_df, fields, "field_name", "label")
    allowed_df = (
        dictionary_df.filter(
            F.col("field_name").isin(*fields) & F.col("allowed_value").isNotNull()
        )
        .select(
            "field_name",
            F.col("allowed_value").alias("label"),
            F.lit(True).alias("listed"),
        )
        .distinct()
    )
    return (
        observed_df.join(allowed_df, ["field_name", "label"], "full")
        .filter(F.col("listed").isNull() | F.col("row_count").isNull())
        .select(
            "field_name",
            "label",
            F.when(F.col("listed"), "unused").otherwise("unlisted").alias("finding"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
        )
    )


def _value_counts(
    df: DataFrame, fields: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    unpivoted_df = df.unpivot([], list(fields), name_col, value_col)
    return unpivoted_df.groupBy(name_col, value_col).agg(
        F.count("*").alias("row_count")
    )

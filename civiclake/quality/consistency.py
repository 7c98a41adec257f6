"""Checks for unparseable values and cross-field inconsistencies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import total_volume
from civiclake.functions.parsing import parse_number
from civiclake.functions.text import clean_borough
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.operators.reshaping import explode_variants
from civiclake.silver.cleaning import FIELD_PARSERS

# About a metre.
POINT_TOLERANCE_DEGREES = 0.00001


def unreadable_values(raw_df: DataFrame) -> DataFrame:
    """Count occurrences of each raw timestamp or number that fails to parse and becomes null."""
    parse_failures = explode_variants(
        {
            "column_name": name,
            "raw_value": F.when(parse(F.col(name)).isNull(), F.col(name)),
        }
        for name, parse in FIELD_PARSERS.items()
    )
    return (
        raw_df.select(parse_failures)
        .filter(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def cross_field_checks(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count violations of each date, status and coordinate consistency rule per agency."""
    created_date = F.col("created_date")
    has_closed_date = F.col("closed_date").isNotNull()
    rules = {
        "closed_before_created": F.col("closed_date") < created_date,
        "due_before_created": F.col("due_date") < created_date,
        "updated_before_created": F.col("resolution_action_updated_date")
        < created_date,
        "closed_without_date": F.col("is_closed") & ~has_closed_date,
        "open_with_closed_date": ~F.col("is_closed") & has_closed_date,
        "created_in_future": created_date > timestamp_ntz_literal(as_of),
        "half_coordinates": F.col("latitude").isNull() != F.col("longitude").isNull(),
    }
    return (
        silver_df.groupBy("agency")
        .agg(
            total_volume(),
            *[
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            ]
        )
        .unpivot(["agency", "total_volume"], list(rules), "rule_name", "violations")
        .select("agency", "rule_name", "violations", "total_volume")
    )


def location_point_audit(raw_df: DataFrame) -> DataFrame:
    """Compare the nested `location` point with the latitude and longitude fields, per borough.

    The point is expected in (longitude, latitude) order. If both sources are present, the verdict
    is `agree`, `swapped` or `differ`; otherwise it is `point_only`, `text_only` or `neither`.
    """
    point = F.col("location.coordinates")
    locations_df = raw_df.select(
        clean_borough(F.col("borough")).alias("borough"),
        parse_number(F.col("latitude")).alias("latitude"),
        parse_number(F.col("longitude")).alias("longitude"),
        F.when(F.array_size(point) == 2, point).alias("point"),
    )
    point_x = F.col("point")[0]
    point_y = F.col("point")[1]
    has_point = (F.abs(point_x) < float("inf")) & (F.abs(point_y) < float("inf"))
    has_lat_lon = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    comparison = (
        F.when(_matches_coordinates(point_x, point_y), "agree")
        .when(_matches_coordinates(point_y, point_x), "swapped")
        .otherwise("differ")
    )
    verdict = (
        F.when(has_point & has_lat_lon, comparison)
        .when(has_point, "point_only")
        .when(has_lat_lon, "text_only")
        .otherwise("neither")
    )
    return locations_df.groupBy("borough", verdict.alias("verdict")).agg(
        F.count("*").alias("row_count")
    )


def _matches_coordinates(longitude: Column, latitude: Column) -> Column:
    max_abs_diff = F.greatest(
        F.abs(longitude - F.col("longitude")), F.abs(latitude - F.col("latitude"))
    )
    return max_abs_diff <= POINT_TOLERANCE_DEGREES

"""Transform raw records into Silver rows.

Data quality issues are handled in three tiers. Records without a key or a parseable creation time
are rejected. Missing labels get a placeholder so that they appear in summaries. Requests closed
before they were created are flagged and excluded from resolution times, but still count toward
request volume.

Cleaning uses only projections and filters: it never shuffles, and columns that a query does not
use are pruned.
"""

from collections.abc import Callable, Hashable, Sequence
from datetime import datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import text
from civiclake.functions.buckets import resolution_bucket
from civiclake.functions.parsing import parse_number, parse_time, parse_whole_number
from civiclake.functions.times import (
    day_name,
    hours_between,
    is_weekend,
    timestamp_ntz_literal,
)
from civiclake.schemas import (
    CHANNEL,
    COORDINATE_FIELDS,
    CRITICAL_FIELDS,
    DAY,
    DISTRICT,
    LABEL_FIELDS,
    SILVER_COLUMNS,
    SOURCE_FIELDS,
    TIME_FIELDS,
)

CLOSED_STATUS = "Closed"

FIELD_PARSERS = {
    **dict.fromkeys(TIME_FIELDS, parse_time),
    **dict.fromkeys(COORDINATE_FIELDS, parse_number),
    DISTRICT: parse_whole_number,
}
_LABEL_CLEANERS = {
    **dict.fromkeys(LABEL_FIELDS, text.clean_label),
    "borough": text.clean_borough,
    "incident_zip": text.strip_to_null,
    CHANNEL: text.clean_channel,
}

_ColumnBuilder = Callable[..., dict[str, Column]]


def clean_requests(
    raw: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean batch or streaming raw records into Silver rows, without deduplicating.

    `as_of` is the reference time for marking open requests as overdue. Columns in `keep` pass
    through unchanged, ahead of the Silver columns.
    """
    return enrich_requests(accepted_records(raw), as_of, keep)


def parse_fields(raw: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric fields without dropping any records."""
    return _with_columns(with_source_fields(raw), _parsed_fields)


def accepted_records(raw: DataFrame) -> DataFrame:
    """Parse timestamp and numeric fields and drop invalid records (first cleaning step)."""
    keyed_df = with_source_fields(raw).filter(F.col("unique_key").isNotNull())
    return _with_columns(keyed_df, _parsed_fields).filter(is_accepted())


def enrich_requests(
    accepted_df: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize the labels of accepted records and add derived columns (second cleaning step)."""
    normalized_df = _with_columns(accepted_df, _normalized_columns)
    return _with_columns(normalized_df, _status_columns, as_of).select(
        *keep, *SILVER_COLUMNS
    )


def is_accepted() -> Column:
    """Return a predicate for parsed records that have the critical fields Silver requires."""
    return F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops, unmodified, with the first matching `reason`."""
    created = F.col("created_date")
    reason = (
        F.when(F.col("unique_key").isNull(), "missing_key")
        .when(created.isNull(), "missing_created_date")
        .when(parse_time(created).isNull(), "unreadable_created_date")
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_requests_with_address(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return Silver rows for records with a street address, adding a normalized `address`."""
    with_address_df = raw.withColumn(
        "address", text.clean_address(F.col("incident_address"))
    )
    return clean_requests(with_address_df, as_of, keep=["address"]).filter(
        F.col("address").isNotNull()
    )


def with_source_fields(raw: DataFrame) -> DataFrame:
    """Cast source fields to string. Missing fields are added as null, or raise if critical."""
    dtypes = dict(raw.dtypes)
    missing_fields = [name for name in SOURCE_FIELDS if name not in dtypes]
    if missing_critical := [name for name in missing_fields if name in CRITICAL_FIELDS]:
        raise ValueError(
            f"the input lacks critical fields: {', '.join(missing_critical)}"
        )
    non_string_fields = [
        name for name in SOURCE_FIELDS if dtypes.get(name, "string") != "string"
    ]
    to_cast = {name: F.lit(None) for name in missing_fields} | {
        name: F.col(name) for name in non_string_fields
    }
    if not to_cast:
        return raw
    return raw.withColumns(
        {name: column.cast("string") for name, column in to_cast.items()}
    )


def _with_columns(
    df: DataFrame, define: _ColumnBuilder, *arguments: Hashable
) -> DataFrame:
    return df.withColumns(
        _cached_expressions(df.sparkSession.sparkContext, define, *arguments)
    )


@lru_cache(maxsize=16)
def _cached_expressions(
    _: SparkContext, define: _ColumnBuilder, *arguments: Hashable
) -> dict[str, Column]:
    """Cache expressions per SparkContext, since building them takes hundreds of JVM calls."""
    return define(*arguments)


def _parsed_fields() -> dict[str, Column]:
    parsed_columns = {name: parse(F.col(name)) for name, parse in FIELD_PARSERS.items()}
    # Make the projection non-deterministic to block predicate pushdown. A scan cannot use a filter
    # on a parsed value, but Spark would still push it down and re-parse the string for each filter.
    return parsed_columns | {
        "created_date": F.when(
            F.spark_partition_id() >= 0, parsed_columns["created_date"]
        )
    }


def _normalized_columns() -> dict[str, Column]:
    created = F.col("created_date")
    closed = F.col("closed_date")
    created_day = created.cast("date")
    return {
        **{name: clean(F.col(name)) for name, clean in _LABEL_CLEANERS.items()},
        DAY: created_day,
        "created_hour": F.hour(created),
        "created_day_of_week": day_name(created_day),
        "created_is_weekend": is_weekend(created_day),
        "resolution_time_hours": F.when(
            closed >= created, hours_between(created, closed)
        ),
        "is_data_quality_issue": _is_before(closed, created),
    }


def _status_columns(as_of: datetime) -> dict[str, Column]:
    is_closed = F.col("status") == CLOSED_STATUS
    return {
        "resolution_time_bucket": resolution_bucket(F.col("resolution_time_hours")),
        "is_closed": is_closed,
        "is_overdue": ~is_closed
        & _is_before(F.col("due_date"), timestamp_ntz_literal(as_of)),
    }


def _is_before(left: Column, right: Column) -> Column:
    return F.coalesce(left < right, F.lit(False))

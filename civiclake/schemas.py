"""Field names and schemas for the raw records and the Silver table."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCHEMA_VERSION = 1

# Raw fields retained in Silver, in column order.
SOURCE_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "council_district",
    "community_board",
    "incident_zip",
    "latitude",
    "longitude",
    "open_data_channel_type",
)
CRITICAL_FIELDS = ("unique_key", "created_date")
TIME_FIELDS = (
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
)
COORDINATE_FIELDS = ("latitude", "longitude")
LABEL_FIELDS = ("agency", "agency_name", "complaint_type", "descriptor", "status")

DAY = "created_date_partition"
DISTRICT = "council_district"
CHANNEL = "open_data_channel_type"

_SILVER_COLUMN_TYPES = {
    **dict.fromkeys(SOURCE_FIELDS, StringType()),
    **dict.fromkeys(TIME_FIELDS, TimestampNTZType()),
    **dict.fromkeys(COORDINATE_FIELDS, DoubleType()),
    DISTRICT: LongType(),
    DAY: DateType(),
    "created_hour": IntegerType(),
    "created_day_of_week": StringType(),
    "created_is_weekend": BooleanType(),
    "resolution_time_hours": DoubleType(),
    "is_data_quality_issue": BooleanType(),
    "resolution_time_bucket": StringType(),
    "is_closed": BooleanType(),
    "is_overdue": BooleanType(),
}
SILVER_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype in _SILVER_COLUMN_TYPES.items()]
)
SILVER_COLUMNS = tuple(_SILVER_COLUMN_TYPES)

# Columns that identify and order the fetched versions of a request.
VERSION_SCHEMA = (
    StructType().add("fetched_at", TimestampNTZType()).add("refetch_id", LongType())
)

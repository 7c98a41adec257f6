"""Input table definitions. Each table is stored as `<name>.parquet` in the data folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.schemas import SOURCE_FIELDS
from civiclake.sources import files

# Rows per task above which repartitioning is worthwhile, for normal and expensive per-row work.
REPARTITION_ROWS = 300_000
REPARTITION_COSTLY_ROWS = 25_000

_SOURCE_COLUMNS = ", ".join(f"{name} string" for name in SOURCE_FIELDS)


@dataclass(frozen=True)
class InputTable:
    """An input table and the schema that jobs depend on."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, costly: bool = False
    ) -> DataFrame:
        """Read with the declared schema. Set `costly` if downstream per-row work is expensive."""
        path = self.path(data_dir)
        return _repartition_unsplittable(
            spark.read.schema(self.schema).parquet(path), path, costly
        )

    def read_as_stored(
        self, spark: SparkSession, data_dir: str, costly: bool = False
    ) -> DataFrame:
        """Read with the schema inferred from the files, for jobs that validate or preserve it."""
        path = self.path(data_dir)
        return _repartition_unsplittable(spark.read.parquet(path), path, costly)


SERVICE_REQUESTS = InputTable(
    "service_requests",
    f"{_SOURCE_COLUMNS}, incident_address string, "
    "location struct<type: string, coordinates: array<double>>",
)
REQUEST_REFETCHES = InputTable(
    "request_refetches",
    f"refetch_id bigint, fetched_at timestamp_ntz, {_SOURCE_COLUMNS}",
)
BRONZE_FILES = InputTable(
    "bronze_files", "file_id bigint, run_id bigint, file_name string, body string"
)
BRONZE_MANIFESTS = InputTable(
    "bronze_manifests",
    "run_id bigint, total_pages bigint, total_records bigint, page_files array<string>",
)
DASHBOARD_FILTERS = InputTable(
    "dashboard_filters",
    "filter_id bigint, districts array<bigint>, complaint_types array<string>, "
    "date_from date, date_to date",
)
DATA_DICTIONARY = InputTable(
    "data_dictionary", "field_name string, allowed_value string"
)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _repartition_unsplittable(df: DataFrame, path: str, costly: bool) -> DataFrame:
    """Repartition a single-file export with a few large row groups, which a scan cannot split."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_row_groups, num_rows = files.parquet_row_groups(spark, path) or (0, 0)
    has_large_row_groups = num_rows > num_row_groups * (
        REPARTITION_COSTLY_ROWS if costly else REPARTITION_ROWS
    )
    return (
        df.repartition(parallelism)
        if has_large_row_groups and num_row_groups * 4 <= parallelism
        else df
    )

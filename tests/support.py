"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from itertools import islice, takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.crosscheck import statement
from civiclake.functions.text import ASCII_WHITE_SPACE
from civiclake.silver.cleaning import clean_requests
from civiclake.snapshot import AS_OF
from civiclake.sources.tables import (
    REQUEST_REFETCHES,
    SERVICE_REQUESTS,
    InputTable,
    local_table,
)

# The default creation timestamp falls on a Wednesday.
CREATED = datetime(2026, 4, 1, 8, 0)


def iso_timestamp(base_time: datetime = CREATED, **offset: float) -> str:
    """Return a timestamp in the feed's ISO format, shifted by any `timedelta` arguments."""
    shifted = base_time + timedelta(**offset)
    return shifted.isoformat(
        timespec="microseconds" if shifted.microsecond % 1000 else "milliseconds"
    )


def record(key: object = "1", **fields: object) -> dict:
    """Build a raw record for an open request. Fields with no value or default are null."""
    defaults = {
        "created_date": iso_timestamp(),
        "status": "Open",
        "agency": "ROAD",
        "complaint_type": "Crater",
    }
    return {"unique_key": None if key is None else str(key), **defaults, **fields}


def closed_record(key: object = "1", hours: float = 1, **fields: object) -> dict:
    """Build a raw record for a request closed the given number of hours after creation."""
    created_at = datetime.fromisoformat(
        str(fields.get("created_date", iso_timestamp()))
    )
    return record(
        key,
        **{
            "status": "Closed",
            "closed_date": iso_timestamp(created_at, hours=hours),
            **fields,
        },
    )


def version(refetch_id: int, hours_after_snapshot: float, fields: Mapping) -> dict:
    """Build a record version refetched the given number of hours after the snapshot."""
    return {
        "refetch_id": refetch_id,
        "fetched_at": AS_OF + timedelta(hours=hours_after_snapshot),
        **fields,
    }


def make_input_df(
    spark: SparkSession, table: InputTable, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from `rows` using the input table's schema."""
    schema = StructType.fromDDL(table.schema)
    return local_table(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def raw(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw service requests."""
    return make_input_df(spark, SERVICE_REQUESTS, records)


def refetches(spark: SparkSession, versions: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of refetched record versions."""
    return make_input_df(spark, REQUEST_REFETCHES, versions)


def silver(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Clean raw records into a Silver DataFrame."""
    return clean_requests(raw(spark, records), AS_OF)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def data_files(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under `directory` to its modification time."""
    paths = Path(directory).rglob("part-*")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Whitespace literals in cleaning expressions contain newlines that would split plan lines.
    plan = plan.replace(ASCII_WHITE_SPACE, " ")
    return re.sub(r"(?m)^( *)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)


def capture_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Call `action` and return the metrics of each Spark stage that ran during the call."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages() -> Iterable:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            stages_newest_first
        ).iterator()

    last_stage_id = max(
        (stage.stageId() for stage in islice(iter_stages(), 1)), default=-1
    )
    action()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages()))


def rows_read_and_written(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Call `action` and return the number of rows Spark read from and wrote to files."""
    stages = capture_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths of intermediate results in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))


def brute_force_components(edges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Find connected components by brute force and return the sorted nodes of each."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(nodes) for node, nodes in components.items() if node == min(nodes)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and within a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement_name: str
) -> None:
    """Assert that `actual` matches the result of the named SQL statement run on `data_dir`."""
    assert_same_rows(actual, run_sql(data_dir, statement(statement_name)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted

"""Test that approximate reports stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from civiclake.crosscheck import with_dependencies
from civiclake.insights import addresses, queries
from tests.support import assert_matches_sql, run_sql, values

SORTED_HOURS_SQL = """
-- uses: silver_rows
SELECT complaint_type, list_sort(list(resolution_time_hours)) AS hours
FROM silver_rows WHERE resolution_time_hours IS NOT NULL GROUP BY ALL ORDER BY ALL
"""
SLICE_ADDRESSES_SQL = """
-- uses: addressed_rows, slices of addressed_rows
SELECT filter_id, count(address) AS volume, count(DISTINCT address) AS addresses
FROM dashboard_filters LEFT JOIN slices USING (filter_id) GROUP BY ALL ORDER BY ALL
"""


def exact_rows(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_dependencies(sql)).to_pylist()
    ]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_percentile_rank_error_is_within_half_a_percent(spark, data_dirs, data):
    actual = values(queries.approx_resolution_percentiles(spark, data_dirs[data]))
    expected = exact_rows(data_dirs[data], SORTED_HOURS_SQL)
    for (complaint_type, count, *estimates), (expected_type, hours) in zip(
        actual, expected, strict=True
    ):
        assert (complaint_type, count) == (expected_type, len(hours))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_distinct_address_counts_are_within_five_percent(spark, data_dirs, data):
    actual = values(queries.approx_distinct_addresses(spark, data_dirs[data]))
    assert actual == [
        (filter_id, volume, pytest.approx(distinct_count, rel=0.05))
        for filter_id, volume, distinct_count in exact_rows(
            data_dirs[data], SLICE_ADDRESSES_SQL
        )
    ]


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    address = (
        F.when(row_id % 1000 == 1, "just chronic")
        .when(row_id % 2500 == 2, "not quite")
        .when(row_id % 4 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    result_df = addresses.find_frequent_addresses(
        spark.range(600_000).select(address.alias("address"))
    )
    assert values(result_df) == [
        ("hot", pytest.approx(150_000, abs=150), 600_000),
        ("just chronic", pytest.approx(600, abs=150), 600_000),
    ]


def test_repeat_after_closure_is_exact_with_skewed_addresses(
    spark, data_dirs, at_scale
):
    result_df = queries.repeat_after_closure(spark, data_dirs["awkward"])
    assert_matches_sql(result_df, data_dirs["awkward"], "repeat_after_closure")

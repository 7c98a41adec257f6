"""Address-level reports over Silver rows with a normalised `address` column."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.dashboard.filters import FILTER_ID, FilterSets
from civiclake.functions.measures import sum_or_zero
from civiclake.functions.times import time_slot
from civiclake.gold.store import GoldStore
from civiclake.operators.lookups import Lookup
from civiclake.operators.reshaping import explode_variants, union_all
from civiclake.schemas import DAY, DISTRICT
from civiclake.session import shuffle_partitions

SKETCH_TABLE = "address_sketches"
# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches are exact and small.
SKETCH_PRECISION = 14


def repeats_after_closure(
    requests: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count closures per complaint type that recur at the same address within `max_gap`.

    To avoid a range join between closures and reports, time is bucketed into slots of `max_gap`.
    A closure has a repeat if the last report in its slot is later, or the first report in the next
    slot is within `max_gap`. Each closure looks up only those two timestamps.
    """
    keys = ["address", "complaint_type"]
    created = F.col("created_date")
    closed = F.col("closed_date")
    slot = time_slot(created, max_gap)
    slot_variants = explode_variants(
        [{"slot": slot, "is_own": True}, {"slot": slot - 1, "is_own": False}]
    )
    report_times = (
        requests.select(*keys, created, slot_variants)
        .groupBy(*keys, "slot")
        .agg(
            F.max(F.when(F.col("is_own"), created)).alias("last_report"),
            F.min(F.when(~F.col("is_own"), created)).alias("next_report"),
        )
    )
    closures = requests.filter(F.col("is_closed") & (closed >= created)).select(
        *keys, closed, time_slot(closed, max_gap).alias("slot")
    )
    has_repeat = (F.col("last_report") > closed) | (
        F.col("next_report") - closed <= F.lit(max_gap)
    )
    return (
        Lookup(report_times, [*keys, "slot"])
        .join(closures, "left")
        .groupBy("complaint_type")
        .agg(F.count("*").alias("closures"), F.count_if(has_repeat).alias("came_back"))
        .withColumn("repeat_rate", F.col("came_back") / F.col("closures"))
    )


def write_address_sketches(requests: DataFrame, gold_dir: str) -> DataFrame:
    """Write HyperLogLog address sketches per district, complaint type and day, and read them back.

    Distinct counts are not additive, but sketches can be merged for any filter set.
    """
    sketches = requests.groupBy(DISTRICT, "complaint_type", DAY).agg(
        F.count("*").alias("volume"),
        F.hll_sketch_agg("address", SKETCH_PRECISION).alias("sketch"),
    )
    gold = GoldStore(requests.sparkSession, gold_dir)
    gold.register({SKETCH_TABLE: gold.write(SKETCH_TABLE, sketches)})
    return gold.read(SKETCH_TABLE)


def estimate_distinct_addresses(sketches: DataFrame, filters: FilterSets) -> DataFrame:
    """Estimate distinct addresses per filter set, along with their exact request count."""
    filtered_sketches = union_all(
        [filters.by_all(sketches), filters.table.select(FILTER_ID)]
    )
    return filtered_sketches.groupBy(FILTER_ID).agg(
        sum_or_zero("volume").alias("addressed_volume"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
            "approx_addresses"
        ),
    )


def find_frequent_addresses(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find addresses that account for at least `min_share` of `requests`, with estimated volumes.

    Only fixed-size frequent-item sketches are shuffled, not raw addresses. The error is under a
    quarter of `min_share`, so there are no false negatives and nothing below half that share is
    returned.
    """
    # The error of a sketch that tracks k items is at most 2.625 / k of the row count.
    max_items_tracked = F.lit(math.ceil(11 / min_share))
    max_results = F.lit(math.ceil(2 / min_share))
    bucket_id = F.spark_partition_id() % shuffle_partitions(requests.sparkSession)
    partial_sketches = (
        requests.select("address", bucket_id.alias("lane"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("volume"),
            F.call_function(
                "approx_top_k_accumulate", F.col("address"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so empty input yields no rows; a global sketch merge would fail on it.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("volume").alias("addressed_volume"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    candidates = merged.select(
        F.inline(top_k).alias("address", "approx_volume"), "addressed_volume"
    )
    return candidates.filter(
        F.col("approx_volume") >= F.col("addressed_volume") * min_share * 0.75
    )

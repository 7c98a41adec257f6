"""Reports on demand trends over time and on district versus citywide demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.functions.times import week_start
from civiclake.gold.tables import request_summary, count_requests, drop_null_districts
from civiclake.operators.ranking import with_dense_rank
from civiclake.operators.reshaping import explode_literals
from civiclake.schemas import CHANNEL, DAY, DISTRICT


def weekly_trends(silver: DataFrame) -> DataFrame:
    """Compute the trend measures and week-over-week growth per calendar week, starting Monday."""
    weekly_summary = request_summary(silver, week_start(F.col(DAY)).alias("week_start"))
    # Emit each week twice: keyed by its own start date and by that of the following week.
    exploded = weekly_summary.select("*", explode_literals(["shift"], [(0,), (7,)]))
    is_current_week = F.col("shift") == 0
    with_previous = exploded.groupBy(
        F.date_add("week_start", "shift").alias("week_start")
    ).agg(
        *[
            F.max(F.when(is_current_week, F.col(name))).alias(name)
            for name in weekly_summary.columns[1:]
        ],
        sum_or_zero(F.when(~is_current_week, F.col("total_volume"))).alias(
            "previous_volume"
        ),
    )
    growth = F.try_divide(
        F.col("total_volume") - F.col("previous_volume"), "previous_volume"
    )
    return with_previous.filter(F.col("total_volume").isNotNull()).withColumn(
        "volume_growth", growth
    )


def peak_days(
    silver: DataFrame, baseline_days: int = 28, factor: float = 2, min_volume: int = 5
) -> DataFrame:
    """Return days when an agency's volume was at least `factor` times its trailing daily mean.

    Days without requests count as zero in the mean. Days without enough history for a full
    baseline window are excluded.
    """
    daily_counts = count_requests(silver, "agency", DAY)
    baseline_window = (
        Window.partitionBy("agency")
        .orderBy(F.unix_date(DAY))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = (
        F.coalesce(F.sum("volume").over(baseline_window), F.lit(0)) / baseline_days
    )
    # The filter is always true, but referencing `volume` lets Spark reuse the counts without a rescan.
    first_day = daily_counts.filter(F.col("volume") > 0).agg(F.min(DAY)).scalar()
    return (
        daily_counts.withColumn("baseline", baseline)
        .filter(F.datediff(DAY, first_day) >= baseline_days)
        .filter(
            F.col("volume") >= F.greatest(F.lit(min_volume), F.col("baseline") * factor)
        )
        .withColumn("peak_ratio", F.try_divide("volume", "baseline"))
    )


def complaint_lift(silver: DataFrame) -> DataFrame:
    """Compute each complaint type's share per district, its citywide share and their ratio (lift)."""
    counts = count_requests(drop_null_districts(silver), DISTRICT, "complaint_type")
    return with_dense_rank(
        _with_shares(counts, counts, "complaint_type", "lift"), DISTRICT
    )


def channel_adoption(silver: DataFrame) -> DataFrame:
    """Compare each channel's district and citywide shares, including zero-volume combinations."""
    counts = count_requests(drop_null_districts(silver), DISTRICT, CHANNEL)
    volume_by_channel = F.map_from_entries(F.collect_list(F.struct(CHANNEL, "volume")))
    citywide_volumes = (
        counts.groupBy(CHANNEL)
        .agg(F.sum("volume").alias("volume"))
        .agg(volume_by_channel)
        .scalar()
    )
    dense_counts = (
        counts.groupBy(DISTRICT)
        .agg(volume_by_channel.alias("used"))
        .withColumn("channels", F.map_keys(citywide_volumes))
        .withColumn(CHANNEL, F.explode("channels"))
        .select(DISTRICT, CHANNEL, F.col("used")[F.col(CHANNEL)].alias("volume"))
        .fillna({"volume": 0})
    )
    return _with_shares(dense_counts, counts, CHANNEL, "adoption_ratio")


def _with_shares(
    df: DataFrame, counts: DataFrame, dimension_col: str, ratio_col: str
) -> DataFrame:
    grand_total = counts.agg(F.sum("volume")).scalar()
    shares = {
        "district_share": F.col("volume")
        / F.sum("volume").over(Window.partitionBy(DISTRICT)),
        "citywide_share": F.sum("volume").over(Window.partitionBy(dimension_col))
        / grand_total,
    }
    return df.withColumns(shares).withColumn(
        ratio_col, F.col("district_share") / F.col("citywide_share")
    )

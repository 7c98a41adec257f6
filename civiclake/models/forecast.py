"""Forecast each agency's daily volume, for staffing."""

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.reshaping import explode_literals, fill_missing_days
from civiclake.schemas import DAY

# Candidate lookback windows in weeks, each with an error multiplier. Short windows are noisy, so
# they are selected only when they perform clearly better, as they do after a level shift.
LOOKBACK_PENALTIES = {8: 1.0, 3: 1.2, 1: 1.4}
BACKTEST_WEEKS = 3


def forecast_volume(
    history: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    lookback_penalties: Mapping[int, float] = LOOKBACK_PENALTIES,
    backtest_weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Return `predicted_volume` per agency and `forecast_date` from its earlier daily `volume`.

    The forecast is the median of the same weekday in recent weeks, which is robust to outliers such
    as storm days. Each agency's lookback is selected by backtesting every window in
    `lookback_penalties` on the last `backtest_weeks`, so the history used spans the longest window
    plus the backtest. Days without requests count as zero from the start of the history onwards.
    """
    history = history.filter(F.col(DAY) < start_date)
    history_span = timedelta(weeks=max(lookback_penalties) + backtest_weeks)
    history_end = start_date - timedelta(days=1)
    history_start = history.filter(F.col("volume") > 0).agg(F.min(DAY)).scalar()
    recent = fill_missing_days(
        history, "agency", DAY, start_date - history_span, history_end
    ).filter(F.col(DAY) >= history_start)

    # Each fold holds out the latest weeks and predicts the first one; no holdout is the forecast.
    param_grid = product(lookback_penalties.items(), range(backtest_weeks + 1))
    folds = explode_literals(
        ("memory", "handicap", "hidden"),
        [(*candidate, holdout_weeks) for candidate, holdout_weeks in param_grid],
    )
    age_weeks = F.floor(F.datediff(F.lit(history_end), DAY) / 7) - F.col("hidden")
    fold_results = (
        recent.select("*", folds)
        .groupBy(
            "agency", "memory", "handicap", "hidden", F.weekday(DAY).alias("weekday")
        )
        .agg(
            F.median(
                F.when(age_weeks.between(0, F.col("memory") - 1), F.col("volume"))
            ).alias("guess"),
            F.max(F.when(age_weeks == -1, F.col("volume"))).alias("truth"),
        )
    )
    weighted_error = F.abs(F.col("guess") - F.col("truth")) * F.col("handicap")
    errors = fold_results.withColumn(
        "error", F.sum(weighted_error).over(Window.partitionBy("agency", "memory"))
    )
    weekday_forecasts = (
        errors.filter(F.col("hidden") == 0)
        .groupBy("agency", "weekday")
        .agg(F.min_by("guess", F.struct("error", "handicap")).alias("guess"))
    )
    weekday_map = F.map_from_entries(F.collect_list(F.struct("weekday", "guess")))
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(history_end + timedelta(days=horizon_days))
    )
    prediction = F.coalesce(F.col("week")[F.weekday("forecast_date")], "any_day")
    return (
        weekday_forecasts.groupBy("agency")
        .agg(weekday_map.alias("week"), F.avg("guess").alias("any_day"))
        .withColumn("forecast_date", F.explode(forecast_dates))
        .select("agency", "forecast_date", prediction.alias("predicted_volume"))
    )

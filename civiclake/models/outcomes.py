"""Predict at intake how long a request will take, and whether it will miss its due date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.models.additive import AdditiveScore

# Prior weights, as pseudo-counts of requests, for effects on log hours and per-type breach rates.
HOURS_SHRINKAGE = 15.0
BREACH_RATE_PRIOR = 2.0
# The precision of the prior for an effect on the log odds of a breach.
BREACH_SHRINKAGE = 6.0


def predict_resolution_hours(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `predicted_hours` to the requests, using a model fitted on the resolved training rows.

    Uses medians of log durations so that the few requests that take months do not dominate. Effects
    of rare levels are shrunk towards zero. Returns no rows if there is no training data.
    """
    resolved = training.withColumn(
        "log_hours", F.log1p("resolution_time_hours")
    ).filter(F.col("closed_date") >= F.col("created_date"))
    log_hours = F.col("log_hours")
    row_count = F.count("*")
    baselines = resolved.rollup("complaint_type").agg(_median(log_hours).alias("score"))
    effect = (
        _median(log_hours - F.col("score")) * row_count / (row_count + HOURS_SHRINKAGE)
    )
    model = AdditiveScore.fit(resolved, baselines, effect)
    hours = F.greatest(F.expm1("score"), F.lit(0.0))
    return _predict(model, requests, "predicted_hours", hours)


def with_breach_label(silver: DataFrame) -> DataFrame:
    """Keep requests with a due date and add `breached`, null until closed with a `closed_date`."""
    breached = F.when(F.col("is_closed"), F.col("closed_date") > F.col("due_date"))
    return silver.filter(F.col("due_date").isNotNull()).withColumn("breached", breached)


def predict_breach_probability(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `breach_probability` to the requests, fitted on training rows with a `breached` label.

    This is a logistic model that starts from each type's breach rate and takes one regularised
    Newton step for each effect. Returns no rows if there is no labelled training data.
    """
    labelled = training.filter(F.col("breached").isNotNull())
    counts = labelled.rollup("complaint_type").agg(
        F.count_if("breached").alias("missed"),
        F.count_if(~F.col("breached")).alias("met"),
    )
    overall_rate = counts.agg(
        (F.max("missed") + 1) / (F.max("missed") + F.max("met") + 2)
    ).scalar()
    smoothed_missed = F.col("missed") + BREACH_RATE_PRIOR * overall_rate
    smoothed_met = F.col("met") + BREACH_RATE_PRIOR * (1 - overall_rate)
    baselines = counts.select(
        "complaint_type", F.log(smoothed_missed / smoothed_met).alias("score")
    )

    probability = 1 / (1 + F.exp(-F.col("score")))
    gradient = F.sum(F.col("breached").cast("double") - probability)
    effect = gradient / (F.sum(probability * (1 - probability)) + BREACH_SHRINKAGE)
    model = AdditiveScore.fit(labelled, baselines, effect)
    return _predict(model, requests, "breach_probability", probability)


def _predict(
    model: AdditiveScore | None,
    requests: DataFrame,
    output_col: str,
    prediction_expr: Column,
) -> DataFrame:
    scored = (
        model.apply(requests)
        if model
        else requests.limit(0).withColumn("score", F.lit(0.0))
    )
    return scored.withColumn(output_col, prediction_expr).drop("score")


def _median(values: Column) -> Column:
    quantiles = F.percentile_approx(values, [0.499, 0.501], 1000)
    return (quantiles[0] + quantiles[1]) / 2

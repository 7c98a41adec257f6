"""Named model queries, each run against a data directory.

Every model uses a time-based split: it is fitted only on earlier requests and applied to later
ones. Actual outcomes are returned alongside the predictions for evaluation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.geo import on_globe
from civiclake.gold.tables import count_requests
from civiclake.models import districts, forecast, outcomes
from civiclake.schemas import DAY, DISTRICT
from civiclake.snapshot import AS_OF, silver_rows
from civiclake.sources.scratch import materialize

HOLDOUT_START = AS_OF.date() - timedelta(weeks=4)
FORECAST_START = AS_OF.date() - timedelta(weeks=2)

_REQUEST_COLUMNS = ("unique_key", "created_date")


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of each request from the last four weeks."""
    silver = silver_rows(spark, data_dir)
    is_training = F.col(DAY) < HOLDOUT_START
    predictions = outcomes.predict_resolution_hours(
        silver.filter(is_training), silver.filter(~is_training)
    )
    return predictions.select(
        *_REQUEST_COLUMNS, "complaint_type", "resolution_time_hours", "predicted_hours"
    )


def sla_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the SLA breach probability of each request from the last four weeks."""
    with_due_date = outcomes.with_breach_label(silver_rows(spark, data_dir))
    is_training = F.col(DAY) < HOLDOUT_START
    predictions = outcomes.predict_breach_probability(
        with_due_date.filter(is_training), with_due_date.filter(~is_training)
    )
    return predictions.select(
        *_REQUEST_COLUMNS,
        "complaint_type",
        "due_date",
        "breached",
        "breach_probability"
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's daily volume for the last two weeks, alongside its actual volume."""
    daily_counts = materialize(
        count_requests(silver_rows(spark, data_dir), "agency", DAY)
    )
    actuals = daily_counts.toDF("agency", "forecast_date", "actual_volume")
    predictions = forecast.forecast_volume(daily_counts, FORECAST_START)
    return actuals.join(predictions, ["agency", "forecast_date"], "right").fillna(
        {"actual_volume": 0}
    )


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district of geocoded requests that lack one or are from the last four weeks."""
    geocoded = silver_rows(spark, data_dir, costly=True).filter(on_globe())
    geocoded = materialize(
        geocoded.select(*_REQUEST_COLUMNS, "latitude", "longitude", DISTRICT, DAY)
    )
    is_training = F.col(DISTRICT).isNotNull() & (F.col(DAY) < HOLDOUT_START)
    return districts.predict_district(
        geocoded.filter(is_training), geocoded.filter(~is_training)
    ).drop(DAY)

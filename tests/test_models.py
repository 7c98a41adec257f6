"""Test that models beat simple baselines on holdout data without target leakage."""

from datetime import date, timedelta

import numpy as np
import pytest

from civiclake.functions.geo import on_globe
from civiclake.models import districts, forecast, outcomes, queries
from civiclake.schemas import DAY
from civiclake.snapshot import silver_rows
from civiclake.sources.tables import local_table
from tests.support import closed_record, iso_timestamp, record, silver, values


@pytest.fixture(scope="module")
def history(spark, data_dirs):
    return (
        silver_rows(spark, data_dirs["medium"])
        .withColumn("on_globe", on_globe())
        .toPandas()
    )


@pytest.fixture(scope="module")
def past(history):
    return history[history[DAY] < queries.HOLDOUT_START]


def test_resolution_model_beats_per_type_median(spark, data_dirs, history, past):
    predicted = queries.resolution_time_model(spark, data_dirs["medium"]).toPandas()
    assert len(predicted) == len(history) - len(past)
    assert (
        np.isfinite(predicted.predicted_hours).all()
        and (predicted.predicted_hours >= 0).all()
    )

    def log_mae(hours):
        return (
            (np.log1p(hours) - np.log1p(predicted.resolution_time_hours)).abs().mean()
        )

    medians = past.groupby("complaint_type").resolution_time_hours.median()
    baseline = predicted.complaint_type.map(medians).fillna(
        past.resolution_time_hours.median()
    )
    assert log_mae(predicted.predicted_hours) < 0.97 * log_mae(baseline)


def test_breach_model_beats_per_type_breach_rate(spark, data_dirs, past):
    predicted = queries.sla_breach_model(spark, data_dirs["medium"]).toPandas()
    assert predicted.breach_probability.between(0, 1).all()

    def brier_score(probability):
        return ((probability - predicted.breached.astype(float)) ** 2).mean()

    closed = past[past.is_closed].dropna(subset=["closed_date", "due_date"])
    breached = closed.closed_date > closed.due_date
    rates = breached.groupby(closed.complaint_type).mean()
    baseline = predicted.complaint_type.map(rates).fillna(breached.mean())
    assert brier_score(predicted.breach_probability) < 0.97 * brier_score(baseline)


def test_predictions_ignore_outcomes_and_handle_unseen_categories(spark):
    def make_labelled_df(*records):
        with_due_date = [
            {**fields, "due_date": iso_timestamp(hours=5)} for fields in records
        ]
        return outcomes.with_breach_label(silver(spark, with_due_date))

    training_df = make_labelled_df(*[closed_record(hours=hours) for hours in (1, 2, 9)])
    requests_df = make_labelled_df(
        record(1), closed_record(2, 999), record(3, complaint_type="New")
    )
    for predict in (
        outcomes.predict_resolution_hours,
        outcomes.predict_breach_probability,
    ):
        open_pred, closed_pred, unseen_pred = (
            row[-1] for row in values(predict(training_df, requests_df))
        )
        assert open_pred == closed_pred
        assert 0 < unseen_pred < 9


def test_outcome_models_learn_synthetic_district_effect(spark):
    def make_request(district, hours):
        return closed_record(
            district, hours, council_district=district, due_date=iso_timestamp(hours=20)
        )

    typical_hours = {"1": 10, "2": 40, "N/A": 20}
    training = [
        make_request(district, hours * factor)
        for district, hours in typical_hours.items()
        for factor in [0.4, 0.7, 0.9, 1.1, 1.4, 2.5, -1] * 40
    ]
    training = outcomes.with_breach_label(silver(spark, training))
    holdout = outcomes.with_breach_label(
        silver(spark, [make_request(d, 1) for d in typical_hours])
    )
    hours = [
        row[-1] for row in values(outcomes.predict_resolution_hours(training, holdout))
    ]
    assert hours == pytest.approx(list(typical_hours.values()), rel=0.1)
    probabilities = [
        row[-1]
        for row in values(outcomes.predict_breach_probability(training, holdout))
    ]
    assert probabilities == pytest.approx([1 / 7, 5 / 7, 3 / 7], abs=0.07)


def test_resolution_model_is_robust_to_zero_duration_closures(spark):
    training_df = silver(
        spark, [closed_record(hours=0)] * 200 + [closed_record(hours=50)] * 300
    )
    predicted = outcomes.predict_resolution_hours(
        training_df, silver(spark, [record()])
    )
    assert values(predicted, "predicted_hours") == [pytest.approx(50)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs, history):
    predicted = queries.daily_volume_forecast(spark, data_dirs["medium"]).collect()
    volumes = history.groupby(["agency", DAY]).size()
    start = queries.FORECAST_START
    assert len(predicted) == 14 * history[history[DAY] < start].agency.nunique()
    error = baseline_error = 0
    for agency, day, actual, prediction in predicted:
        assert actual == volumes.get((agency, day), 0) and prediction >= 0
        baseline_day = start + timedelta(days=(day - start).days % 7 - 7)
        error += abs(prediction - actual)
        baseline_error += abs(volumes.get((agency, baseline_day), 0) - actual)
    assert error < 0.9 * baseline_error


def test_forecast_tracks_level_shift_and_ignores_spikes_and_future_data(spark):
    start = date(2026, 6, 1)
    rows = [
        (agency, start - timedelta(days=lag), 999 if lag <= 0 else volume)
        for lag in range(-3, 80)
        for agency, volume in (
            ("storm", 90 if lag == 2 else 10),
            ("grown", 50 if lag < 22 else 10),
        )
    ]
    counts_df = local_table(spark, rows, f"agency string, {DAY} date, volume bigint")
    predicted = forecast.forecast_volume(counts_df, start)
    assert set(values(predicted, "agency", "predicted_volume")) == {
        ("grown", 50),
        ("storm", 10),
    }


def test_district_imputation_is_as_accurate_as_nearest_median_baseline(
    spark, data_dirs, past
):
    predicted = queries.district_imputation(spark, data_dirs["medium"]).toPandas()
    coord_cols = ["latitude", "longitude"]
    medians = (
        past[past.on_globe.eq(True)].groupby("council_district")[coord_cols].median()
    )
    assert set(predicted.predicted_district) <= set(medians.index)
    labelled = predicted.dropna(subset="council_district")
    distances = (
        (labelled[coord_cols].to_numpy()[:, None] - medians.to_numpy()) ** 2
    ).sum(axis=2)
    baseline = (
        medians.index[distances.argmin(axis=1)] == labelled.council_district
    ).mean()
    assert (
        labelled.predicted_district == labelled.council_district
    ).mean() >= baseline - 0.01


def test_district_voting_handles_enclaves_and_ignores_existing_label(spark):
    def make_request(key, longitude, district):
        return record(
            key, latitude="0", longitude=str(longitude), council_district=str(district)
        )

    training = (
        [make_request(0, 0, 1)] * 5
        + [make_request(0, 10, 2)] * 5
        + [make_request(0, 1, 2)] * 2
        + [make_request(0, 1, 1)]
    )
    requests_df = silver(
        spark, [make_request("enclave", 1, 1), make_request("field", 3, 2)]
    )
    predicted = districts.predict_district(silver(spark, training), requests_df)
    assert values(predicted, "unique_key", "predicted_district") == [
        ("enclave", 2),
        ("field", 1),
    ]

"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hazeline.models import correction, daily_patterns, faults, forecast
from tests.awkward import EdgeCaseTables
from tests.support import (
    InputFolder,
    assert_matches_reference_sql,
    read_sample_table,
    values,
)

CUTOFF = datetime(2025, 11, 1)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_correction_at_least_halves_mean_absolute_error(
    spark, large_dir, settings, warehouse
):
    predictions_df = correction.sensor_correction_model(spark, large_dir, settings)
    assert_matches_reference_sql(
        predictions_df.drop("predicted_pm25"), "hours_to_correct", large_dir
    )
    pdf = predictions_df.toPandas()
    raw_mae, model_mae = (
        (pdf[name] - pdf.monitor_pm25).abs().mean()
        for name in ("sensor_pm25", "predicted_pm25")
    )
    assert len(pdf) >= 200 and pdf.hour_start.min() >= CUTOFF
    assert model_mae <= raw_mae / 2
    assert tuple(warehouse.table("sensor_correction_quality").first()) == pytest.approx(
        (len(pdf), raw_mae, model_mae)
    )
    assert PipelineModel.load(warehouse.file("sensor_correction_model")).stages


def test_forecast_outperforms_persistence_baseline(
    spark, sample_dir, settings, warehouse
):
    predictions_df = forecast.pm25_forecast_model(spark, sample_dir, settings)
    assert_matches_reference_sql(
        predictions_df.drop("predicted_pm25"), "hours_to_forecast", sample_dir
    )
    pdf = predictions_df.toPandas()
    log_errors = [
        np.log1p(pdf[name]) - np.log1p(pdf.actual_pm25)
        for name in ("predicted_pm25", "current_pm25")
    ]
    rmsle, baseline_rmsle = (np.sqrt((error**2).mean()) for error in log_errors)
    assert len(pdf) >= 5_000 and rmsle < baseline_rmsle
    assert tuple(warehouse.table("pm25_forecast_quality").first()) == pytest.approx(
        (len(pdf), rmsle, baseline_rmsle)
    )


def test_held_out_faulty_sensors_score_higher(spark, large_dir, settings, warehouse):
    predictions_df = faults.faulty_sensor_model(spark, large_dir, settings)
    assert_matches_reference_sql(
        predictions_df.drop("score"), "sensors_to_score", large_dir
    )
    pdf = predictions_df.toPandas()
    faulty_scores, healthy_scores = (
        pdf.score[pdf.held_out & (pdf.label == label)].to_numpy() for label in (1, 0)
    )
    roc_auc = (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2
    assert pdf.score.between(0, 1).all() and roc_auc >= 0.8
    assert warehouse.table("faulty_sensor_quality").first().roc_area == pytest.approx(
        roc_auc, abs=0.01
    )


def test_daily_pattern_clusters_converge_and_outperform_peak_hour_baseline(
    spark, sample_dir, settings, warehouse
):
    pdf = daily_patterns.daily_pattern_clusters(spark, sample_dir, settings).toPandas()
    profiles = np.stack(pdf.profile)
    cluster_ids = pdf.cluster_id.to_numpy()

    def compute_inertia(labels):
        return sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    labels, centroids = zip(
        *values(warehouse.table("daily_patterns"), "cluster_id", "profile")
    )
    np.testing.assert_allclose(
        centroids, [profiles[cluster_ids == label].mean(axis=0) for label in labels]
    )
    nearest_ids = np.array(labels)[
        np.linalg.norm(profiles[:, None] - np.array(centroids), axis=2).argmin(axis=1)
    ]
    assert (nearest_ids == cluster_ids).mean() >= 0.99
    assert compute_inertia(cluster_ids) <= compute_inertia(profiles.argmax(axis=1) // 6)


def test_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(daily_patterns, "MOST_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        daily_patterns.daily_pattern_clusters(spark, sample_dir)


def test_profiles_are_medians_by_hour_of_day(spark, sample_dir):
    history = (
        read_sample_table("reading_history", "sf0.01").to_pandas().sort_values("utc_ts")
    )
    history["pm25"] = history.corrected_pm25.where(
        history.source == "purple_air", history.raw_pm25
    ).clip(lower=0)
    hourly = history.groupby(["source", "unit_id", history.utc_ts.dt.floor("h")]).tail(
        1
    )
    medians = (
        hourly.groupby(["source", "unit_id", hourly.utc_ts.dt.hour])
        .pm25.median()
        .unstack()
        .dropna()
    )
    expected = {
        unit: pytest.approx(list(day / day.mean()))
        for unit, day in medians.iterrows()
        if day.mean() > 0
    }
    profiles_df = daily_patterns.build_daily_profiles(
        spark.read.parquet(f"{sample_dir}/reading_history.parquet")
    )
    assert {row[:2]: row.profile for row in profiles_df.collect()} == expected


@pytest.mark.parametrize(
    ("job", "key", "is_secret", "known"),
    [
        (
            correction.sensor_correction_model,
            ["unit_id", "hour_start"],
            lambda row: row["source"] == "permanent_monitors"
            and row["utc_ts"] >= CUTOFF,
            "true",
        ),
        (
            forecast.pm25_forecast_model,
            ["source", "unit_id", "hour_start"],
            lambda row: row["utc_ts"] >= CUTOFF.replace(hour=1),
            "hour_start = TIMESTAMP_NTZ '2025-11-01 00:00:00'",
        ),
    ],
    ids=["correction", "forecast"],
)
def test_target_values_do_not_leak_into_predictions(
    spark, sample_dir, inputs, job, key, is_secret, known
):
    def triple_readings(row):
        return row | {
            name: row[name] and row[name] * 3
            for name in ("raw_pm25", "corrected_pm25", "nowcast")
        }

    rows = read_sample_table("reading_history", "sf0.01").to_pylist()
    inputs.deliver(
        "reading_history",
        *[triple_readings(row) if is_secret(row) else row for row in rows],
    )
    inputs.deliver(
        "unit_outliers", *read_sample_table("unit_outliers", "sf0.01").to_pylist()
    )
    original, perturbed = (
        values(job(spark, d).where(known), *key, "predicted_pm25")
        for d in (sample_dir, inputs.path)
    )
    assert original and [row[-1] for row in perturbed] == pytest.approx(
        [row[-1] for row in original]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def score_sensors(faulty_ids):
        inputs = InputFolder(tmp_path / str(len(faulty_ids)))
        inputs.deliver("sensor_readings", *EdgeCaseTables(seed=5).sensor_readings())
        inputs.deliver(
            "unit_outliers",
            *[{"unit_id": unit, "unit_status": 3} for unit in faulty_ids],
        )
        return values(
            faults.faulty_sensor_model(spark, inputs.path), "sensor_index", "score"
        )

    assert score_sensors(["1", "7"]) == score_sensors(["1", "7", "5", "10"])
    assert {score for _, score in score_sensors(["5"])} == {0.5}


def test_predictions_fall_back_to_current_value_without_training_data(spark, inputs):
    inputs.deliver("reading_history", *EdgeCaseTables(seed=5).reading_history())
    corrected = correction.sensor_correction_model(spark, inputs.path).collect()
    assert corrected and all(
        row.predicted_pm25 == max(row.sensor_pm25, 0) for row in corrected
    )
    forecasts = forecast.pm25_forecast_model(spark, inputs.path).collect()
    assert forecasts and all(
        row.predicted_pm25 == row.current_pm25 for row in forecasts
    )

"""Calibrate low-cost sensors against collocated permanent monitors."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.functions.values import finite, not_negative
from hazeline.jobs.context import Run
from hazeline.models import fitting
from hazeline.plans import neighbours, sensors, units
from hazeline.runtime import materialize
from hazeline.settings import DEFAULTS, Settings

FEATURES = ("now", "recent_median", "recent_low", "day_low")
REWEIGHTINGS = 2


def sensor_correction_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on the hours before the cutoff and return corrected values from the cutoff onward."""
    ctx = Run(spark, data_dir, settings)
    examples_df = materialize(
        examples(ctx.inputs.read("reading_history"), ctx.inputs.read("unit_outliers"))
    )
    is_training = F.col("hour_start") < times.timestamp_literal(
        settings.clock or fitting.DEFAULT_CUTOFF
    )
    model = fit(examples_df.filter(is_training))
    corrected = (
        F.coalesce(not_negative(finite(fitting.linear_prediction_expr(model))), "now")
        if model
        else F.col("now")
    )
    predictions_df = examples_df.filter(~is_training).select(
        "unit_id",
        "hour_start",
        "monitor_id",
        "sensor_pm25",
        "monitor_pm25",
        corrected.alias("predicted_pm25"),
    )
    metrics_df = predictions_df.agg(
        F.count("*").alias("hours"),
        F.avg(F.abs(F.col("sensor_pm25") - F.col("monitor_pm25"))).alias(
            "mean_error_before"
        ),
        F.avg(F.abs(F.col("predicted_pm25") - F.col("monitor_pm25"))).alias(
            "mean_error_after"
        ),
    )
    return fitting.commit_model_outputs(
        ctx, "sensor_correction", model, predictions_df, metrics_df
    )


def examples(history_df: DataFrame, outliers_df: DataFrame) -> DataFrame:
    """Join each healthy sensor's hourly readings to those of its nearest monitor within 1 km.

    The :data:`FEATURES` use only the sensor's own raw values up to that hour. They use rolling medians
    and minimums rather than means, so that a single spike doesn't distort later hours.
    """
    positions_df = units.get_latest_positions(
        history_df.filter(F.col("source").isin(sensors.FEED, neighbours.MONITOR_SOURCE))
    )
    collocated_df = (
        neighbours.find_nearest_monitor(positions_df, neighbours.COLLOCATED_KM)
        .filter(F.isnotnull("monitor_id"))
        .join(outliers_df.filter(F.col("unit_status") != 0), "unit_id", "left_anti")
    )
    raw_df = units.get_latest_per_hour(history_df, "raw_pm25").filter(
        F.isnotnull("raw_pm25")
    )
    monitor_readings_df = raw_df.filter(
        F.col("source") == neighbours.MONITOR_SOURCE
    ).select(
        F.col("unit_id").alias("monitor_id"),
        "hour",
        F.col("raw_pm25").alias("monitor_pm25"),
    )
    value = not_negative("sensor_pm25")
    window = units.hourly_window()
    last_three = F.array(
        value,
        *[F.coalesce(F.lag(value, offset).over(window), value) for offset in (1, 2)]
    )
    return (
        raw_df.filter(F.col("source") == sensors.FEED)
        .withColumnRenamed("raw_pm25", "sensor_pm25")
        .join(collocated_df, units.UNIT_KEY)
        .withColumns(
            {
                "now": value,
                "recent_median": F.sort_array(last_three)[1],
                "recent_low": F.min(value).over(window.rangeBetween(-5, 0)),
                "day_low": F.min(value).over(window.rangeBetween(-23, 0)),
            }
        )
        .join(monitor_readings_df, ["monitor_id", "hour"])
        .withColumn("hour_start", times.hour_start("hour"))
        .select(
            "unit_id",
            "hour_start",
            "monitor_id",
            "sensor_pm25",
            "monitor_pm25",
            *FEATURES
        )
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a linear model that is robust to undetected faults, or return ``None`` without training data.

    Uses iteratively reweighted least squares, initialized from the median monitor-to-sensor ratio. Each
    iteration gives almost no weight to examples whose previous residual far exceeds the expected noise.
    """
    target = F.col("monitor_pm25")
    median_ratio = train_df.agg(
        F.percentile_approx(target / F.greatest("now", F.lit(1.0)), 0.5)
    ).first()[0]
    if median_ratio is None:
        return None
    estimate = F.col("now") * median_ratio
    for _ in range(REWEIGHTINGS):
        noise_scale = 5 + 0.5 * F.least(F.abs(estimate), F.abs(target))
        weight = (
            F.pow(1 + F.pow((target - estimate) / noise_scale, 2), -2) / noise_scale
        )
        model = fitting.fit_linear_regression(
            train_df, FEATURES, target, F.greatest(weight, F.lit(1e-30)), ridge=1e-4
        )
        estimate = fitting.linear_prediction_expr(model)
    return model

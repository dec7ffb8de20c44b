"""Forecast each unit's PM2.5 six hours ahead.

The model predicts the change in ``ln(1 + pm25)`` from differences between the unit's current and lagged values.
The forecast is the persistence baseline plus a damped correction, so it deviates only as far as the data support.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.functions.values import finite, not_negative
from hazeline.jobs.context import Run
from hazeline.models import fitting
from hazeline.plans import units
from hazeline.runtime import materialize
from hazeline.settings import DEFAULTS, Settings

FORECAST_HORIZON_HOURS = 6

# Each feature is the difference in mean log PM2.5 between two windows, given as hours before the current hour.
_NOW = (0, 0)
LOOKBACKS = {
    "last_hours": ((2, 1), _NOW),
    "earlier_hours": ((6, 3), _NOW),
    "half_a_day_ago": ((12, 7), _NOW),
    "last_day": ((23, 0), _NOW),
    "same_step_yesterday": (
        (25 - FORECAST_HORIZON_HOURS, 23 - FORECAST_HORIZON_HOURS),
        (25, 23),
    ),
}

# Units in the same smoke event are correlated, so the coefficients are less certain than the row count suggests.
DAMPING = 0.8


def pm25_forecast_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on targets before the cutoff and return forecasts alongside actuals from the cutoff onward."""
    ctx = Run(spark, data_dir, settings)
    cutoff = times.timestamp_literal(settings.clock or fitting.DEFAULT_CUTOFF)
    examples_df = materialize(examples(ctx.inputs.read("reading_history")))
    train_df = examples_df.filter(
        times.plus_hours("hour_start", FORECAST_HORIZON_HOURS) < cutoff
    )
    log_pm25 = F.log1p("current_pm25")
    model = None
    forecast = F.col("current_pm25")
    if not train_df.isEmpty():
        model = fitting.fit_linear_regression(
            train_df,
            list(LOOKBACKS),
            F.log1p("actual_pm25") - log_pm25,
            F.lit(1.0),
            ridge=0.01,
        )
        # Omit the intercept: it captures drift specific to the training period, such as smoke building up.
        log_change = (
            fitting.linear_prediction_expr(model, with_intercept=False) * DAMPING
        )
        forecast = F.coalesce(
            not_negative(finite(F.expm1(log_pm25 + log_change))), forecast
        )
    predictions_df = (
        examples_df.filter(F.col("hour_start") >= cutoff)
        .withColumn("predicted_pm25", forecast)
        .drop(*LOOKBACKS)
    )

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - F.log1p("actual_pm25"), 2)))

    metrics_df = predictions_df.agg(
        F.count("*").alias("hours"),
        rmsle("predicted_pm25").alias("model_log_error"),
        rmsle("current_pm25").alias("no_change_log_error"),
    )
    return fitting.commit_model_outputs(
        ctx, "pm25_forecast", model, predictions_df, metrics_df
    )


def examples(history_df: DataFrame) -> DataFrame:
    """Return hourly readings that have a target reading six hours later, with their :data:`LOOKBACKS` features."""
    window = units.hourly_window()

    def mean_log_pm25(max_lag: int, min_lag: int) -> Column:
        return (
            F.avg("level").over(window.rangeBetween(-max_lag, -min_lag))
            if max_lag
            else F.col("level")
        )

    lag_features = [
        F.coalesce(mean_log_pm25(*a) - mean_log_pm25(*b), F.lit(0.0)).alias(name)
        for name, (a, b) in LOOKBACKS.items()
    ]
    return (
        units.get_latest_per_hour(history_df, "pm25")
        .filter(F.isnotnull("pm25"))
        .withColumn("current_pm25", not_negative("pm25"))
        .withColumn("level", F.log1p("current_pm25"))
        .select(
            *units.UNIT_KEY,
            times.hour_start("hour").alias("hour_start"),
            "current_pm25",
            F.max("current_pm25")
            .over(window.rangeBetween(FORECAST_HORIZON_HOURS, FORECAST_HORIZON_HOURS))
            .alias("actual_pm25"),
            *lag_features,
        )
        .filter(F.isnotnull("actual_pm25"))
    )

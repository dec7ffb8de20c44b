"""Train a fault detection model using the outlier list as labels, and score every sensor."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import sphere, times
from hazeline.functions.values import not_negative
from hazeline.jobs.context import Run
from hazeline.models import fitting
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize
from hazeline.settings import DEFAULTS, Settings

FEATURES = (
    "low",
    "level",
    "high",
    "peak_over_level",
    "middle_spread",
    "spread",
    "variety",
    "zero_share",
    "over_area",
)

# One in every N sensors is held out of training but still scored.
HOLD_OUT_EVERY = 5
AREA_CELLS_PER_DEGREE = 2
_SCORE_STEPS = 1_000


def faulty_sensor_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a random forest on the sensors that aren't held out; return every sensor's label and score."""
    ctx = Run(spark, data_dir, settings)
    faulty_df = (
        ctx.inputs.read("unit_outliers")
        .filter(F.col("unit_status") != 0)
        .select("unit_id")
        .distinct()
    )
    sensors_df = materialize(
        build_sensor_features(ctx.inputs.read("sensor_readings"))
        .join(
            faulty_df, F.col("sensor_index").cast("string") == F.col("unit_id"), "left"
        )
        .withColumn("label", F.isnotnull("unit_id").cast("int"))
        .withColumn("held_out", F.col("sensor_index") % HOLD_OUT_EVERY == 0)
    )
    model = fit(sensors_df.filter(~F.col("held_out")))
    scored_df = (
        model.transform(sensors_df)
        if model
        else sensors_df.withColumn("score", F.lit(0.5))
    )
    predictions_df = scored_df.select("sensor_index", "label", "held_out", "score")
    return fitting.commit_model_outputs(
        ctx,
        "faulty_sensor",
        model,
        predictions_df,
        compute_roc_auc(predictions_df.filter("held_out")),
    )


def build_sensor_features(readings_df: DataFrame) -> DataFrame:
    """Compute each sensor's :data:`FEATURES` from log-transformed raw PM2.5.

    Stuck and dead sensors have few distinct values, spiking sensors peak far above their median, and biased
    sensors have a median that differs from their area's. A sensor with no values gets -1 for every feature.
    """
    log_pm25 = F.log1p(not_negative("raw_pm25"))
    quantiles = F.percentile_approx(log_pm25, [0.05, 0.25, 0.5, 0.75, 0.95], 200)
    p05, p25, median, p75, p95 = (quantiles[i] for i in range(5))
    cell = [
        F.max(F.when(sphere.is_located(), index))
        for index in sphere.grid_cell(AREA_CELLS_PER_DEGREE)
    ]
    distinct_values, distinct_hours = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), 8))
        for column in ("raw_pm25", times.hour_number("fetched_at"))
    )
    sensor_stats_df = materialize(
        readings_df.filter(F.isnotnull("sensor_index"))
        .groupBy("sensor_index")
        .agg(
            p05.alias("low"),
            median.alias("level"),
            p95.alias("high"),
            (F.max(log_pm25) - median).alias("peak_over_level"),
            F.least(p75 - median, median - p25).alias("middle_spread"),
            F.stddev_pop(log_pm25).alias("spread"),
            F.least(distinct_values / distinct_hours, F.lit(1.0)).alias("variety"),
            F.avg((log_pm25 == 0).cast("int")).alias("zero_share"),
            F.array(*cell).alias("area"),
        )
    )
    area_medians_df = sensor_stats_df.groupBy("area").agg(
        F.percentile_approx("level", 0.5).alias("area_level")
    )
    features_df = lookup(sensor_stats_df, area_medians_df, ["area"]).withColumn(
        "over_area", F.col("level") - F.col("area_level")
    )
    return features_df.select("sensor_index", *FEATURES).fillna(-1.0, FEATURES)


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a random forest that estimates fault probability from :func:`build_sensor_features` output.

    Returns ``None`` unless both classes are present.
    """
    if train_df.select("label").distinct().count() < 2:
        return None
    forest = RandomForestRegressor(
        predictionCol="score", numTrees=40, maxDepth=5, minInstancesPerNode=2, seed=1
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    ).fit(train_df)


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC from a score histogram with bin width 0.001; null unless both classes are present."""
    histogram_df = scored_df.groupBy(
        F.rint(F.col("score") * _SCORE_STEPS).alias("step")
    ).agg(
        F.sum("label").cast("double").alias("faulty"),
        F.sum(1 - F.col("label")).cast("double").alias("sound"),
    )
    concordant_pairs = F.aggregate(
        F.sort_array(F.collect_list(F.struct("step", "faulty", "sound"))),
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda acc, bucket: F.array(
            acc[0] + bucket["sound"],
            acc[1] + bucket["faulty"] * (acc[0] + bucket["sound"] / 2),
        ),
    )[1]
    return histogram_df.agg(
        F.sum("faulty").cast("bigint").alias("faulty_sensors"),
        F.sum("sound").cast("bigint").alias("sound_sensors"),
        F.try_divide(concordant_pairs, F.sum("faulty") * F.sum("sound")).alias(
            "roc_area"
        ),
    )

"""Cluster units by their daily PM2.5 profile, to distinguish sources such as wood stoves and traffic."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.values import let, not_negative
from hazeline.jobs.context import Run
from hazeline.plans import units
from hazeline.runtime import materialize
from hazeline.settings import DEFAULTS, Settings

HOURS, GROUPS = 24, 4

# K-means has converged once less than this fraction of profiles would change cluster.
CONVERGENCE_TOLERANCE = 0.005
MOST_STEPS = 200


def daily_pattern_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each cluster's mean profile to ``daily_patterns`` and return every unit's profile and cluster."""
    ctx = Run(spark, data_dir, settings)
    clustered_df = cluster_profiles(
        materialize(build_daily_profiles(ctx.inputs.read("reading_history")))
    )
    means = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(HOURS)])
    patterns_df = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("units"), means.alias("profile")
    )
    ctx.replace("daily_patterns", patterns_df)
    return clustered_df


def build_daily_profiles(history_df: DataFrame) -> DataFrame:
    """Compute each unit's median PM2.5 for the 24 UTC hours of the day, normalized by the mean of those medians."""
    medians_df = (
        units.get_latest_per_hour(history_df, "pm25")
        .filter(F.isnotnull("pm25"))
        .repartition(*units.UNIT_KEY)
        .groupBy(*units.UNIT_KEY, F.pmod("hour", F.lit(HOURS)).alias("time_of_day"))
        .agg(F.median(not_negative("pm25")).alias("median"))
        .groupBy(*units.UNIT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("time_of_day", "median")))[
                "median"
            ].alias("medians")
        )
    )
    return (
        medians_df.withColumn(
            "mean", F.aggregate("medians", F.lit(0.0), lambda acc, x: acc + x) / HOURS
        )
        .filter((F.size("medians") == HOURS) & (F.col("mean") > 0))
        .select(
            *units.UNIT_KEY,
            F.transform("medians", lambda x: x / F.col("mean")).alias("profile"),
        )
    )


def cluster_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add ``cluster_id`` using k-means, initialized by the quarter of the day in which each profile peaks.

    MLlib's k-means does not support this initialization, which ensures the clusters are at least as compact as that
    baseline. Each iteration is one aggregation that collects at most 16 rows of sums. Raises ``RuntimeError`` if
    the clusters do not converge.
    """
    current_cluster = F.floor(
        (F.array_position("profile", F.array_max("profile")) - 1) / (HOURS // GROUPS)
    ).cast("int")
    sums = F.array(*[F.sum(F.col("profile")[hour]) for hour in range(HOURS)])
    agg_exprs = [F.count("*").alias("units"), sums.alias("sums")]
    next_cluster = current_cluster
    for iteration in range(MOST_STEPS):
        transitions = (
            profiles_df.groupBy(current_cluster.alias("old"), next_cluster.alias("new"))
            .agg(*agg_exprs)
            .collect()
        )
        num_reassigned = sum(row.units for row in transitions if row.old != row.new)
        if not transitions or (
            iteration > 0
            and num_reassigned
            < CONVERGENCE_TOLERANCE * sum(row.units for row in transitions)
        ):
            return profiles_df.withColumn("cluster_id", current_cluster)
        centroids = {}
        for cluster_id in sorted({row.new for row in transitions}):
            cluster_rows = [row for row in transitions if row.new == cluster_id]
            centroids[cluster_id] = np.sum(
                [row.sums for row in cluster_rows], axis=0
            ) / sum(row.units for row in cluster_rows)
        current_cluster = next_cluster
        next_cluster = _nearest_centroid(centroids)
    raise RuntimeError(f"the groups did not settle within {MOST_STEPS} steps")


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    centroid_array = F.from_json(
        F.lit(str([centroid.tolist() for centroid in centroids.values()])),
        "array<array<double>>",
    )

    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda a, b: a - b)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    nearest_position = let(
        F.transform(centroid_array, squared_distance),
        lambda distances: F.array_position(distances, F.array_min(distances)),
    )
    return F.element_at(F.lit(list(centroids)), nearest_position.cast("int"))

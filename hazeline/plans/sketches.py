"""Approximate aggregations over the raw sensor archive. Each task shuffles one fixed-size sketch per group."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hazeline.functions import sphere, times
from hazeline.plans import sensors

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
DISTINCT_LOG2_REGISTERS = 14

# Tracking this many sensors keeps the sketch's count error below 0.1% of an hour's rows.
SENSORS_TRACKED = 3_000
HEAVY_HITTER_FRACTION = 0.015


def pm25_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of corrected PM2.5 per one-degree grid cell and day."""
    estimates = F.percentile_approx("epa_pm25", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return (
        rows.filter(sphere.is_located() & F.isnotnull("epa_pm25"))
        .groupBy(*sphere.grid_cell(1), times.day("fetched_at").alias("fetch_date"))
        .agg(F.count("*").alias("readings"), *quantiles)
    )


def _group_by_zone_and_day(rows: DataFrame, *extra_keys: str) -> GroupedData:
    zone = F.coalesce("timezone", F.lit("(none)"))
    return sensors.filter_valid_keys(rows).groupBy(
        zone.alias("zone_name"),
        times.day("fetched_at").alias("fetch_date"),
        *extra_keys,
    )


def daily_activity(rows: DataFrame) -> DataFrame:
    """Build HLL sketches of distinct sensors and readings per time zone and day, mergeable over any date range."""
    return _group_by_zone_and_day(rows).agg(
        F.hll_sketch_agg("sensor_index", DISTINCT_LOG2_REGISTERS).alias("sensors"),
        F.hll_sketch_agg(
            F.xxhash64("sensor_index", "utc_ts"), DISTINCT_LOG2_REGISTERS
        ).alias("readings"),
    )


def snapshot_activity(rows: DataFrame) -> DataFrame:
    """Compute exact row counts per time zone and snapshot."""
    return _group_by_zone_and_day(rows, "fetched_at").agg(
        F.count("*").alias("row_count")
    )


def activity_rollup(daily_sketches: DataFrame, snapshot_counts: DataFrame) -> DataFrame:
    """Roll up :func:`daily_activity` and :func:`snapshot_activity` by zone and day (level 0), zone (1) and overall (2)."""
    counts = snapshot_counts.groupBy("zone_name", "fetch_date", "fetched_at").agg(
        F.max("row_count").alias("row_count")
    )
    return (
        daily_sketches.unionByName(counts, allowMissingColumns=True)
        .rollup("zone_name", "fetch_date")
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("sensors", "readings")
            ],
        )
        .select("level", "zone_name", "fetch_date", "row_count", "sensors", "readings")
    )


def find_heavy_hitter_sensors(
    rows: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find sensors that sent at least ``min_fraction`` of an hour's rows, as estimated by a frequent-items sketch."""
    top_sensors = F.expr(
        f"approx_top_k(sensor_index, {int(2 / min_fraction)}, {SENSORS_TRACKED})"
    )
    return (
        rows.filter(F.isnotnull("sensor_index"))
        .groupBy(times.hour_number("fetched_at").alias("hour"))
        .agg(F.count("*").alias("hour_rows"), top_sensors.alias("heaviest"))
        .select(
            "hour",
            "hour_rows",
            F.inline("heaviest").alias("sensor_index", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= F.col("hour_rows") * min_fraction)
        .select(
            times.hour_start("hour").alias("fetch_hour"),
            "sensor_index",
            "hour_rows",
            "estimated_rows",
        )
    )

"""Air quality time series per unit. A unit is identified by ``source`` and ``unit_id`` in the reading history.

Window functions here run over one row per unit and clock hour, so partition size is bounded
(8,784 rows a year) regardless of how often a unit reports.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.functions.values import not_negative
from hazeline.operators.ordered import first_per_key, find_time_gaps
from hazeline.runtime import with_columns_evaluated_once

UNIT_KEY = ["source", "unit_id"]

MIN_HOURS_PER_DAY = 18
NOWCAST_HOURS, NOWCAST_LEAST_WEIGHT = 12, 0.5
MIN_EPISODE_HOURS = 3
TOP_N_UNITS = 10


def pm25() -> Column:
    """Return the corrected PM2.5 value for low-cost sensors and the raw value for other sources."""
    return F.when(F.col("source") == "purple_air", F.col("corrected_pm25")).otherwise(
        F.col("raw_pm25")
    )


def get_latest_per_hour(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row per unit and ``hour`` (hours since the Unix epoch).

    ``columns`` may include the derived ``pm25`` column.
    """
    return (
        history.withColumn("pm25", pm25())
        .groupBy(*UNIT_KEY, times.hour_number("utc_ts").alias("hour"))
        .agg(*[F.max_by(name, "utc_ts").alias(name) for name in columns])
    )


def get_latest_positions(history: DataFrame) -> DataFrame:
    """Return the last reported coordinates of each unit."""
    latest_coords = [
        F.max_by(name, "utc_ts").alias(name) for name in ("latitude", "longitude")
    ]
    return history.filter(sphere.is_located()).groupBy(*UNIT_KEY).agg(*latest_coords)


def hourly_window() -> WindowSpec:
    """Return a per-unit window over :func:`get_latest_per_hour` rows, ordered by hour; range frames are in clock hours."""
    return Window.partitionBy(*UNIT_KEY).orderBy("hour")


def aqi_table(history: DataFrame) -> DataFrame:
    """Return each distinct stored NowCast value with its AQI, category and reading count."""
    counts = (
        history.filter(F.isnotnull("nowcast"))
        .groupBy("nowcast")
        .agg(F.count("*").alias("readings"))
    )
    counts_with_aqi = counts.withColumn("aqi", air.aqi("nowcast"))
    return counts_with_aqi.select(
        "nowcast", "aqi", air.aqi_category("aqi").alias("category"), "readings"
    )


def daily_summary(history: DataFrame) -> DataFrame:
    """Summarize air quality per unit and local day, falling back to UTC if the time zone is unknown."""
    local_ts = F.coalesce(
        times.local_time(history.sparkSession, "utc_ts", "timezone"), "utc_ts"
    )
    return (
        get_latest_per_hour(
            history.withColumn("local_date", times.day(local_ts)),
            "local_date",
            "pm25",
            "nowcast",
        )
        .withColumn("aqi", air.aqi("nowcast"))
        .groupBy(*UNIT_KEY, "local_date")
        .agg(
            F.count("pm25").alias("hours"),
            F.avg("pm25").alias("mean_pm25"),
            F.max("pm25").alias("max_pm25"),
            F.max("aqi").alias("max_aqi"),
            F.count_if(F.col("aqi") > air.MODERATE_AQI).alias("unhealthy_hours"),
        )
        .withColumn("complete", F.col("hours") >= MIN_HOURS_PER_DAY)
    )


def rolling_day_mean(history: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean and maximum per unit and hour; null if too few hours have a value."""
    window_24h = hourly_window().rangeBetween(-23, 0)
    valid_pm25 = not_negative("pm25")
    hour_count = F.count(valid_pm25).over(window_24h)
    return get_latest_per_hour(history, "pm25").select(
        *UNIT_KEY,
        times.hour_start("hour").alias("hour_start"),
        hour_count.alias("hours"),
        F.when(
            hour_count >= MIN_HOURS_PER_DAY, F.avg(valid_pm25).over(window_24h)
        ).alias("mean_24h"),
        F.when(
            hour_count >= MIN_HOURS_PER_DAY, F.max(valid_pm25).over(window_24h)
        ).alias("max_24h"),
    )


def recompute_nowcast(history: DataFrame) -> DataFrame:
    """Recompute the US EPA NowCast from the last twelve hourly values and return it alongside the feed's value.

    The more the concentration varies, the less weight older hours get. Two of the last three hours must
    have a value. Lagged values are plain columns so that the weighting stays eligible for codegen.
    """
    lag_cols, window = {}, hourly_window()
    for offset in range(NOWCAST_HOURS):
        lag_cols[f"age_{offset}"] = age = F.col("hour") - F.lag("hour", offset).over(
            window
        )
        lag_cols[f"value_{offset}"] = F.when(
            age < NOWCAST_HOURS, F.lag("pm25", offset).over(window)
        )

    def format_lag_terms(template: str, separator: str) -> str:
        return separator.join(
            template.format(age=f"age_{offset}", value=f"value_{offset}")
            for offset in range(NOWCAST_HOURS)
        )

    def sum_lag_terms(template: str) -> Column:
        return F.expr(format_lag_terms(f"nvl2({{value}}, {template}, 0)", " + "))

    low, high = F.col("low"), F.col("high")
    weighted_mean = F.try_divide(
        sum_lag_terms("{value} * pow(weight, {age})"),
        sum_lag_terms("pow(weight, {age})"),
    )
    hourly_readings = (
        get_latest_per_hour(history, "pm25", "nowcast")
        .withColumn("pm25", not_negative("pm25"))
        .withColumns(lag_cols)
    )
    values_sql = format_lag_terms("{value}", ", ")
    return (
        with_columns_evaluated_once(
            hourly_readings,
            low=F.expr(f"least({values_sql})"),
            high=F.expr(f"greatest({values_sql})"),
        )
        .withColumn(
            "weight",
            F.when(
                high > 0, F.greatest(low / high, F.lit(NOWCAST_LEAST_WEIGHT))
            ).otherwise(1.0),
        )
        .select(
            *UNIT_KEY,
            times.hour_start("hour").alias("hour_start"),
            sum_lag_terms("1L").alias("hours"),
            F.when(
                sum_lag_terms("int({age} <= 2)") >= 2,
                F.least(F.greatest(weighted_mean, low), high),
            ).alias("computed_nowcast"),
            F.col("nowcast").alias("stored_nowcast"),
        )
    )


def find_outages(history: DataFrame) -> DataFrame:
    """Find reporting gaps long enough to mark a unit as stale; ``next_seen`` is null for an ongoing outage."""
    return find_time_gaps(
        history,
        UNIT_KEY,
        "utc_ts",
        air.LATE_MINUTES,
        end=history.agg(F.max("utc_ts")).scalar(),
    )


def find_unhealthy_episodes(
    history: DataFrame, min_hours: int = MIN_EPISODE_HOURS
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with an AQI above 100."""
    unhealthy = (
        get_latest_per_hour(history, "nowcast")
        .withColumn("aqi", air.aqi("nowcast"))
        .filter(F.col("aqi") > air.MODERATE_AQI)
    )
    return (
        unhealthy.withColumn(
            "spell", F.col("hour") - F.row_number().over(hourly_window())
        )
        .groupBy(*UNIT_KEY, "spell")
        .agg(
            times.hour_start(F.min("hour")).alias("first_hour"),
            times.hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("aqi").alias("peak_aqi"),
            times.hour_start(F.min_by("hour", F.struct(-F.col("aqi"), "hour"))).alias(
                "peak_hour"
            ),
            F.avg("nowcast").alias("mean_nowcast"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("spell")
    )


def category_rollup(history: DataFrame) -> DataFrame:
    """Count readings and units by source, day and AQI category, with subtotals and a grand total.

    Rows are pre-aggregated per unit, day and category before the rollup expands them for each level.
    """
    rollup_cols = ["source", "reading_date", "category"]
    per_unit = (
        history.withColumn("aqi", air.aqi("nowcast"))
        .withColumn("reading_date", times.day("utc_ts"))
        .withColumn("category", F.coalesce(air.aqi_category("aqi"), F.lit("unknown")))
        .groupBy(*rollup_cols, "unit_id")
        .agg(F.count("*").alias("readings"), F.max("aqi").alias("max_aqi"))
    )
    return (
        per_unit.withColumn("unit", F.struct(*UNIT_KEY))
        .rollup(*rollup_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.sum("readings").alias("readings"),
            F.count_distinct("unit").alias("units"),
            F.max("max_aqi").alias("max_aqi"),
        )
        .select("level", *rollup_cols, "readings", "units", "max_aqi")
    )


def get_worst_units_per_day(history: DataFrame, top_n: int = TOP_N_UNITS) -> DataFrame:
    """Return the ``top_n`` units by peak NowCast per source and day, excluding suspected outliers."""
    trusted = history.filter(F.isnotnull("nowcast") & air.is_trusted()).withColumn(
        "reading_date", times.day("utc_ts")
    )
    peaks = first_per_key(
        trusted, [*UNIT_KEY, "reading_date"], F.desc("nowcast"), "utc_ts"
    )
    rank_window = Window.partitionBy("source", "reading_date").orderBy(
        F.desc("nowcast"), "unit_id"
    )
    return (
        peaks.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "source",
            "reading_date",
            "place",
            "unit_id",
            "site_name",
            F.col("nowcast").alias("peak_nowcast"),
            air.aqi("nowcast").alias("peak_aqi"),
            F.col("utc_ts").alias("peak_ts"),
        )
    )

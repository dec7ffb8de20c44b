"""Transformations for the low-cost sensor feed. Rows with the same ``fetched_at`` form one snapshot.

A malfunctioning sensor can heavily skew this feed, so nothing here collects a sensor's raw rows in one partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.operators.ordered import max_aggregate, with_preceding
from hazeline.plans import snapshots
from hazeline.runtime import repartition_by_row_count, with_columns_evaluated_once

FEED = "purple_air"

_ORIGIN_COLUMNS = ("fetched_at", "unit_id", "latitude", "longitude")
_VALUE_COLUMNS = ("corrected_pm25", "nowcast", "timezone", "raw_pm25")
TABLE_COLUMNS = (
    *_ORIGIN_COLUMNS,
    "utc_ts",
    *_VALUE_COLUMNS,
    "aqi",
    "latency_mins",
    "status",
)
QUARANTINE_COLUMNS = (*_ORIGIN_COLUMNS, "time_text", *_VALUE_COLUMNS, "reason")
FILE_KEY = ("file_id", "path", "fetched_at", "verdict")

FLATLINE_HOURS, FLATLINE_READINGS = 6, 4
JITTER_KM = 0.5


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """Parse ``utc_ts`` as a timestamp; unparseable values become null."""
    return with_columns_evaluated_once(rows, utc_ts=times.parse_time("utc_ts"))


def filter_valid_keys(rows: DataFrame) -> DataFrame:
    """Apply :func:`parse_timestamps` and keep rows with non-null ``sensor_index`` and ``utc_ts``."""
    return parse_timestamps(rows.filter(F.isnotnull("sensor_index"))).filter(
        F.isnotnull("utc_ts")
    )


def is_on_time() -> Column:
    """True if a reading was neither future-dated nor already stale when it was fetched."""
    return F.col("utc_ts").between(
        times.plus_minutes("fetched_at", -air.LATE_MINUTES), F.col("fetched_at")
    )


def records(rows: DataFrame) -> DataFrame:
    """Normalize raw rows into readings, setting a rejection ``reason`` where the timestamp is unparseable.

    Unlike monitor readings, sensor readings keep negative values and their original timestamps.
    """
    renames = {
        "sensor_index": "unit_id",
        "utc_ts": "time_text",
        "epa_pm25": "corrected_pm25",
        "epa_nowcast": "nowcast",
    }
    parsed = with_columns_evaluated_once(
        rows.withColumnsRenamed(renames), utc_ts=times.parse_time("time_text")
    )
    return snapshots.with_aqi_and_status(parsed).withColumn(
        "reason", F.when(F.isnull("utc_ts"), "unreadable_time")
    )


def readings(rows: DataFrame) -> DataFrame:
    """Return the valid :func:`records`, projected to the table schema."""
    return records(rows).filter(F.isnotnull("utc_ts")).select(*TABLE_COLUMNS)


def summarize_files(file_records: DataFrame) -> DataFrame:
    """Compute load statistics for each CSV file from its :func:`records`. The maxima help detect swapped columns.

    This triggers a count of ``file_records``, so the input should be materialized.
    """
    is_accepted = snapshots.is_accepted()
    stat_columns = (
        "utc_ts",
        "latitude",
        "longitude",
        "raw_pm25",
        "corrected_pm25",
        "aqi",
    )
    repartitioned = repartition_by_row_count(
        file_records, file_records.count(), "file_id", "unit_id"
    )
    per_sensor = repartitioned.groupBy(*FILE_KEY, "unit_id").agg(
        F.count("pos").alias("rows_read"),
        F.count_if(is_accepted).alias("rows_loaded"),
        *[F.max(F.when(is_accepted, F.col(name))).alias(name) for name in stat_columns],
    )
    return per_sensor.groupBy(*FILE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("rows_read", "rows_loaded")],
        F.count_if(F.isnotnull("unit_id") & (F.col("rows_loaded") > 0)).alias(
            "sensors"
        ),
        *[F.max(name).alias(f"max_{name}") for name in stat_columns],
    )


def get_latest_snapshot(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("fetched_at") == rows.agg(F.max("fetched_at")).scalar())


def deduplicate_readings(rows: DataFrame) -> DataFrame:
    """Keep the latest record per sensor and timestamp, with its first and last fetch times and snapshot count."""
    tie_breaker = F.struct(
        "raw_pm25", "epa_nowcast", "epa_pm25", "latitude", "longitude"
    )
    value_columns = ("latitude", "longitude", "raw_pm25", "epa_pm25", "epa_nowcast")
    return (
        filter_valid_keys(rows)
        .groupBy("sensor_index", "utc_ts", "fetched_at")
        .agg(F.max(tie_breaker).alias("row"))
        .groupBy("sensor_index", "utc_ts")
        .agg(
            *[
                F.max_by(f"row.{name}", "fetched_at").alias(name)
                for name in value_columns
            ],
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("snapshots"),
        )
    )


def detect_flatlines(
    rows: DataFrame,
    min_hours: int = FLATLINE_HOURS,
    min_readings: int = FLATLINE_READINGS,
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical raw values that last ``min_hours`` or more.

    Runs are first detected within time buckets of ``min_hours``. A run that touches neither end of its bucket
    is too short, so at most two segments per bucket are kept and merged with adjacent segments.
    """
    deduplicated = (
        filter_valid_keys(rows)
        .groupBy("sensor_index", "utc_ts")
        .agg(F.max(F.struct("fetched_at", "raw_pm25"))["raw_pm25"].alias("raw_pm25"))
        .filter(F.isnotnull("raw_pm25"))
        .withColumn("chunk", F.floor(times.hour_number("utc_ts") / min_hours))
    )
    value = F.col("raw_pm25")

    def equals_previous(window: WindowSpec) -> Column:
        return value.eqNullSafe(F.lag(value).over(window))

    bucket_window = Window.partitionBy("sensor_index", "chunk").orderBy("utc_ts")
    segments = (
        deduplicated.withColumns(
            {
                "starts": ~equals_previous(bucket_window),
                "at_end": F.lead(value).over(bucket_window).isNull(),
            }
        )
        .withColumn("piece", F.count_if("starts").over(bucket_window))
        .groupBy("sensor_index", "chunk", "piece", "raw_pm25")
        .agg(
            F.min("utc_ts").alias("first_ts"),
            F.max("utc_ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.bool_or("at_end").alias("at_end"),
        )
        .filter((F.col("piece") == 1) | F.col("at_end"))
    )
    sensor_window = Window.partitionBy("sensor_index").orderBy("first_ts")
    continues_run = (F.col("piece") == 1) & equals_previous(sensor_window)
    return (
        segments.withColumns(
            {
                "starts": ~continues_run,
                "at_end": F.lead(value).over(sensor_window).isNull(),
            }
        )
        .withColumn("run", F.count_if("starts").over(sensor_window))
        .groupBy("sensor_index", "run", "raw_pm25")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.bool_or("at_end").alias("ongoing"),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & (F.col("last_ts") >= times.plus_hours("first_ts", min_hours))
        )
        .select(
            "sensor_index", "first_ts", "last_ts", "raw_pm25", "readings", "ongoing"
        )
    )


def detect_relocations(rows: DataFrame, jitter_km: float = JITTER_KM) -> DataFrame:
    """Find snapshots in which a sensor is more than ``jitter_km`` from its previous location."""
    locations = (
        rows.filter(F.isnotnull("sensor_index") & sphere.is_located())
        .groupBy("sensor_index", "fetched_at")
        .agg(F.max(F.struct("latitude", "longitude")).alias("place"))
    )
    previous_location = max_aggregate(F.struct("fetched_at", "place"))
    with_previous = with_preceding(
        locations, ["sensor_index"], ["fetched_at"], before=previous_location
    )
    return (
        with_previous.select(
            "sensor_index",
            "fetched_at",
            F.col("before.fetched_at").alias("previous_fetched_at"),
            F.col("before.place.latitude").alias("from_latitude"),
            F.col("before.place.longitude").alias("from_longitude"),
            F.col("place.latitude").alias("to_latitude"),
            F.col("place.longitude").alias("to_longitude"),
        )
        .withColumn(
            "distance_km",
            sphere.distance_km(
                "from_latitude", "from_longitude", "to_latitude", "to_longitude"
            ),
        )
        .filter(F.col("distance_km") > jitter_km)
    )

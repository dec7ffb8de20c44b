"""Streaming jobs for satellite detections.

Detections are counted no matter how late they arrive, so a watermark could never evict their state. Previously
seen rows are stored in tables partitioned by day instead, and each micro-batch reads only the affected days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.jobs.context import Run
from hazeline.operators.spatial import join_within_km
from hazeline.plans import detections, sensors, snapshots
from hazeline.runtime import cached, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Commit
from hazeline.streaming import batches

WINDOW_HOURS = 6
SLIDE_HOURS = 2
CELLS_PER_DEGREE = 2
MATCH_KM, MATCH_HOURS = 5.0, 6

_READING_COLUMNS = ["sensor_index", "utc_ts", "latitude", "longitude"]
_DETECTION_KEY = [f"detect_{name}" for name in detections.KEY]


def stream_detect_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct detections per half-degree cell in sliding six-hour windows; files may arrive in any order."""
    context = Run(spark, data_dir, settings)
    table = "detect_activity"
    seen_table = f"{table}_seen"
    quarantine_table = f"{table}_quarantine"
    partition_day = times.day("utc_ts")

    def update_window_counts(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df):
            commit.append(
                quarantine_table,
                batch_df.filter(snapshots.is_rejected()).select(
                    *snapshots.QUARANTINE_COLUMNS
                ),
            )
            deduplicated_df = (
                detections.filter_valid_detections(batch_df)
                .groupBy(*detections.KEY)
                .agg(F.max("frp").alias("frp"))
            )
            affected_days = commit.days_to_read(
                seen_table, deduplicated_df, partition_day, margin=1
            )
            new_df = commit.not_in(
                seen_table, deduplicated_df, detections.KEY, affected_days
            )
            # A redelivered detection doesn't increase the count, but may raise the maximum FRP.
            changes_df = new_df.withColumn("detections", F.lit(1)).union(
                deduplicated_df.withColumn("detections", F.lit(0))
            )
            windows_df = (
                commit.with_stored(table, _assign_windows(changes_df), affected_days)
                .groupBy("cell_x", "cell_y", "window_start", "window_end")
                .agg(
                    F.sum("detections").alias("detections"),
                    F.max("max_frp").alias("max_frp"),
                )
            )
            run_concurrently(
                spark,
                lambda: commit.replace_days(
                    table, windows_df, times.day("window_start")
                ),
                lambda: commit.append(seen_table, new_df, partition_day),
            )

    files_df = context.inputs.stream("detect_files", settings.files_per_batch)
    stream_df = detections.records(detections.parse(files_df)).select(
        *snapshots.QUARANTINE_COLUMNS, *detections.KEY, "frp"
    )
    batches.await_streams(
        batches.start(
            context,
            table,
            stream_df,
            batches.make_idempotent_handler(context, table, update_window_counts),
        )
    )
    return context.warehouse.table(table)


def stream_detects_near_sensors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join high sensor readings to detections within 5 km in the prior six hours; return one row per matched reading.

    Both feeds are unioned into one stream, in which detections have a null ``sensor_index``. Either feed may lag
    the other. Each match is written once, in the micro-batch where the later of its two rows arrives.
    """
    context = Run(spark, data_dir, settings)
    table = "sensor_detect_matches"
    seen_table = f"{table}_seen"
    partition_day = times.day("utc_ts")

    def append_matches(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df):
            affected_days = commit.days_to_read(
                seen_table, batch_df, partition_day, margin=1
            )
            seen_df = commit.with_stored(seen_table, batch_df.limit(0), affected_days)
            commit.append(seen_table, batch_df.subtract(seen_df), partition_day)
            new_df = commit.added(seen_table)
            commit.append(
                table,
                _join_readings_to_detections(new_df, new_df.union(seen_df)).union(
                    _join_readings_to_detections(seen_df, new_df)
                ),
            )

    raw_readings_df = context.inputs.stream("sensor_readings", settings.files_per_batch)
    high_readings_df = raw_readings_df.filter(F.col("epa_nowcast") > air.MODERATE_PM25)
    readings_df = (
        sensors.filter_valid_keys(high_readings_df)
        .filter(sensors.is_on_time() & sphere.is_located())
        .select(_READING_COLUMNS)
    )
    files_df = context.inputs.stream("detect_files", settings.files_per_batch)
    detections_df = detections.filter_valid_detections(
        detections.records(detections.parse(files_df))
    ).select(*detections.KEY)
    combined_df = readings_df.unionByName(detections_df, allowMissingColumns=True)
    batches.await_streams(
        batches.start(
            context,
            table,
            combined_df,
            batches.make_idempotent_handler(context, table, append_matches),
        )
    )
    return (
        context.warehouse.table(table)
        .groupBy("sensor_index", "utc_ts")
        .agg(
            F.count_distinct(*_DETECTION_KEY).alias("detections"),
            F.min("distance_km").alias("nearest_km"),
            F.max("detect_utc_ts").alias("last_detect_ts"),
        )
    )


def _assign_windows(detections_df: DataFrame) -> DataFrame:
    latest_start = F.floor(times.hour_number("utc_ts") / SLIDE_HOURS) * SLIDE_HOURS
    window_starts = F.sequence(
        latest_start - WINDOW_HOURS + SLIDE_HOURS, latest_start, F.lit(SLIDE_HOURS)
    )
    return detections_df.withColumn("start", F.explode(window_starts)).select(
        *sphere.grid_cell(CELLS_PER_DEGREE),
        times.hour_start("start").alias("window_start"),
        times.hour_start(F.col("start") + WINDOW_HOURS).alias("window_end"),
        "detections",
        F.col("frp").alias("max_frp"),
    )


def _join_readings_to_detections(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join using six-hour time buckets; a detection can match readings in its own bucket and the next."""
    time_bucket = F.floor(times.hour_number("utc_ts") / MATCH_HOURS)
    is_detection = F.isnull("sensor_index")
    readings_df = left_df.filter(~is_detection).withColumn("slot", time_bucket)
    detections_df = right_df.filter(is_detection).select(
        *detections.KEY, F.explode(F.array(time_bucket, time_bucket + 1))
    )
    detections_df = detections_df.toDF(*_DETECTION_KEY, "slot")
    nearby_df = join_within_km(
        readings_df,
        detections_df,
        MATCH_KM,
        _DETECTION_KEY[:2],
        on=["slot"],
        left_rows_whole=False,
    )
    is_in_window = F.col("utc_ts").between(
        F.col("detect_utc_ts"), times.plus_hours("detect_utc_ts", MATCH_HOURS)
    )
    return nearby_df.filter(is_in_window).select(
        *_READING_COLUMNS, *_DETECTION_KEY, "distance_km"
    )

"""Streaming jobs for the low-cost sensor feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import air, times
from hazeline.functions.values import not_negative
from hazeline.jobs.context import Run
from hazeline.plans import alerts, sensors, snapshots
from hazeline.runtime import cached, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Commit
from hazeline.streaming import batches

_WATERMARK_MINUTES = air.LATE_MINUTES + 1


def stream_sensor_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest reading per sensor regardless of arrival order; return the readings with their staleness.

    Staleness is computed at read time against the latest snapshot, so an inactive sensor goes stale without being
    rewritten. Invalid rows are grouped under a null sensor key, since they also advance the latest snapshot time.
    """
    context = Run(spark, data_dir, settings)
    table = "sensor_latest"
    sensor_key = F.when(
        F.col("utc_ts") <= F.col("fetched_at"), F.col("sensor_index")
    ).alias("sensor_index")
    reading = F.struct(
        "utc_ts", "fetched_at", F.col("epa_nowcast").alias("nowcast"), "raw_pm25"
    )
    stream_df = (
        sensors.parse_timestamps(
            context.inputs.stream("sensor_readings", settings.files_per_batch)
        )
        .groupBy(F.struct(sensor_key).alias("key"))
        .agg(
            F.max(reading).alias("reading"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )

    def upsert_batch(commit: Commit, updates_df: DataFrame) -> None:
        with cached(updates_df):
            commit.replace(
                table, commit.upserted(table, updates_df, updates_df.select("key"))
            )

    batches.await_streams(
        batches.start(
            context,
            table,
            stream_df,
            batches.make_idempotent_handler(context, table, upsert_batch),
            "update",
        )
    )
    stored_df = context.warehouse.table(table)
    reading_columns = [
        f"reading.{name}" for name in ("utc_ts", "fetched_at", "raw_pm25", "nowcast")
    ]
    latest_df = stored_df.select("key.sensor_index", *reading_columns).filter(
        F.isnotnull("sensor_index")
    )
    return snapshots.with_aqi_and_status(
        latest_df, stored_df.agg(F.max("last_fetched_at")).scalar()
    )


def stream_sensor_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain hourly PM2.5 statistics per sensor from complete, in-order snapshots, deduplicating re-sent readings.

    Lateness is measured against each row's own snapshot, so it doesn't depend on batch size; late and
    future-dated rows go to a side table. The watermark trails all rows that can still be on time, so it only
    evicts state for samples that can no longer be re-sent. If an entire snapshot arrives hours late, its rows
    behind the watermark also go to the side table.
    """
    context = Run(spark, data_dir, settings)
    table = "sensor_hourly"
    side_table = "sensor_off_time_rows"
    stream_df = context.inputs.stream("sensor_readings", settings.files_per_batch)
    readings_df = sensors.filter_valid_keys(stream_df.filter(F.isnotnull("epa_pm25")))
    # Emit each sample only in the first batch that contains it. In a stream, current_timestamp() is the batch
    # timestamp, even on replay. Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
    samples_df = (
        readings_df.filter(sensors.is_on_time())
        .withColumns(
            {
                "measured": times.to_zoned_timestamp("utc_ts"),
                "batch": F.current_timestamp(),
            }
        )
        .withWatermark("measured", f"{_WATERMARK_MINUTES} minutes")
        .groupBy("sensor_index", "measured", "epa_pm25")
        .agg(F.min("batch").alias("first_batch"))
        .filter(F.col("first_batch") == F.current_timestamp())
    )
    is_sample = F.isnotnull("measured")
    partition_day = times.day("hour_start")

    def update_hourly_stats(commit: Commit, batch_df: DataFrame) -> None:
        # This cutoff never lags Spark's watermark, so each row is either aggregated or routed to the side table.
        cutoff = F.lit(commit.state.get("closed_until")).cast("timestamp_ntz")
        is_after_cutoff = cutoff.isNull() | (
            F.coalesce("utc_ts", times.to_naive_utc("measured")) > cutoff
        )
        with cached(
            batch_df.filter(
                F.when(is_sample, is_after_cutoff).otherwise(
                    ~(is_after_cutoff & sensors.is_on_time())
                )
            )
        ) as filtered_df:
            batch_cutoff_df = filtered_df.agg(
                times.plus_minutes(
                    times.to_naive_utc(F.max("measured")), -_WATERMARK_MINUTES
                ).alias("time")
            )
            commit.state["closed_until"] = batch_cutoff_df.select(
                F.greatest("time", cutoff).cast("string")
            ).first()[0]
            hourly_df = _to_hourly_stats(filtered_df.filter(is_sample))
            with_stored_df = commit.with_stored(
                table, hourly_df, commit.days_to_read(table, hourly_df, partition_day)
            )
            reason = F.when(F.col("utc_ts") > F.col("fetched_at"), "future").otherwise(
                "late"
            )
            run_concurrently(
                spark,
                lambda: commit.replace_days(
                    table, _merge_hourly_stats(with_stored_df), partition_day
                ),
                lambda: commit.append(
                    side_table,
                    filtered_df.filter(~is_sample).select(
                        *readings_df.columns, reason.alias("reason")
                    ),
                ),
            )

    combined_df = samples_df.drop("first_batch").unionByName(
        readings_df, allowMissingColumns=True
    )
    batches.await_streams(
        batches.start(
            context,
            table,
            combined_df,
            batches.make_idempotent_handler(context, table, update_hourly_stats),
            "update",
        )
    )
    return context.warehouse.table(table)


def _to_hourly_stats(samples_df: DataFrame) -> DataFrame:
    """Convert each sample to a partial hourly aggregate with a count of one."""
    return samples_df.select(
        "sensor_index",
        times.hour_start(F.floor(F.unix_seconds("measured") / 3600)).alias(
            "hour_start"
        ),
        F.lit(1).alias("samples"),
        *[
            not_negative("epa_pm25").alias(name)
            for name in ("mean_pm25", "min_pm25", "max_pm25")
        ],
    )


def _merge_hourly_stats(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("sensor_index", "hour_start").agg(
        F.sum("samples").alias("samples"),
        (F.sum(F.col("mean_pm25") * F.col("samples")) / F.sum("samples")).alias(
            "mean_pm25"
        ),
        F.min("min_pm25").alias("min_pm25"),
        F.max("max_pm25").alias("max_pm25"),
    )


def stream_aqi_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Open and close air-quality alerts from complete, in-order snapshots; return all alerts to date.

    Each open and close event is appended exactly once to ``aqi_alert_events``, in the same commit that updates
    the state table (one row per sensor).
    """
    context = Run(spark, data_dir, settings)
    events_table = "aqi_alert_events"
    states_table = "aqi_alert_states"

    def update_alerts(commit: Commit, batch_df: DataFrame) -> None:
        with cached(
            alerts.apply_snapshots(
                batch_df,
                commit.read(states_table) if commit.has(states_table) else None,
            )
        ) as segments_df:
            run_concurrently(
                spark,
                lambda: commit.append(events_table, alerts.extract_events(segments_df)),
                lambda: commit.replace(
                    states_table, alerts.extract_states(segments_df)
                ),
            )

    stream_df = alerts.filter_usable_readings(
        context.inputs.stream("sensor_readings", settings.files_per_batch)
    )
    batches.await_streams(
        batches.start(
            context,
            events_table,
            stream_df,
            batches.make_idempotent_handler(context, events_table, update_alerts),
        )
    )
    return alerts.build_alerts(
        context.warehouse.table(events_table), context.warehouse.table(states_table)
    )

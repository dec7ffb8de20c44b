"""Streaming versions of the batch load and merge jobs."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import smoke as smoke_jobs
from hazeline.jobs.context import Run
from hazeline.jobs.history_tables import HistoryTables, read_history, get_writer_name
from hazeline.plans import history, monitors, sensors, smoke, snapshots
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Commit, Output
from hazeline.streaming import batches


def stream_monitor_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append readings from all four monitor feeds to one table, processing each file exactly once, in any order."""
    context = Run(spark, data_dir, settings)
    table = "monitor_readings"
    columns = [
        "feed",
        "file_id",
        "pos",
        "sector_id",
        "fetched_at",
        "unit_id",
        "latitude",
        "longitude",
        "utc_ts",
    ]
    columns += ["raw_pm25", "nowcast", "aqi", "latency_mins", "status"]

    def load_batch(commit: Commit, files_df: DataFrame) -> None:
        commit.split(
            monitors.records(monitors.parse(files_df)),
            Output(table, snapshots.is_accepted(), columns),
            Output(
                "monitor_quarantine",
                snapshots.is_rejected(),
                ["feed", *snapshots.QUARANTINE_COLUMNS],
            ),
        )

    stream_df = context.inputs.stream("monitor_files", settings.files_per_batch)
    batches.await_streams(
        batches.start(
            context,
            table,
            stream_df,
            batches.make_idempotent_handler(context, table, load_batch),
        )
    )
    return context.warehouse.table(table)


def stream_history_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert snapshots into the low-cost sensor history and log the changes; snapshots may be partial or out of order.

    This runs the batch job's merge against the same tables. The merge is idempotent, so the batch and
    streaming jobs can be run alternately.
    """
    context = Run(spark, data_dir, settings)
    source = history.PURPLE_AIR
    writer_name = get_writer_name(source)
    stream_df = context.inputs.stream("sensor_readings", settings.files_per_batch)

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        HistoryTables(context, commit, source).apply(batch_df, sensors.readings)

    batches.await_streams(
        batches.start(
            context,
            writer_name,
            stream_df,
            batches.make_idempotent_handler(context, writer_name, merge_batch),
        )
    )
    return read_history(context.warehouse, source).select(
        "unit_id",
        "utc_ts",
        "raw_pm25",
        "corrected_pm25",
        "nowcast",
        "status",
        "created_at",
        "changes",
    )


def stream_smoke_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the smoke job on files as they arrive; return the final state of each sector."""
    context = Run(spark, data_dir, settings)

    def load_batch(files_df: DataFrame, _: int) -> None:
        smoke_jobs.load_files(context, files_df)

    stream_df = context.inputs.stream("smoke_files", settings.files_per_batch)
    batches.await_streams(
        batches.start(context, smoke_jobs.PLUMES, stream_df, load_batch)
    )
    return smoke.get_sector_states(context.warehouse.table(smoke_jobs.RUNS))

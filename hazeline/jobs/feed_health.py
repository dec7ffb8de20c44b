"""Jobs that monitor feed health."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.context import Run
from hazeline.plans import feed_health, sketches
from hazeline.runtime import run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Output
from hazeline.sources.schemas import FILE_COLUMNS


def feed_file_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate new files, quarantine the invalid ones, and return the validation results for all files."""
    ctx = Run(spark, data_dir, settings)
    logs = {name: f"{name}_verdicts" for name in feed_health.FILE_TABLES}
    with ctx.warehouse.commit("file_verdicts") as commit:
        results = feed_health.verdicts(
            {name: commit.unseen(logs[name], ctx.inputs.read(name)) for name in logs}
        )
        commit.split(
            results,
            *[
                Output(
                    logs[name],
                    F.col("table_name") == name,
                    results.drop("body").columns,
                )
                for name in logs
            ],
            Output(
                "file_quarantine",
                F.isnull("elements"),
                ["table_name", *FILE_COLUMNS, "verdict", "body"],
            ),
        )
    return feed_health.with_redeliveries(
        reduce(DataFrame.union, map(commit.read, logs.values()))
    )


def active_sensors_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append daily sketches for new snapshots; return estimates of distinct sensors and readings from all sketches.

    A snapshot that has grown is reprocessed in full: sketches ignore duplicates, and its maximum count is used.
    """
    ctx = Run(spark, data_dir, settings)
    table = "sensor_activity_sketches"
    counts_table = "sensor_activity_counts"
    snapshot_log = "sensor_activity_snapshot_log"
    with ctx.warehouse.commit(table) as commit:
        readings = commit.grown(snapshot_log, ctx.inputs.read("sensor_readings"))
        run_concurrently(
            spark,
            lambda: commit.append(table, sketches.daily_activity(readings)),
            lambda: commit.append(counts_table, sketches.snapshot_activity(readings)),
            lambda: commit.log_snapshots(snapshot_log, readings),
        )
    return sketches.activity_rollup(commit.read(table), commit.read(counts_table))

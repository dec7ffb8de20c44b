"""Load the air-quality reading feeds and exclusion lists, and build the air-quality map layer."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.jobs.context import Run
from hazeline.jobs.snapshot_feed import SnapshotFeed
from hazeline.operators.joins import lookup
from hazeline.plans import air_layer, exclusions, monitors, sensors, snapshots
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Commit, Output
from hazeline.sources import sensor_csv
from hazeline.sources.tables import Tables

log = logging.getLogger(__name__)

SENSOR_SNAPSHOTS = "purple_air_snapshots"
SENSOR_QUARANTINE = "purple_air_quarantine"
SENSOR_FILE_LOG = "purple_air_file_log"
SENSOR_FILE_QUARANTINE = "purple_air_file_quarantine"
_SENSOR_SNAPSHOT_LOG = "purple_air_snapshot_log"

_CURRENT_MONITOR_TABLES = {
    "airnow": "airnow_monitors",
    "clarity": "clarity_sensors",
    "airsis": "airsis_monitors",
    "wrcc": "wrcc_monitors",
}
MONITOR_FEEDS = {
    feed: SnapshotFeed(
        feed, table, monitors.TABLE_COLUMNS[feed], monitors.parse, monitors.records
    )
    for feed, table in _CURRENT_MONITOR_TABLES.items()
}


def airnow_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the AirNow monitor snapshots and return all readings with AQI, latency and status."""
    return _load_monitors(Run(spark, data_dir, settings), "airnow")


def clarity_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the Clarity sensor snapshots and return all readings with AQI, latency and status."""
    return _load_monitors(Run(spark, data_dir, settings), "clarity")


def mobile_monitors_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each mobile monitor feed into its own tables and return the combined readings, labelled by provider."""
    run = Run(spark, data_dir, settings)
    load_tasks = [partial(_load_monitors, run, feed) for feed in monitors.MOBILE_FEEDS]
    return reduce(DataFrame.union, run_concurrently(spark, *load_tasks))


def _load_monitors(run: Run, name: str) -> DataFrame:
    feed = MONITOR_FEEDS[name]
    files = run.inputs.read("monitor_files")
    return feed.load(run.warehouse, files.filter(F.col("feed") == name)).read(
        feed.snapshots_table
    )


def monitor_current_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the four current monitor tables that the map reads, without archiving, and return their union."""
    run = Run(spark, data_dir, settings)
    files = materialize(monitors.in_force(run.inputs.read("monitor_files")))
    columns = [
        "sector_id",
        "file_id",
        "pos",
        "fetched_at",
        "unit_id",
        "latitude",
        "longitude",
        "utc_ts",
    ]
    columns += ["raw_pm25", "nowcast", "site_name", "aqi", "latency_mins", "status"]

    def refresh_feed(name: str) -> DataFrame:
        current_rows = MONITOR_FEEDS[name].refresh_current(
            run.warehouse, files.filter(F.col("feed") == name)
        )
        return current_rows.select(F.lit(name).alias("feed"), *columns)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(refresh_feed, name) for name in MONITOR_FEEDS]
        ),
    )


def purple_air_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load PurpleAir sensor rows and return all readings with AQI, latency and status.

    A snapshot may arrive in parts over several runs. The current table, ``purple_air``, holds the latest snapshot.
    When the input is a directory of CSV files, every file is logged in ``purple_air_file_log`` and
    unreadable files are quarantined.
    """
    run = Run(spark, data_dir, settings)
    current_table = "purple_air"
    with run.warehouse.commit(sensors.FEED) as commit:
        files = run.inputs.fetched_files("sensor_readings")
        rows, records = (
            _new_sensor_rows(run.inputs, commit)
            if files is None
            else _new_sensor_files(files, commit)
        )
        valid_output = Output(
            SENSOR_SNAPSHOTS,
            ~snapshots.is_rejected(),
            sensors.TABLE_COLUMNS,
            times.day("fetched_at"),
        )
        rejected_output = Output(
            SENSOR_QUARANTINE, snapshots.is_rejected(), sensors.QUARANTINE_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: commit.split(records, valid_output, rejected_output),
            lambda: commit.log_snapshots(_SENSOR_SNAPSHOT_LOG, rows),
        )
        if commit.written[_SENSOR_SNAPSHOT_LOG] or not commit.has(current_table):
            is_latest = (
                F.col("fetched_at")
                == commit.read(_SENSOR_SNAPSHOT_LOG).agg(F.max("fetched_at")).scalar()
            )
            commit.replace(
                current_table,
                commit.with_stored(
                    current_table, commit.added(SENSOR_SNAPSHOTS)
                ).filter(is_latest),
            )
    log.info(
        "%s: read %d rows",
        sensors.FEED,
        commit.written[SENSOR_SNAPSHOTS] + commit.written[SENSOR_QUARANTINE],
    )
    return commit.read(SENSOR_SNAPSHOTS)


def _new_sensor_rows(inputs: Tables, commit: Commit) -> tuple[DataFrame, DataFrame]:
    """Return all rows of the snapshots that are new or have new rows, and their records that are not yet stored."""
    rows = commit.grown(_SENSOR_SNAPSHOT_LOG, inputs.read("sensor_readings"))
    records = sensors.records(rows)
    if not commit.has(SENSOR_SNAPSHOTS):
        return rows, records
    partial_snapshots = materialize(
        commit.read(_SENSOR_SNAPSHOT_LOG)
        .select("fetched_at")
        .intersect(rows.select("fetched_at"))
    )
    if partial_snapshots.isEmpty():
        return rows, records
    days = commit.days_to_read(
        SENSOR_SNAPSHOTS, partial_snapshots, times.day("fetched_at")
    )
    stored_tables = commit.read(SENSOR_SNAPSHOTS, days), commit.read(SENSOR_QUARANTINE)
    valid, rejected = (
        records.filter(condition)
        .select(table.columns)
        .exceptAll(lookup(table, partial_snapshots, ["fetched_at"], "left_semi"))
        for table, condition in zip(
            stored_tables, (~snapshots.is_rejected(), snapshots.is_rejected())
        )
    )
    return rows, valid.unionByName(rejected, allowMissingColumns=True)


def _new_sensor_files(files: DataFrame, commit: Commit) -> tuple[DataFrame, DataFrame]:
    """Log unprocessed CSV files and quarantine the invalid ones. All records from these files are new."""
    records = materialize(
        sensors.records(sensor_csv.rows(commit.unseen(SENSOR_FILE_LOG, files)))
    )
    invalid_files = records.filter(F.col("verdict") != "ok").select(
        *sensors.FILE_KEY, "body"
    )
    run_concurrently(
        files.sparkSession,
        lambda: commit.append(SENSOR_FILE_LOG, sensors.summarize_files(records)),
        lambda: commit.append(SENSOR_FILE_QUARANTINE, invalid_files),
    )
    return (records.filter(F.isnotnull("pos")),) * 2


def exclusion_lists_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load both exclusion lists and return the entries of all versions with an ``is_current`` flag."""
    run = Run(spark, data_dir, settings)
    files = run.inputs.read("exclusion_files")

    def load_list(list_name: str) -> DataFrame:
        name = f"{list_name}_exclusion"
        feed = SnapshotFeed(
            name,
            f"{name}s",
            exclusions.TABLE_COLUMNS,
            exclusions.parse,
            exclusions.records,
        )
        commit = feed.load(run.warehouse, files.filter(F.col("list_name") == list_name))
        current_files = commit.read(feed.current_files_table).select(
            "file_id", F.lit(True).alias("is_current")
        )
        return (
            commit.read(feed.snapshots_table)
            .join(current_files, "file_id", "left")
            .fillna(False, "is_current")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(load_list, name) for name in exclusions.LISTS]
        ),
    )


def air_quality_layer(inputs: Tables) -> DataFrame:
    """Return the latest reading for each unit, computed directly from the raw feeds."""
    return air_layer.build_current_layer(
        monitors.get_current_readings(inputs.read("monitor_files")),
        sensors.readings(sensors.get_latest_snapshot(inputs.read("sensor_readings"))),
        inputs.read("unit_outliers"),
        inputs.read("sensor_names"),
    )


def current_air_quality_layer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the air-quality layer with each unit's latest reading, applying display names and fault codes."""
    run = Run(spark, data_dir, settings)
    return run.replace("air_quality_layer", air_quality_layer(run.inputs))

"""Merge reading snapshots into the history tables described in :mod:`hazeline.jobs.history_tables`."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs import readings
from hazeline.jobs.context import Run
from hazeline.jobs.history_tables import (
    MERGES,
    HistoryTables,
    read_change_log,
    read_history,
    get_writer_name,
)
from hazeline.plans import history, monitors, sensors, snapshots
from hazeline.plans.history import Source
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables

log = logging.getLogger(__name__)


def history_sync_purple_air(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the PurpleAir sensor history, with display names and fault codes applied."""
    return _sync(Run(spark, data_dir, settings), history.PURPLE_AIR)


def history_sync_permanent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the history of AirNow's permanent monitors."""
    return _sync(Run(spark, data_dir, settings), history.PERMANENT)


def history_sync_airnow_sensors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the history of AirNow's permanent sensors, with fault codes applied."""
    return _sync(Run(spark, data_dir, settings), history.AIRNOW_SENSORS)


def history_sync_clarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the Clarity sensor history, with fault codes applied."""
    return _sync(Run(spark, data_dir, settings), history.CLARITY)


def history_sync_mobile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the combined history of both mobile monitor feeds."""
    return _sync(Run(spark, data_dir, settings), history.MOBILE)


def history_sync_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all five merges and return cumulative affected row counts per source."""
    return sync_all(Run(spark, data_dir, settings), merge_fetched)


def history_changelog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update all histories and return the full change log of stored readings."""
    run = Run(spark, data_dir, settings)
    sync_all(run, merge_fetched)
    return read_change_log(run.warehouse)


def history_key_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry run: write the rows the merges would reject and return their keys, without modifying any history."""
    run = Run(spark, data_dir, settings)
    sensor_rows, monitor_rows = read_all_incoming(run.inputs)
    sensor_rejects, monitor_rejects = run_concurrently(
        spark,
        lambda: history.find_rejected_rows(sensor_rows),
        lambda: history.find_rejected_rows(materialize(monitor_rows)),
    )
    rejected = sensor_rejects.unionByName(monitor_rejects, allowMissingColumns=True)
    variants = history.expand_override_variants(
        rejected, run.inputs.read("unit_outliers"), run.inputs.read("sensor_names")
    )
    return history.summarize_rejected_keys(
        run.replace("history_refused_rows", variants)
    )


def repair_monitor_histories(run: Run, late_files: DataFrame) -> DataFrame:
    """Backfill late-arriving monitor files into the histories and return the outcome for each of their readings."""

    def read_monitor_histories() -> DataFrame:
        tables = [
            read_history(run.warehouse, source) for source in history.MONITOR_SOURCES
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

    before = read_monitor_histories()
    merge_monitor_files(run, late_files)
    candidates = history.offers(
        history.stage_monitor_readings(
            monitors.readings(late_files), run.inputs.read("unit_outliers")
        )
    )
    return history.classify_repairs(
        candidates.filter(~snapshots.is_rejected()).select(*history.KEY).distinct(),
        before,
        read_monitor_histories(),
    )


def merge_monitor_files(run: Run, files: DataFrame) -> None:
    """Merge monitor files into the four monitor histories concurrently."""
    source_groups = [
        list(sources)
        for _, sources in groupby(history.MONITOR_SOURCES, lambda source: source.feeds)
    ]
    run_concurrently(
        run.spark,
        *[partial(_merge_files, run, sources, files) for sources in source_groups]
    )


def read_all_incoming(inputs: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows for the sensor history and for the four monitor histories."""
    outliers = inputs.read("unit_outliers")
    sensor_names = inputs.read("sensor_names")
    return (
        history.stage_sensor_readings(
            sensors.readings(inputs.read("sensor_readings")), outliers, sensor_names
        ),
        history.stage_monitor_readings(
            monitors.readings(inputs.read("monitor_files")), outliers
        ),
    )


def sync_all(run: Run, merge_one: Callable[[Run, Source], None]) -> DataFrame:
    """Merge all sources concurrently. If one fails, the others still commit before the error is raised."""
    run_concurrently(
        run.spark, *[partial(merge_one, run, source) for source in history.SOURCES]
    )
    return history.summarize_merge_counts(run.warehouse.table(MERGES))


def merge_fetched(run: Run, source: Source) -> None:
    """Merge a source directly from its raw feeds."""
    if source is history.PURPLE_AIR:
        merge(run, source, run.inputs.read("sensor_readings"), sensors.readings)
    else:
        _merge_files(run, [source], run.inputs.read("monitor_files"))


def merge_loaded(run: Run, source: Source) -> None:
    """Merge a source from the tables written by the load jobs, to avoid reparsing its feeds."""
    if source is history.PURPLE_AIR:
        rows = run.warehouse.table(readings.SENSOR_SNAPSHOTS)
    else:
        tables = {
            feed: run.warehouse.table(readings.MONITOR_FEEDS[feed].snapshots_table)
            for feed in source.feeds
        }
        rows = reduce(
            DataFrame.union,
            (table.withColumn("feed", F.lit(feed)) for feed, table in tables.items()),
        )
    merge(run, source, rows, lambda df: df)


def merge(
    run: Run,
    source: Source,
    feed: DataFrame,
    to_readings: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply the snapshots in ``feed`` that are new or have new rows; only those are passed to ``to_readings``."""
    with run.warehouse.commit(get_writer_name(source)) as commit:
        tables = HistoryTables(run, commit, source)
        pending = tables.unapplied(feed)
        if tables.merges and pending.isEmpty():
            log.info("%s: no new snapshots", get_writer_name(source))
        else:
            tables.apply(pending, to_readings)


def _merge_files(run: Run, sources: list[Source], files: DataFrame) -> None:
    """Merge sources that share feeds. On the initial load each needs every file, so the files are parsed only once."""
    files = files.filter(F.col("feed").isin(*sources[0].feeds))
    share_parsed = len(sources) > 1 and not any(
        run.warehouse.view(get_writer_name(source)).state for source in sources
    )
    parsed = materialize(monitors.readings(files)) if share_parsed else None
    to_readings = (lambda _: parsed) if share_parsed else monitors.readings
    run_concurrently(
        run.spark,
        *[partial(merge, run, source, files, to_readings) for source in sources]
    )


def _sync(run: Run, source: Source) -> DataFrame:
    merge_fetched(run, source)
    return read_history(run.warehouse, source).select(*source.columns)

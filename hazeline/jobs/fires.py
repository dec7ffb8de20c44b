"""Load reported fires, fire perimeters and satellite detections."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions import times
from hazeline.functions.geometry import with_srid
from hazeline.jobs.context import Run
from hazeline.jobs.snapshot_feed import SnapshotFeed
from hazeline.plans import detections, fires, perimeters
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

DEFAULT_GRID_CLOCK = datetime(2025, 11, 6)

DETECTIONS = "detections"
DETECTION_FILE_LOG = "detections_file_log"
DETECTION_FEED = SnapshotFeed(
    "fire_detect",
    "fire_detects",
    detections.TABLE_COLUMNS,
    detections.parse,
    detections.records,
)


def fire_points_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the map's table of reported fires, with names and labels in title case."""
    ctx = Run(spark, data_dir, settings)
    return ctx.replace(
        "fire_points", fires.format_map_points(ctx.inputs.read_checked("fire_points"))
    )


def fire_perimeters_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the map's fire perimeter table with one unioned, simplified geometry for the largest fire per name."""
    ctx = Run(spark, data_dir, settings)
    table = "fire_perimeters"
    quarantine_table = "fire_perimeter_quarantine"
    raw_perimeters = ctx.inputs.read_checked("fire_perimeters")
    with ctx.warehouse.commit(table) as commit:
        input_count, *_ = run_concurrently(
            spark,
            raw_perimeters.count,
            lambda: commit.replace(
                table, with_srid(perimeters.build_map_layer(raw_perimeters))
            ),
            lambda: commit.replace(
                quarantine_table, perimeters.find_rejected_rows(raw_perimeters)
            ),
        )
    log.info(
        "%s: read %d outlines, %d of them without an id or a usable shape; loaded %d fires",
        table,
        input_count,
        commit.written[quarantine_table],
        commit.written[table],
    )
    return commit.read(table)


def fire_detects_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the detection files and return the latest detection per file and location."""
    ctx = Run(spark, data_dir, settings)
    return DETECTION_FEED.load(ctx.warehouse, ctx.inputs.read("detect_files")).read(
        DETECTION_FEED.snapshots_table
    )


def detect_grid_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the map's historical detection grid with the upstream version."""
    ctx = Run(spark, data_dir, settings)
    return ctx.replace("detect_grid", with_srid(ctx.inputs.read_checked("detect_grid")))


def detect_grid_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild a historical detection grid from the detection files as of ``settings.clock`` and overwrite its table."""
    ctx = Run(spark, data_dir, settings)
    unique_detections = detections.distinct_detections(ctx.inputs.read("detect_files"))
    grid = detections.build_activity_grid(
        unique_detections, settings.clock or DEFAULT_GRID_CLOCK
    )
    return ctx.replace("rebuilt_detect_grid", with_srid(grid))


def detect_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new files into the deduplicated detections table, rewriting only the affected daily partitions."""
    ctx = Run(spark, data_dir, settings)
    table = DETECTIONS
    file_log = DETECTION_FILE_LOG
    day = times.day("utc_ts")
    with ctx.warehouse.commit(table) as commit:
        new_files = commit.unseen(file_log, ctx.inputs.read("detect_files"))
        merged = detections.distinct_detections(new_files)
        if commit.has(table):
            updates = materialize(merged)
            merged = detections.merge(
                commit.with_stored(
                    table, updates, commit.days_to_read(table, updates, day)
                )
            )
        run_concurrently(
            spark,
            lambda: commit.replace_days(table, merged, day),
            lambda: commit.append(file_log, new_files.select("file_id")),
        )
    return commit.read(table)

"""Export map data as documents at fixed paths and as bulk-load files for the map's spatial database."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs import outlooks as outlook_jobs
from hazeline.jobs import smoke as smoke_jobs
from hazeline.jobs.context import Run
from hazeline.plans import (
    detections,
    exclusions,
    fires,
    monitors,
    outlooks,
    perimeters,
    sensors,
    smoke,
    snapshots,
)
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks import bulk_load

_STATUS_FIELDS = """features bigint, last_checked string, last_scan string, is_fallback boolean,
                     staleness_hours double, sha256_hash string"""


def map_documents_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the outlook GeoJSON and each sector's smoke status at their fixed paths, then read them back."""
    ctx = Run(spark, data_dir, settings)
    _, statuses = run_concurrently(
        spark,
        partial(outlook_jobs.outlooks_geojson_publish, spark, data_dir, ctx.settings),
        lambda: smoke_jobs.publish_current_status(
            ctx,
            smoke.get_latest_successful_runs(ctx.inputs.read("smoke_files"), settings),
        ),
    )

    def read_published(path: str) -> DataFrame:
        return spark.read.text(f"{ctx.published}/{path}", wholetext=True)

    feature_count = F.json_array_length(F.get_json_object("value", "$.features")).cast(
        "bigint"
    )
    fields = F.from_json(F.lit("{}"), _STATUS_FIELDS).withField(
        "features", feature_count
    )
    null_sector = F.lit(None).cast("bigint")
    documents = read_published(settings.outlooks_path).select(
        F.lit(settings.outlooks_path), null_sector, fields, "value"
    )
    if not statuses.isEmpty():
        prefix, _, suffix = settings.status_path.partition("{sector}")
        sector = F.regexp_extract(
            "_metadata.file_path", rf"/\Q{prefix}\E(-?\d+)\Q{suffix}\E$", 1
        ).try_cast("bigint")
        columns = (
            smoke_jobs.status_path(settings, sector),
            sector,
            F.from_json("value", _STATUS_FIELDS),
            "value",
        )
        documents = documents.union(
            read_published(f"{prefix}*{suffix}")
            .filter(sector.isNotNull())
            .select(*columns)
        )
    documents = documents.toDF("path", "sector_id", "members", "body")
    return materialize(documents.select("path", "sector_id", "members.*", "body"))


def map_database_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the thirteen current map tables for psql, each atomically; return their sizes and load scripts."""
    ctx = Run(spark, data_dir, settings)
    folder = settings.exports or f"{ctx.settings.warehouse}/exports"

    def export_table(name: str, load: Callable[[], DataFrame]) -> dict:
        return {"table_name": name} | bulk_load.export(
            load(), folder, settings.schema, ctx.warehouse.stored_name(name)
        )

    results = run_concurrently(
        spark,
        *[partial(export_table, *table) for table in _map_table_loaders(ctx).items()],
    )
    return spark.createDataFrame(pa.Table.from_pylist(results))


def _map_table_loaders(ctx: Run) -> dict[str, Callable[[], DataFrame]]:
    read = ctx.inputs.read
    read_checked = ctx.inputs.read_checked
    readings = materialize(
        monitors.get_current_readings(read("monitor_files")).withColumn(
            "provider", F.upper("feed")
        )
    )

    def load_feed_readings(feed: str) -> DataFrame:
        return readings.filter(F.col("feed") == feed).select(
            *monitors.TABLE_COLUMNS[feed]
        )

    def load_plumes() -> DataFrame:
        return smoke.get_current_plumes(read("smoke_files"), ctx.settings).select(
            *smoke.DISPLAY_COLUMNS, "is_fallback"
        )

    def load_exclusion_list(name: str) -> DataFrame:
        files = snapshots.in_force(
            read("exclusion_files").filter(F.col("list_name") == name), exclusions.parse
        )
        entries = exclusions.records(exclusions.parse(files)).filter(
            snapshots.is_accepted()
        )
        return entries.select(
            *exclusions.TABLE_COLUMNS, F.lit(True).alias("is_current")
        )

    return {
        **{feed: partial(load_feed_readings, feed) for feed in monitors.FEEDS},
        "purple_air": lambda: sensors.readings(
            sensors.get_latest_snapshot(read("sensor_readings"))
        ),
        "fire_detects": lambda: detections.get_current_detections(read("detect_files")),
        **{
            f"{name}_exclusion": partial(load_exclusion_list, name)
            for name in exclusions.LISTS
        },
        "fire_points": lambda: fires.format_map_points(read_checked("fire_points")),
        "fire_perimeters": lambda: perimeters.build_map_layer(
            read_checked("fire_perimeters")
        ),
        "detect_grid": lambda: read_checked("detect_grid"),
        "smoke_plumes": load_plumes,
        "outlooks": lambda: outlooks.rank_by_area(outlook_jobs.current_outlooks(ctx)),
    }

"""Export the map's current layers as vector tiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.context import Run
from hazeline.jobs.outlooks import current_outlooks
from hazeline.jobs.readings import air_quality_layer
from hazeline.plans import detections, fires, perimeters, smoke, tiles
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks.warehouse import Warehouse

TABLE = "vector_tiles"


def vector_tile_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the table of encoded tiles: monitors, fires, perimeters, detections, smoke and outlooks."""
    run = Run(spark, data_dir, settings)
    layers = run_concurrently(
        spark, *[partial(_materialize_layer, run, name) for name in _LAYERS]
    )
    encoded = tiles.vector_tiles(dict(zip(_LAYERS, layers)))
    # Sort by tile coordinates so that single-tile reads can skip unrelated files.
    return run.replace(
        TABLE, encoded.orderBy("zoom", "tile_x", "tile_y", "layer", "part")
    )


def read_tile(warehouse: Warehouse, zoom: int, x: int, y: int) -> bytes:
    """Return one exported tile with all its layers, as a tile server would serve it."""
    rows = warehouse.table(TABLE).filter(
        (F.col("zoom") == zoom) & (F.col("tile_x") == x) & (F.col("tile_y") == y)
    )
    return b"".join(
        row.tile
        for row in rows.orderBy("layer", "part").select("tile").toLocalIterator()
    )


def _materialize_layer(run: Run, layer: str) -> DataFrame:
    return materialize(_LAYERS[layer](run))


def _monitors(run: Run) -> DataFrame:
    return air_quality_layer(run.inputs)


def _fire_points(run: Run) -> DataFrame:
    points = fires.format_map_points(run.inputs.read("fire_points"))
    return points.select(
        "fire_id",
        "incident_name",
        "fire_type",
        "cumulative_acres",
        "latitude",
        "longitude",
    )


def _fire_perimeters(run: Run) -> DataFrame:
    perimeter_layer = perimeters.build_map_layer(run.inputs.read("fire_perimeters"))
    return perimeter_layer.select(
        "fire_id", "incident_name", "cumulative_acres", "geom"
    )


def _fire_detects(run: Run) -> DataFrame:
    return detections.get_current_detections(run.inputs.read("detect_files")).select(
        *detections.KEY, "frp", "satellite"
    )


def _smoke(run: Run) -> DataFrame:
    active_plumes = smoke.get_current_plumes(
        run.inputs.read("smoke_files"), run.settings
    )
    return active_plumes.select(
        "density_class", "start_utc", "end_utc", "is_fallback", "geom"
    )


def _outlooks(run: Run) -> DataFrame:
    return current_outlooks(run).select(
        "outlook_path", "region_title", "forecast_date_str", "area", "geom"
    )


_LAYERS = {
    "monitors": _monitors,
    "fire_points": _fire_points,
    "fire_perimeters": _fire_perimeters,
    "fire_detects": _fire_detects,
    "smoke": _smoke,
    "outlooks": _outlooks,
}

"""Satellite fire detections. Each file covers the past 24 hours, so files overlap."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry, sphere, times
from hazeline.functions.values import last_per_key, let, number, reused, round_half_even
from hazeline.plans import snapshots
from hazeline.runtime import with_columns_evaluated_once
from hazeline.sources import documents

FEATURE_SCHEMA = "struct<properties: map<string, string>>"
KEY = ("latitude", "longitude", "utc_ts")
TABLE_COLUMNS = (
    "file_id",
    "pos",
    "sector_id",
    "fetched_at",
    *KEY,
    "frp",
    "source",
    "satellite",
)

GRID_CELLS_PER_DEGREE = 20
RECENT_HOURS = 72
MAX_ZOOM = 12

_OPTIONAL_PROPERTIES = ("YearDay", "Time", "FRP", "Source", "Satellite")


def parse(files: DataFrame) -> DataFrame:
    """Parse each file, adding ``features``, ``elements``, ``verdict`` and ``accepted``.

    The export sometimes leaves trailing text from an earlier write; such a file is marked 'recovered'.
    """
    features = documents.features(
        "body", FEATURE_SCHEMA, ("Source", "Satellite"), ignore_trailing_text=True
    )
    return with_columns_evaluated_once(files, features=features).withColumns(
        {
            "elements": F.array_size("features"),
            "verdict": verdict("features"),
            "accepted": F.isnotnull("features"),
        }
    )


def verdict(features_col: str) -> Column:
    is_recovered = F.isnotnull(features_col) & ~documents.is_one_object("body")
    return F.when(is_recovered, "recovered").otherwise(
        documents.verdict("body", features_col)
    )


def records(parsed: DataFrame) -> DataFrame:
    """Return the latest detection per file and rounded position, keeping the last feature on ties.

    A property gets its default only if it is missing from every feature in the file. If a file includes
    timestamps, features without a parseable one are rejected.
    """
    property_flags = {
        f"sends_{key}": documents.has_property("features", key)
        for key in _OPTIONAL_PROPERTIES
    }
    files = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, **property_flags),
        features=_parse_unique_detections(),
    )

    def get_or_default(key: str, value: Column, default: float | str) -> Column:
        return F.when(F.col(f"sends_{key}"), value).otherwise(default)

    # Manually entered detections have a sentinel fire radiative power of -999; they are reported as 1 MW.
    frp_mw = number("item.FRP")
    detections = snapshots.explode_items(files, "features").withColumns(
        {
            **{name: F.col(f"item.{name}") for name in ("pos", *KEY)},
            "frp": get_or_default(
                "FRP",
                F.when(frp_mw < -1, 1.0).otherwise(round_half_even(frp_mw, 2)),
                0.0,
            ),
            "source": get_or_default("Source", F.col("item.Source"), "Unknown"),
            "satellite": get_or_default(
                "Satellite", F.col("item.Satellite"), "Unknown"
            ),
        }
    )
    return snapshots.with_rejection_reason(
        detections,
        F.when(_has_invalid_timestamp(F.col("item")), "unreadable_time"),
        F.to_json("item"),
    )


@reused
def _parse_unique_detections() -> Column:
    has_properties = F.exists(
        "features", lambda feature: F.size(feature["properties"]) > 0
    )
    return F.when(
        has_properties,
        last_per_key(
            F.transform("features", _parse_detection),
            KEY[:2],
            also=_has_invalid_timestamp,
        ),
    )


def _has_invalid_timestamp(spot: Column) -> Column:
    return F.col("sends_YearDay") & F.col("sends_Time") & spot["utc_ts"].isNull()


def _parse_detection(feature: Column, pos: Column) -> Column:
    properties = feature["properties"]
    latitude, longitude = (
        round_half_even(number(properties[key]), 4) for key in ("Lat", "Lon")
    )
    timestamp = let(
        number(properties["Time"]),
        lambda time_of_day: times.parse_detection_time(
            properties["YearDay"], time_of_day
        ),
    )
    return F.struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        timestamp.alias("utc_ts"),
        pos.alias("pos"),
        *[properties[key].alias(key) for key in _OPTIONAL_PROPERTIES],
    )


def get_current_detections(files: DataFrame) -> DataFrame:
    """Return the detections in each sector's latest valid file; older files are not parsed."""
    is_valid = documents.features(
        "body", documents.MINIMAL_FEATURE_SCHEMA, ignore_trailing_text=True
    ).isNotNull()
    latest_files = snapshots.in_force(
        files, lambda df: with_columns_evaluated_once(df, accepted=is_valid)
    )
    return (
        records(parse(latest_files))
        .filter(snapshots.is_accepted())
        .select(*TABLE_COLUMNS)
    )


def filter_valid_detections(all_records: DataFrame) -> DataFrame:
    """Keep the :func:`records` that have a valid location and timestamp."""
    return all_records.filter(sphere.is_located() & F.isnotnull("utc_ts")).select(
        *KEY, "frp", "fetched_at"
    )


def distinct_detections(files: DataFrame) -> DataFrame:
    """Return the detections from all files, deduplicated by location and timestamp."""
    valid_detections = filter_valid_detections(records(parse(files)))
    return merge(
        valid_detections.withColumns(
            {"first_fetched_at": F.col("fetched_at"), "files": F.lit(1)}
        )
    )


def merge(detections: DataFrame) -> DataFrame:
    """Merge duplicate detections from different files. The result does not depend on input order."""
    return (
        detections.groupBy(*KEY)
        .agg(
            F.max("frp").alias("frp"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.sum("files").alias("files"),
        )
        .withColumn("delay_mins", times.minutes_between("utc_ts", "first_fetched_at"))
    )


def build_activity_grid(detections: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate fire activity up to ``as_of`` into 0.05-degree cells; ``lsd`` is the last seen date."""
    as_of_ts = times.timestamp_literal(as_of)
    x, y = F.col("cell_x"), F.col("cell_y")
    west, east, south, north = (
        edge / GRID_CELLS_PER_DEGREE for edge in (x, x + 1, y, y + 1)
    )
    return (
        detections.filter(F.col("utc_ts") <= as_of_ts)
        .groupBy(*sphere.grid_cell(GRID_CELLS_PER_DEGREE))
        .agg(
            times.day(F.max("utc_ts")).cast("string").alias("lsd"),
            F.count_if(
                F.col("utc_ts") > times.plus_hours(as_of_ts, -RECENT_HOURS)
            ).alias("last_72hr"),
            F.count("*").alias("detections"),
            F.max("frp").alias("max_frp"),
        )
        .withColumn(
            "geom",
            geometry.polygon_from_corners(
                (west, south), (east, south), (east, north), (west, north)
            ),
        )
    )


def build_tile_pyramid(detections: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Aggregate detections per web map tile. Lower zoom levels are rolled up from ``max_zoom``, not from raw rows."""
    tiles_per_axis = 2**max_zoom
    aggregations = [
        F.sum("detections").alias("detections"),
        F.sum("total_frp").alias("total_frp"),
        F.max("last_ts").alias("last_ts"),
    ]
    tiled_detections = detections.filter(
        F.abs("latitude") <= sphere.MAX_MAP_LATITUDE
    ).select(
        F.least(
            F.floor(sphere.mercator_x("longitude") * tiles_per_axis),
            F.lit(tiles_per_axis - 1),
        ).alias("x"),
        F.floor(sphere.mercator_y("latitude") * tiles_per_axis).alias("y"),
        F.lit(1).alias("detections"),
        F.col("frp").alias("total_frp"),
        F.col("utc_ts").alias("last_ts"),
    )
    scale_factor = F.pow(2.0, max_zoom - F.col("zoom"))
    return (
        tiled_detections.groupBy("x", "y")
        .agg(*aggregations)
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom",
            *[
                F.floor(F.col(axis) / scale_factor).cast("int").alias(f"tile_{axis}")
                for axis in "xy"
            ],
        )
        .agg(*aggregations)
    )

"""Smoke outlooks: forecasts for a bounding box, versioned per collection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air, geometry, sphere, times
from hazeline.operators.joins import lookup
from hazeline.operators.ordered import greatest_per_key, with_global_row_number
from hazeline.operators.spatial import points_in_boxes
from hazeline.runtime import materialize

FORECAST_ZONE = "US/Mountain"
PROPERTIES = (
    "outlook_path",
    "forecast_date",
    "author",
    "region_title",
    "create_date_utc",
)
FEATURE_SCHEMA = "struct<geometry: struct<coordinates: array<array<array<double>>>>, properties: map<string, string>>"

_BBOX_COLUMNS = ["west", "east", "south", "north"]


def _forecast_zone_day(timestamp: Column | str) -> Column:
    return times.day(times.to_local_time(timestamp, F.lit(FORECAST_ZONE)))


def _published(forecasts: DataFrame) -> DataFrame:
    published = forecasts.filter(F.isnotnull("publication_time"))
    return published.withColumn(
        "forecast_day", times.parse_compact_date("forecast_date")
    )


def _is_current(today: Column) -> Column:
    return F.col("forecast_day") >= F.date_sub(today, 1)


def get_current_outlooks(forecasts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each collection's latest published version, if its forecast is for the day before ``as_of`` or later.

    There is no fallback to an older version when the latest one has expired.
    """
    latest = greatest_per_key(_published(forecasts), ["collection_id"], "objectid")
    west, east, south, north = (F.round(side, 6) for side in _BBOX_COLUMNS)
    area = F.abs(east - west) * F.abs(north - south)
    polygon = geometry.polygon_from_corners(
        (west, north), (east, north), (east, south), (west, south)
    )
    return latest.filter(
        _is_current(_forecast_zone_day(times.timestamp_literal(as_of)))
    ).select(
        "objectid",
        F.col("collection_id").alias("outlook_path"),
        F.date_format("forecast_day", "MM/dd/yyyy").alias("forecast_date_str"),
        F.col("author_name").alias("author"),
        F.col("display_name").alias("region_title"),
        F.col("creation_time").alias("create_date_utc"),
        F.when(area.isNotNull(), polygon).alias("geom"),
        area.alias("area"),
    )


def rank_by_area(outlooks: DataFrame) -> DataFrame:
    """Rank outlooks by descending area, so that drawing them in rank order keeps smaller ones visible."""
    return with_global_row_number(
        outlooks, "area_rank", F.desc_nulls_last("area"), "objectid"
    )


def to_features(outlooks: DataFrame) -> DataFrame:
    """Serialize each outlook to a GeoJSON ``feature`` string, omitting null properties."""
    polygon = F.struct(
        F.lit("Polygon").alias("type"),
        geometry.geojson_rings(F.col("geom")[0]).alias("coordinates"),
    )
    properties = F.struct(
        "outlook_path",
        F.col("forecast_date_str").alias("forecast_date"),
        "author",
        "region_title",
        times.iso_text("create_date_utc", suffix="").alias("create_date_utc"),
    )
    geometry_json = F.when(F.isnotnull("geom"), F.to_json(polygon)).otherwise("null")
    feature = F.format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}',
        geometry_json,
        F.to_json(properties),
    )
    return outlooks.select(feature.alias("feature"))


def from_features(features: DataFrame) -> DataFrame:
    """Extract the properties and exterior ring from published features that match :data:`FEATURE_SCHEMA`."""
    return features.select(
        *[F.col("properties")[name].alias(name) for name in PROPERTIES],
        F.size("properties").alias("property_count"),
        F.get("geometry.coordinates", 0).alias("ring"),
    )


def get_outlooks_as_of(
    forecasts: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the outlooks that were current at each of ``as_of_times`` (at most one timestamp per day).

    Versions are pre-aggregated by collection and the earliest as-of time at which they were visible.
    """
    timestamps = F.array(
        *[times.timestamp_literal(as_of) for as_of in sorted(as_of_times)]
    )
    latest_version = F.max("newest").alias("newest")
    version_count = F.sum("versions").alias("versions")
    return (
        _published(forecasts)
        .select(
            "collection_id",
            F.size(
                F.filter(timestamps, lambda as_of: as_of < F.col("publication_time"))
            ).alias("missed"),
            F.struct("objectid", "forecast_day").alias("newest"),
            F.lit(1).alias("versions"),
        )
        .groupBy("collection_id", "missed")
        .agg(latest_version, version_count)
        .withColumn(
            "clock",
            F.explode(F.slice(timestamps, F.col("missed") + 1, len(as_of_times))),
        )
        .groupBy("collection_id", _forecast_zone_day("clock").alias("map_date"))
        .agg(latest_version, version_count)
        .select(
            "map_date",
            "newest.objectid",
            "collection_id",
            "newest.forecast_day",
            "versions",
        )
        .filter(_is_current(F.col("map_date")))
    )


def summarize_observed_air_quality(
    forecasts: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate forecast-day readings inside the bounding box of the latest outlook per collection and day."""
    dated_forecasts = _published(forecasts).filter(F.isnotnull("forecast_day"))
    corners = F.array(geometry.point("west", "south"), geometry.point("east", "north"))
    outlooks = materialize(
        greatest_per_key(dated_forecasts, ["collection_id", "forecast_day"], "objectid")
        .dropna(subset=_BBOX_COLUMNS)
        .select(
            "objectid",
            "collection_id",
            "forecast_day",
            geometry.bounds(corners).alias("box"),
        )
    )
    daily_unit_stats = materialize(
        history.filter(sphere.is_located() & F.isnotnull("nowcast"))
        .groupBy(
            "source",
            "unit_id",
            "latitude",
            "longitude",
            _forecast_zone_day("utc_ts").alias("forecast_day"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("nowcast").alias("total"),
            F.max("nowcast").alias("peak"),
        )
    )
    join_keys = ["forecast_day", "box"]
    observed_stats = (
        points_in_boxes(
            daily_unit_stats, outlooks.select(join_keys).distinct(), on=["forecast_day"]
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("source", "unit_id").alias("units"),
            (F.sum("total") / F.sum("readings")).alias("mean_nowcast"),
            air.aqi(F.max("peak")).alias("max_aqi"),
        )
    )
    return (
        lookup(outlooks, observed_stats, join_keys)
        .fillna(0, ["readings", "units"])
        .select(
            "objectid",
            "collection_id",
            "forecast_day",
            "readings",
            "units",
            "mean_nowcast",
            "max_aqi",
        )
    )

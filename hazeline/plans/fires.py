"""Reconcile reported fires with mapped perimeters and satellite detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry, sphere, times
from hazeline.functions.text import title_case
from hazeline.operators.joins import lookup
from hazeline.operators.spatial import (
    SEARCH_COLUMNS,
    points_in_polygons,
    join_within_km,
)
from hazeline.plans import detections as detection_plans
from hazeline.plans.perimeters import outlines
from hazeline.runtime import materialize

TITLE_CASE_COLUMNS = (
    "incident_name",
    "complex_name",
    "fire_cause",
    "fire_type",
    "fire_behavior",
)

ATTRIBUTION_KM = 5.0
ACTIVE_HOURS_AFTER_UPDATE = 72

_LOCATION_COLUMNS = ["latitude", "longitude"]


def format_map_points(fire_points: DataFrame) -> DataFrame:
    """Convert the name and label columns of fire reports to title case."""
    return fire_points.withColumns(
        {name: title_case(name) for name in TITLE_CASE_COLUMNS}
    )


def _explode_perimeter_polygons(perimeters: DataFrame) -> DataFrame:
    return (
        outlines(perimeters)
        .select("fire_id", F.explode("geom").alias("polygon"))
        .distinct()
    )


def summarize_detections_in_perimeters(
    detections: DataFrame, perimeters: DataFrame
) -> DataFrame:
    """Aggregate the detections inside each mapped fire's perimeters, counting each detection once per fire."""
    detections = materialize(detections.select(*detection_plans.KEY, "frp"))
    last_mapped = perimeters.groupBy("fire_id").agg(
        F.max("last_modified").alias("mapped_at")
    )
    polygons = materialize(
        lookup(_explode_perimeter_polygons(perimeters), last_mapped, ["fire_id"])
    )
    matched_locations = points_in_polygons(
        detections.select(_LOCATION_COLUMNS).distinct(), polygons
    ).distinct()
    totals = (
        matched_locations.join(detections, _LOCATION_COLUMNS)
        .groupBy("fire_id")
        .agg(
            F.count("*").alias("detections"),
            F.min("utc_ts").alias("first_ts"),
            F.max("utc_ts").alias("last_ts"),
            F.sum("frp").alias("total_frp"),
            F.count_if(F.col("utc_ts") > F.col("mapped_at")).alias("after_mapping"),
        )
    )
    mapped_fires = polygons.select("fire_id").distinct()
    return mapped_fires.join(totals, "fire_id", "left").fillna(
        0, ["detections", "after_mapping"]
    )


def match_nearest_fire(
    detections: DataFrame, fire_points: DataFrame, radius_km: float = ATTRIBUTION_KM
) -> DataFrame:
    """Match each detection to the nearest fire active at the time. Unmatched detections may be new fires."""
    key_columns = list(detection_plans.KEY)
    detections = materialize(detections.select(key_columns))
    reports = fire_points.filter(F.isnotnull("fire_id") & sphere.is_located()).select(
        "fire_id",
        F.col("latitude").alias("fire_latitude"),
        F.col("longitude").alias("fire_longitude"),
        F.col("start_time").alias("active_from"),
        times.plus_hours("last_updated", ACTIVE_HOURS_AFTER_UPDATE).alias(
            "active_until"
        ),
    )
    nearest = F.min(F.struct("distance_km", "fire_id"))
    matches = (
        join_within_km(
            detections,
            reports.distinct(),
            radius_km,
            ("fire_latitude", "fire_longitude"),
        )
        .filter(
            F.col("utc_ts").between(
                F.coalesce("active_from", "utc_ts"),
                F.coalesce("active_until", "utc_ts"),
            )
        )
        .groupBy(*SEARCH_COLUMNS, *key_columns, "fire_id")
        .agg(F.min("distance_km").alias("distance_km"))
        .groupBy(*SEARCH_COLUMNS, *key_columns)
        .agg(
            *[nearest[name].alias(name) for name in ("fire_id", "distance_km")],
            F.count("*").alias("candidates")
        )
    )
    return detections.join(matches.drop(*SEARCH_COLUMNS), key_columns, "left").fillna(
        0, "candidates"
    )


def reconcile_fires(fire_points: DataFrame, perimeters: DataFrame) -> DataFrame:
    """Compare each fire's reports and perimeters on presence, perimeter flag, acreage and location."""
    reports = fire_points.filter(F.isnotnull("fire_id"))
    report_summary = reports.groupBy("fire_id").agg(
        F.max("cumulative_acres").alias("point_acres"),
        (F.count_if("has_perimeter") > 0).alias("flagged"),
        F.bool_or(sphere.is_located()).alias("located"),
    )
    perimeter_summary = (
        perimeters.filter(F.isnotnull("fire_id"))
        .groupBy("fire_id")
        .agg(
            F.max("cumulative_acres").alias("perimeter_acres"),
            F.bool_or(geometry.is_usable()).alias("mapped"),
        )
    )
    locations = (
        reports.filter(sphere.is_located())
        .select("fire_id", *_LOCATION_COLUMNS)
        .distinct()
    )
    inside_counts = (
        points_in_polygons(
            locations,
            materialize(_explode_perimeter_polygons(perimeters)),
            on=["fire_id"],
        )
        .groupBy("fire_id")
        .count()
    )
    is_flagged, is_mapped = (
        F.coalesce(name, F.lit(False)) for name in ("flagged", "mapped")
    )
    return (
        report_summary.join(inside_counts, "fire_id", "left")
        .join(perimeter_summary, "fire_id", "full")
        .select(
            "fire_id",
            F.when(F.isnull("mapped"), "point_only")
            .when(F.isnull("flagged"), "perimeter_only")
            .otherwise("both")
            .alias("presence"),
            "point_acres",
            "perimeter_acres",
            is_flagged.alias("flagged"),
            is_mapped.alias("mapped"),
            (F.isnotnull("flagged") & (is_flagged != is_mapped)).alias("flag_wrong"),
            F.when(is_mapped & F.col("located"), F.isnotnull("count")).alias(
                "point_inside"
            ),
        )
    )

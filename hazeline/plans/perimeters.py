"""Fire perimeter transformations. A fire has many perimeter records, and one incident may have several fire IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry, times
from hazeline.functions.text import ascii_upper
from hazeline.operators.components import with_component
from hazeline.operators.dissolve import dissolve, shared_area
from hazeline.operators.joins import lookup
from hazeline.operators.ordered import (
    first_per_key,
    max_aggregate,
    total,
    with_preceding,
)
from hazeline.operators.rings import has_self_intersection
from hazeline.operators.simplify import simplify_geometry
from hazeline.operators.spatial import join_intersecting_boxes
from hazeline.runtime import materialize, with_columns_evaluated_once

ATTRIBUTES = (
    "irwin_id",
    "incident_name",
    "incident_type",
    "cumulative_acres",
    "cumulative_ha",
    "last_modified",
)

TOLERANCE_DEGREES = 0.00001
MIN_OVERLAP_FRACTION = 0.01


def _drop_null_fire_ids(perimeters: DataFrame) -> DataFrame:
    return perimeters.filter(F.isnotnull("fire_id"))


def outlines(perimeters: DataFrame) -> DataFrame:
    """Select ``fire_id`` and ``geom`` from rows with a non-null ID and a usable geometry."""
    return (
        _drop_null_fire_ids(perimeters)
        .filter(geometry.is_usable())
        .select("fire_id", "geom")
    )


def find_rejected_rows(perimeters: DataFrame) -> DataFrame:
    """Return rows with a null fire ID or an unusable geometry, with the rejection ``reason``."""
    reason = F.when(F.isnull("fire_id"), "no_fire_id").when(
        ~geometry.is_usable(), "unusable_geometry"
    )
    return perimeters.withColumn("reason", reason).filter(F.isnotnull("reason"))


def _aggregate_by_fire(perimeters: DataFrame) -> DataFrame:
    """Aggregate to one row per fire, taking the maximum of each attribute independently."""
    return (
        _drop_null_fire_ids(perimeters)
        .groupBy("fire_id")
        .agg(*[F.max(name).alias(name) for name in ATTRIBUTES])
    )


def _largest_per_name(fires: DataFrame) -> DataFrame:
    """Keep the largest fire per incident name. Null names form a single group."""
    return first_per_key(
        fires, ["incident_name"], F.desc_nulls_last("cumulative_acres"), "fire_id"
    )


def build_map_layer(
    perimeters: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return the largest fire per incident name, with its exact bounds and dissolved, simplified geometry.

    Fires are deduplicated by name first to avoid processing geometries that the map won't show.
    """
    largest_fires = materialize(_largest_per_name(_aggregate_by_fire(perimeters)))
    dissolved = dissolve(
        outlines(perimeters).join(largest_fires, "fire_id", "left_semi"), ["fire_id"]
    )
    simplified = dissolved.select(
        "fire_id",
        *geometry.BOUNDS,
        simplify_geometry(F.col("geom"), tolerance).alias("geom"),
    )
    return largest_fires.join(simplified, "fire_id", "left")


def find_fires_hidden_by_name(perimeters: DataFrame) -> DataFrame:
    """Return the fires that :func:`build_map_layer` drops, each with the fire kept for its incident name."""
    fires = _aggregate_by_fire(perimeters).select(
        "fire_id", "incident_name", "cumulative_acres"
    )
    largest_fires = _largest_per_name(fires).toDF(
        "kept_fire_id", "incident_name", "kept_acres"
    )
    return lookup(fires, largest_fires, ["incident_name"]).filter(
        F.col("fire_id") != F.col("kept_fire_id")
    )


def shapes(perimeters: DataFrame) -> DataFrame:
    """Dissolve each fire's perimeters into one geometry, with its area and bounds."""
    dissolved = dissolve(outlines(perimeters), ["fire_id"])
    return dissolved.select(
        "fire_id", "outlines", geometry.area().alias("area"), *geometry.BOUNDS, "geom"
    )


def simplify_perimeters(
    perimeters: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each usable perimeter and report its point counts before and after."""
    return (
        perimeters.filter(geometry.is_usable())
        .withColumn("thin", simplify_geometry(F.col("geom"), tolerance))
        .select(
            "fire_id",
            "last_modified",
            F.size("geom").alias("polygons"),
            F.size(F.flatten("geom")).alias("rings"),
            F.size(geometry.points("geom")).cast("bigint").alias("points_in"),
            F.size(geometry.points("thin")).cast("bigint").alias("points_out"),
            F.col("thin").alias("geom"),
        )
    )


def measure_perimeters(perimeters: DataFrame) -> DataFrame:
    """Validate each perimeter and compute its polygon, hole and point counts, bounds and area where defined."""
    validated = with_columns_evaluated_once(
        perimeters, usable=F.when(geometry.is_usable(), F.col("geom"))
    )
    return validated.withColumn(
        "crossing", has_self_intersection(F.col("usable"))
    ).select(
        "fire_id",
        "last_modified",
        F.when(F.isnull("geom") | (F.size("geom") == 0), "missing")
        .when(F.isnull("usable"), "malformed")
        .when(F.col("crossing"), "self_crossing")
        .otherwise("ok")
        .alias("verdict"),
        F.array_size("usable").alias("polygons"),
        (F.array_size(F.flatten("usable")) - F.array_size("usable")).alias("holes"),
        F.array_size(geometry.points("usable")).cast("bigint").alias("points"),
        F.inline(F.array(geometry.bounds(geometry.points("usable")))),
        F.when(~F.col("crossing"), geometry.area("usable")).alias("area"),
    )


def find_overlaps(
    perimeters: DataFrame, min_overlap_fraction: float = MIN_OVERLAP_FRACTION
) -> DataFrame:
    """Find pairs of fires that overlap by at least ``min_overlap_fraction`` of the smaller fire's area.

    Intersections are computed only for polygons whose bounding boxes intersect.
    """
    polygons = materialize(
        with_columns_evaluated_once(
            dissolve(outlines(perimeters), ["fire_id"]), area=geometry.area()
        )
        .select("fire_id", "area", F.explode("geom").alias("polygon"))
        .withColumn("box", geometry.polygon_bounds())
    )
    a, b = (
        polygons.toDF(
            *[f"{name}_{side}" for name in ("fire", "area", "polygon", "box")]
        )
        for side in "ab"
    )
    candidates = materialize(
        join_intersecting_boxes(a, b, "box_a", "box_b").filter(
            F.col("fire_a") < F.col("fire_b")
        )
    )
    overlap_area = F.col("shared_area")
    smaller_area = F.least("area_a", "area_b")
    return (
        candidates.select("fire_a", "fire_b", "area_a", "area_b")
        .distinct()
        .join(
            shared_area(candidates, ["fire_a", "fire_b"], "polygon_a", "polygon_b"),
            ["fire_a", "fire_b"],
        )
        .withColumn("shared_area", F.least("area", smaller_area))
        .filter(
            (overlap_area > 0) & (overlap_area >= smaller_area * min_overlap_fraction)
        )
        .withColumns(
            {f"share_of_{side}": overlap_area / F.col(f"area_{side}") for side in "ab"}
        )
        .drop("area", "area_a", "area_b")
    )


def compute_growth(perimeters: DataFrame) -> DataFrame:
    """Compute each fire's reported acreage at every update and the change since the previous update."""
    updates = (
        perimeters.dropna(subset=["fire_id", "last_modified", "cumulative_acres"])
        .groupBy("fire_id", "last_modified")
        .agg(F.max("cumulative_acres").alias("acres"))
    )
    with_history = with_preceding(
        updates,
        ["fire_id"],
        ["last_modified"],
        earlier_steps=total(F.lit(1)),
        earlier_peak=max_aggregate(F.col("acres")),
        before=max_aggregate(F.struct("last_modified", "acres")),
    )
    growth_acres = F.col("acres") - F.col("before.acres")
    elapsed_days = (
        times.seconds_between("before.last_modified", "last_modified").cast("double")
        / 86_400
    )
    return with_history.select(
        "fire_id",
        "last_modified",
        (F.col("earlier_steps") + 1).cast("int").alias("step_no"),
        "acres",
        growth_acres.alias("growth_acres"),
        (growth_acres / elapsed_days).alias("acres_per_day"),
        F.greatest("acres", "earlier_peak").alias("peak_acres"),
    )


def group_fires_by_shared_ids(perimeters: DataFrame) -> DataFrame:
    """Group fires into incidents using connected components over shared inter-agency (IRWIN) IDs.

    Each fire is linked to the minimum ``fire_id`` for each of its IRWIN IDs, so a shared ID adds one edge
    per fire rather than one per pair.
    """
    keyed = _drop_null_fire_ids(perimeters).withColumnRenamed("fire_id", "node")
    ids = keyed.select(
        F.col("node").alias("a"), ascii_upper(F.trim("irwin_id")).alias("id")
    )
    id_pairs = ids.filter(F.col("id") != "").distinct()
    edges = lookup(id_pairs, id_pairs.groupBy("id").agg(F.min("a").alias("b")), ["id"])
    fires = with_component(
        keyed.groupBy("node").agg(F.max("cumulative_acres").alias("acres")), edges
    )
    groups = fires.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.max("acres").alias("group_acres"),
    )
    members = fires.select("component", F.col("node").alias("fire_id"))
    return lookup(members, groups, ["component"]).drop("component")

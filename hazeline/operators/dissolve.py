"""Union geometries by key, and compute union and intersection areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry
from hazeline.operators.joins import lookup
from hazeline.operators.overlay import extract_boundary_segments
from hazeline.operators.stitch import polygonize
from hazeline.runtime import materialize, repartition_fixed

FAN_IN = 64


def dissolve(shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN) -> DataFrame:
    """Union the usable geometries in ``geom`` for each non-null key. ``shapes`` is read more than once.

    Returns:
        The keys, ``outlines`` (the input row count), ``minx``, ``miny``, ``maxx``, ``maxy`` and ``geom``.
    """
    boxes = shapes.select(*keys, F.inline(F.array(geometry.bounds(geometry.points()))))
    bounds_aggs = [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in geometry.BOUNDS
    ]
    stats = boxes.groupBy(*keys).agg(F.count("*").alias("outlines"), *bounds_aggs)
    dissolved = _union_geometries(
        _reduce_to_fan_in(shapes.select(_shape_key(keys), "geom"), fan_in)
    )
    joined = stats.withColumn("shape", _shape_key(keys)).join(
        dissolved, "shape", "left"
    )
    return joined.drop("shape").withColumn("geom", F.coalesce("geom", F.array()))


def covered_area(
    shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Compute the union ``area`` of each key's usable geometries from boundary segments, without building rings."""
    return _sum_areas(
        shapes,
        keys,
        extract_boundary_segments(
            _explode_polygons(
                _reduce_to_fan_in(shapes.select(_shape_key(keys), "geom"), fan_in)
            )
        ),
    )


def shared_area(
    pairs: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Compute the intersection ``area`` of each key's polygons in ``left_col`` with those in ``right_col``.

    Polygons on the same side must not overlap.
    """
    sides = F.expr(
        f"array(struct(1L AS tag, array({left_col}) AS geom), struct(2L AS tag, array({right_col}) AS geom))"
    )
    polygons = _explode_polygons(
        pairs.select(_shape_key(keys), F.inline(sides)).distinct(), tag=F.col("tag")
    )
    return _sum_areas(
        pairs,
        keys,
        extract_boundary_segments(polygons, lambda coverage: coverage == 1 | 2),
    )


def _shape_key(keys: Sequence[str]) -> Column:
    """Serialize the keys to one compact string, so that a shape's many edge rows need only one key column."""
    return F.to_json(F.array(*[F.col(key).cast("string") for key in keys])).alias(
        "shape"
    )


def _sum_areas(rows: DataFrame, keys: Sequence[str], segments: DataFrame) -> DataFrame:
    areas = segments.groupBy("shape").agg(F.sum("area").cast("double").alias("area"))
    joined = (
        rows.select(*keys, _shape_key(keys)).distinct().join(areas, "shape", "left")
    )
    return joined.select(*keys, F.greatest("area", F.lit(0.0)).alias("area"))


def _reduce_to_fan_in(shapes: DataFrame, fan_in: int) -> DataFrame:
    """Reduce each shape to at most ``fan_in`` geometries, since edge intersections grow quadratically with the count.

    Oversized groups are deduplicated and then unioned in batches as a tree reduction, which removes interior
    edges before the final overlay.
    """
    while True:
        oversized = shapes.groupBy("shape").count().filter(F.col("count") > fan_in)
        if oversized.isEmpty():
            return shapes
        batch_id = F.pmod(F.xxhash64("geom"), F.ceil(F.col("count") / fan_in))
        batches = lookup(shapes, oversized, ["shape"], "inner")
        batches = batches.select(
            F.concat_ws("\n", "shape", batch_id).alias("shape"), "geom"
        )
        dissolved = _union_geometries(batches.distinct()).withColumn(
            "shape", F.substring_index("shape", "\n", 1)
        )
        shapes = materialize(
            lookup(shapes, oversized, ["shape"], "left_anti").union(dissolved)
        )


def _explode_polygons(shapes: DataFrame, tag: Column | None = None) -> DataFrame:
    polygons = repartition_fixed(
        shapes.withColumn("polygon", F.explode("geom")).drop("geom"), "polygon"
    )
    numbered = polygons.withColumn("polygon_no", F.monotonically_increasing_id())
    return numbered.withColumn("tag", F.xxhash64("polygon_no") if tag is None else tag)


def _union_geometries(shapes: DataFrame) -> DataFrame:
    segments = F.sort_array(F.collect_list(F.struct("x1", "y1", "x2", "y2", "bearing")))
    grouped = (
        repartition_fixed(extract_boundary_segments(_explode_polygons(shapes)), "shape")
        .groupBy("shape")
        .agg(segments.alias("pieces"))
    )
    return grouped.select("shape", polygonize(F.col("pieces")).alias("geom"))

"""Build Web Mercator vector tiles from map layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import geometry, sphere, times
from hazeline.functions.values import let
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, repartition_fixed, with_columns_evaluated_once
from hazeline.sinks.vector_tiles import (
    EXTENT,
    encode_part,
    encode_values,
    encode_layer_header,
    layer_preamble,
)

ZOOMS = range(4, 11)
FEATURES_PER_PART = 10_000

# Clipping buffer around each tile, in tile units, so that polygon outlines are not drawn along tile edges.
MARGIN = 64

# Zoom levels clipped from the same parent fragments. The finest level is then repartitioned and clipped in the next step.
_ZOOMS_PER_STEP = 3

_TILE_KEY = ["zoom", "tile_x", "tile_y", "layer"]


def vector_tiles(
    layers: Mapping[str, DataFrame],
    zooms: range = ZOOMS,
    features_per_part: int = FEATURES_PER_PART,
) -> DataFrame:
    """Encode layers as vector tiles, with one row per zoom, tile, layer and ``part``.

    To assemble a tile, concatenate the bytes of its rows ordered by layer and part.

    Each layer needs either ``geom`` or ``latitude`` and ``longitude``; its other columns become properties.
    Polygons smaller than a tile's resolution cannot be drawn at that zoom. Features are never dropped to
    save space: a dense layer is encoded in parts that concatenate into a single layer of the same name.
    """
    preambles, point_dfs, polygon_dfs = {}, [], []
    for name, layer_df in layers.items():
        geometry_cols, target_dfs = (
            (["geom"], polygon_dfs)
            if "geom" in layer_df.columns
            else (["latitude", "longitude"], point_dfs)
        )
        dtypes = layer_df.drop(*geometry_cols).dtypes
        values = [
            times.iso_text(key).alias(key) if dtype == "timestamp_ntz" else F.col(key)
            for key, dtype in dtypes
        ]
        properties = encode_values(F.struct(values)).alias("properties")
        target_dfs.append(
            layer_df.select(F.lit(name).alias("layer"), properties, *geometry_cols)
        )
        preambles[name] = layer_preamble(name, [key for key, _ in dtypes])
    tilers = (_assign_points_to_tiles, point_dfs), (
        _build_polygon_tile_features,
        polygon_dfs,
    )
    tiled_dfs = [
        tiler(reduce(DataFrame.union, dfs), zooms) for tiler, dfs in tilers if dfs
    ]
    parts = materialize(
        _encode_layer_parts(reduce(DataFrame.unionByName, tiled_dfs), features_per_part)
    )

    preamble = F.create_map(
        *[F.lit(item) for pair in preambles.items() for item in pair]
    )[F.col("layer")]
    layer_sizes = parts.groupBy(_TILE_KEY).agg(
        F.sum(F.length("tile")).alias("size"), F.min("part").alias("first_part")
    )
    part_with_header = F.concat(
        encode_layer_header(F.col("size") + F.length(preamble)), preamble, "tile"
    )
    tile = F.when(F.col("part") == F.col("first_part"), part_with_header).otherwise(
        F.col("tile")
    )
    return lookup(parts, layer_sizes, _TILE_KEY).select(
        *_TILE_KEY, "part", "features", tile.alias("tile")
    )


def _encode_layer_parts(features: DataFrame, features_per_part: int) -> DataFrame:
    """Split each tile layer into parts and encode them.

    The parts share the layer's value table, so each part's value indices start where the previous part's end.
    """
    features = materialize(
        features.withColumn("feature_no", F.monotonically_increasing_id())
    )
    dense_layers = materialize(
        features.groupBy(_TILE_KEY).count().filter(F.col("count") > features_per_part)
    )
    part = F.zeroifnull(
        F.pmod(F.xxhash64("feature_no"), F.ceil(F.col("count") / features_per_part))
    ).cast("int")
    values = lookup(features, dense_layers, _TILE_KEY, "inner").select(
        *_TILE_KEY, part.alias("part"), F.explode("properties")
    )
    value_count = F.count_distinct("col")
    value_offset = (
        F.sum(value_count).over(Window.partitionBy(_TILE_KEY).orderBy("part"))
        - value_count
    )
    content = F.sort_array(F.collect_list(F.struct("properties", "rings"))).alias(
        "content"
    )
    features_by_part = (
        lookup(features, dense_layers, _TILE_KEY)
        .groupBy(*_TILE_KEY, part.alias("part"))
        .agg(content)
    )
    part_offsets = values.groupBy(*_TILE_KEY, "part").agg(
        value_offset.alias("first_value")
    )
    tile = encode_part(F.col("content"), F.zeroifnull("first_value"))
    return features_by_part.join(part_offsets, [*_TILE_KEY, "part"], "left").select(
        *_TILE_KEY, "part", F.size("content").alias("features"), tile.alias("tile")
    )


def _with_zooms(rows: DataFrame, zooms: range) -> DataFrame:
    return rows.withColumn("zoom", F.explode(F.lit(list(zooms)))).withColumn(
        "tiles", F.pow(2.0, "zoom")
    )


def _tile_number(normalized_coord: Column) -> Column:
    return F.greatest(
        F.least(F.floor(normalized_coord * F.col("tiles")), F.col("tiles") - 1),
        F.lit(0),
    ).cast("int")


def _to_tile_coordinate(normalized_coord: Column, axis: str) -> Column:
    return (normalized_coord * F.col("tiles") - F.col(f"tile_{axis}")) * EXTENT


def _snap_to_grid(x: Column, y: Column) -> Column:
    return geometry.point(F.rint(x).cast("int"), F.rint(y).cast("int"))


def _assign_points_to_tiles(rows: DataFrame, zooms: range) -> DataFrame:
    x = sphere.mercator_x("longitude")
    y = sphere.mercator_y("latitude")
    return (
        _with_zooms(
            rows.filter(
                sphere.is_located() & (F.abs("latitude") <= sphere.MAX_MAP_LATITUDE)
            ),
            zooms,
        )
        .withColumns({"tile_x": _tile_number(x), "tile_y": _tile_number(y)})
        .select(
            *_TILE_KEY,
            "properties",
            F.array(
                F.array(
                    _snap_to_grid(
                        _to_tile_coordinate(x, "x"), _to_tile_coordinate(y, "y")
                    )
                )
            ).alias("rings"),
        )
    )


def _build_polygon_tile_features(rows: DataFrame, zooms: range) -> DataFrame:
    def project_point(p: Column) -> Column:
        latitude = F.greatest(
            F.least(p["y"], F.lit(sphere.MAX_MAP_LATITUDE)),
            F.lit(-sphere.MAX_MAP_LATITUDE),
        )
        return geometry.point(sphere.mercator_x(p["x"]), sphere.mercator_y(latitude))

    def quantize_ring(ring: Column, ring_index: Column) -> Column:
        """Snap a ring to the tile grid and fix its winding order.

        Exterior rings must have a positive signed area and holes a negative one. Zero-area rings become null.
        """

        def orient_ring(snapped: Column) -> Column:
            vertices = F.filter(snapped, lambda p, i: p != F.get(snapped, i + 1))
            area = geometry.signed_area(
                snapped.cast("array<struct<x:double,y:double>>")
            )
            winding = area * F.when(ring_index == 0, 1).otherwise(-1)
            return let(
                winding,
                lambda sign: F.when(sign > 0, vertices).when(
                    sign < 0, F.reverse(vertices)
                ),
            )

        return let(
            F.transform(
                ring,
                lambda p: _snap_to_grid(
                    _to_tile_coordinate(p["x"], "x"), _to_tile_coordinate(p["y"], "y")
                ),
            ),
            orient_ring,
        )

    polygons = rows.select("layer", "properties", F.explode("geom").alias("polygon"))
    polygons = with_columns_evaluated_once(
        polygons,
        polygon=F.transform("polygon", lambda ring: F.transform(ring, project_point)),
    )
    return (
        with_columns_evaluated_once(
            _clip_polygons_to_tiles(polygons, zooms),
            rings=F.transform("polygon", quantize_ring),
        )
        .filter(F.get("rings", 0).isNotNull())
        .select(*_TILE_KEY, "properties", F.array_compact("rings").alias("rings"))
    )


def _clip_polygons_to_tiles(polygons: DataFrame, zooms: range) -> DataFrame:
    """Clip each polygon to the tiles it overlaps, reusing a coarser zoom's fragments instead of the full polygon."""
    bbox, is_new = F.col("box"), F.col("is_new")
    clip_bounds = {
        f"min{axis}": (F.col(f"tile_{axis}") - MARGIN / EXTENT) / F.col("tiles")
        for axis in "xy"
    }
    clip_bounds |= {
        f"max{axis}": (F.col(f"tile_{axis}") + 1 + MARGIN / EXTENT) / F.col("tiles")
        for axis in "xy"
    }
    edge_distances = [
        bbox[name] - bound if name.startswith("min") else bound - bbox[name]
        for name, bound in clip_bounds.items()
    ]
    clipped = F.transform(
        "polygon", lambda ring: geometry.clip_ring(ring, **clip_bounds)
    )
    fragment = F.when(is_new & (F.least(*edge_distances) < 0), clipped).otherwise(
        F.col("polygon")
    )

    def explode_child_tiles(axis: str) -> Column:
        """Explode into the child tile indices that the fragment's bounding box spans along ``axis``."""
        parent = F.col(f"tile_{axis}")
        children_per_axis = F.col("children")
        first = F.greatest(_tile_number(bbox[f"min{axis}"]), parent * children_per_axis)
        last = F.least(
            _tile_number(bbox[f"max{axis}"]), (parent + 1) * children_per_axis - 1
        )
        return F.explode(
            F.when(~is_new, F.array(parent)).when(
                first <= last, F.sequence(first, last)
            )
        )

    tile_x = explode_child_tiles("x")
    tile_y = explode_child_tiles("y")
    steps = [
        zooms[:1],
        *(
            zooms[i : i + _ZOOMS_PER_STEP]
            for i in range(1, len(zooms), _ZOOMS_PER_STEP)
        ),
    ]
    fragments = polygons.withColumns(
        dict.fromkeys(("zoom", "tile_x", "tile_y"), F.lit(0))
    )
    for step, parent_zoom in zip(steps, [0, *(step[-1] for step in steps)]):
        is_parent = F.col("zoom") == parent_zoom
        fragments = with_columns_evaluated_once(
            fragments, box=F.when(is_parent, geometry.polygon_bounds())
        )
        fragments = repartition_fixed(
            fragments, "tile_x", "tile_y", "box", "properties"
        )
        # All rows except the original polygons pass through unchanged; those at the parent zoom also produce child fragments.
        passthrough = [] if step is steps[0] else [None]
        target_zooms = F.when(is_parent, F.lit([*passthrough, *step])).otherwise(
            F.lit(passthrough)
        )
        fragments = fragments.withColumn("cut", F.explode(target_zooms)).withColumn(
            "zoom", F.coalesce("cut", "zoom")
        )
        scales = {
            "tiles": F.pow(2.0, "zoom"),
            "children": F.pow(2.0, F.col("cut") - parent_zoom).cast("int"),
        }
        fragments = fragments.withColumns(scales | {"is_new": F.isnotnull("cut")})
        fragments = with_columns_evaluated_once(
            fragments.withColumn("tile_x", tile_x).withColumn("tile_y", tile_y),
            polygon=fragment,
        )
        fragments = fragments.filter(F.size(F.get("polygon", 0)) > 0)
    return fragments

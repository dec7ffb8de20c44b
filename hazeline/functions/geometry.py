"""Planar geometry on nested arrays.

A geometry is an array of polygons, a polygon is an array of rings (exterior ring first), and a ring is a
closed array of ``struct<x, y>`` points in degrees of longitude and latitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import column, is_finite, let, reused

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"
BOUNDS = ("minx", "miny", "maxx", "maxy")
SRID = 4326


def with_srid(df: DataFrame, column_name: str = "geom") -> DataFrame:
    """Store the coordinate reference system in the column metadata, which is preserved in Parquet."""
    return df.withMetadata(column_name, {"srid": SRID, "crs": f"EPSG:{SRID}"})


def point(x: Column | str, y: Column | str) -> Column:
    return F.struct(column(x).alias("x"), column(y).alias("y"))


def polygon_from_corners(*corners: tuple[Column, Column]) -> Column:
    """Build a geometry with a single closed ring from the corners, in order."""
    return F.array(F.array(F.array(*[point(x, y) for x, y in (*corners, corners[0])])))


def from_geojson(geom_type: Column, coordinates: Column) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon coordinates, quoted or unquoted; return null for other types."""
    multipolygon_json = F.when(geom_type == "MultiPolygon", coordinates).when(
        geom_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    return F.transform(
        F.from_json(
            F.replace(multipolygon_json, F.lit('"')),
            "array<array<array<array<double>>>>",
        ),
        lambda rings: F.transform(
            rings,
            lambda ring: F.transform(
                ring, lambda xy: point(F.get(xy, 0), F.get(xy, 1))
            ),
        ),
    )


def geojson_rings(polygon: Column) -> Column:
    """Convert a polygon's rings to GeoJSON coordinates."""
    return F.transform(
        polygon, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))
    )


def to_ewkt(geom: Column | str = "geom") -> Column:
    """Serialize a geometry as a PostGIS EWKT multipolygon; return null if it fails :func:`is_usable`."""

    def to_wkt(items: Column | str, depth: int) -> Column:
        parts = F.transform(
            items,
            lambda item: (
                to_wkt(item, depth - 1) if depth else F.concat_ws(" ", item.x, item.y)
            ),
        )
        return F.concat(F.lit("("), F.array_join(parts, ","), F.lit(")"))

    return F.when(
        is_usable(geom),
        F.concat(F.lit(f"SRID={SRID};MULTIPOLYGON"), to_wkt(geom, depth=2)),
    )


@reused
def is_usable(geom: Column | str = "geom") -> Column:
    """Return true if no part is null or empty and every ring is closed, with at least four points, all finite."""

    def is_valid_ring(ring: Column) -> Column:
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (
            (F.size(ring) >= 4)
            & is_closed
            & F.forall(ring, lambda p: is_finite(p["x"]) & is_finite(p["y"]))
        )

    is_valid = (F.size(geom) > 0) & F.forall(
        geom, lambda rings: (F.size(rings) > 0) & F.forall(rings, is_valid_ring)
    )
    return F.coalesce(is_valid, F.lit(False))


def points(geom: Column | str = "geom") -> Column:
    """Return all points of a geometry, including each ring's closing point."""
    return F.flatten(F.flatten(geom))


def bounds(vertices: Column) -> Column:
    """Return the bounding box of an array of points as ``struct<minx, miny, maxx, maxy>``."""
    limits = [
        agg_func(vertices[axis])
        for agg_func in (F.array_min, F.array_max)
        for axis in "xy"
    ]
    return F.struct(*[limit.alias(name) for limit, name in zip(limits, BOUNDS)])


@reused
def polygon_bounds(polygon: Column | str = "polygon") -> Column:
    return bounds(F.flatten(polygon))


def boxes_intersect(a: Column, b: Column) -> Column:
    """Return true if two bounding boxes overlap or touch."""
    return (
        (a["minx"] <= b["maxx"])
        & (b["minx"] <= a["maxx"])
        & (a["miny"] <= b["maxy"])
        & (b["miny"] <= a["maxy"])
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _edge_endpoints(ring: Column) -> tuple[Column, Column]:
    edge_count = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count)


def signed_area(ring: Column) -> Column:
    """Compute a ring's signed area, which is positive for counter-clockwise rings.

    Offsetting by the ring's first point preserves precision for small rings far from the origin.
    """
    x0 = F.get(ring, 0)["x"]
    area_terms = F.zip_with(
        *_edge_endpoints(ring),
        lambda a, b: ((a["x"] - x0) + (b["x"] - x0)) * (b["y"] - a["y"]),
    )
    return _array_sum(area_terms) / 2


@reused
def area(geom: Column | str = "geom") -> Column:
    """Compute a geometry's area in square degrees, excluding holes."""

    def ring_areas(rings: Column) -> Column:
        return F.transform(
            rings,
            lambda ring, index: F.abs(signed_area(ring))
            * F.when(index == 0, 1).otherwise(-1),
        )

    return _array_sum(F.flatten(F.transform(geom, ring_areas)))


@reused
def edges(polygon: Column | str) -> Column:
    """Return the edges of all rings of a polygon as ``struct<x1, y1, x2, y2>``, each with ``y1 <= y2``."""

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(
            a["x"].alias("x1"),
            a["y"].alias("y1"),
            b["x"].alias("x2"),
            b["y"].alias("y2"),
        )

    def make_upward_edge(a: Column, b: Column) -> Column:
        return F.when(a["y"] <= b["y"], make_edge(a, b)).otherwise(make_edge(b, a))

    return F.flatten(
        F.transform(
            polygon, lambda ring: F.zip_with(*_edge_endpoints(ring), make_upward_edge)
        )
    )


def _edge_orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, 0 if collinear."""
    x1, y1 = edge["x1"], edge["y1"]
    return (edge["x2"] - x1) * (y - y1) - (edge["y2"] - y1) * (x - x1)


def _edge_bounds(edge: Column) -> dict[str, Column]:
    x1, x2 = edge["x1"], edge["x2"]
    return {
        "minx": F.least(x1, x2),
        "miny": edge["y1"],
        "maxx": F.greatest(x1, x2),
        "maxy": edge["y2"],
    }


@reused
def covers(polygon_edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """Return true if a point is on a polygon's :func:`edges`, or inside the polygon by the even-odd rule.

    Only edges that span the point's latitude affect the result, so callers may filter out the rest.
    """
    x, y = column(x), column(y)
    inside_bit, boundary_bit = 1, 2

    def update_flags(flags: Column, edge: Column) -> Column:
        orientation = _edge_orientation(edge, x, y)
        bbox = _edge_bounds(edge)
        return (
            F.when((y < bbox["miny"]) | (y > bbox["maxy"]), flags)
            .when(
                (orientation == 0) & x.between(bbox["minx"], bbox["maxx"]),
                flags.bitwiseOR(boundary_bit),
            )
            .when((orientation > 0) & (y < bbox["maxy"]), flags.bitwiseXOR(inside_bit))
            .otherwise(flags)
        )

    return F.aggregate(polygon_edges, F.lit(0), update_flags) > 0


def polygons_intersect(a: Column, b: Column) -> Column:
    """Return true if two polygons overlap or touch. Both must be prepared with :func:`outline`."""

    def covers_ring_start(outer: Column, inner: Column) -> Column:
        return F.exists(
            inner["starts"], lambda p: covers(outer["edges"], p["x"], p["y"])
        )

    def straddles(e: Column, f: Column) -> Column:
        return (
            F.signum(_edge_orientation(e, f["x1"], f["y1"]))
            * F.signum(_edge_orientation(e, f["x2"], f["y2"]))
            <= 0
        )

    def candidate_edges(polygon: Column, other: Column) -> Column:
        return F.filter(
            polygon["edges"], lambda e: boxes_intersect(_edge_bounds(e), other["box"])
        )

    def edges_intersect(e: Column, f: Column) -> Column:
        return (
            boxes_intersect(_edge_bounds(e), _edge_bounds(f))
            & straddles(e, f)
            & straddles(f, e)
        )

    def intersects_any_edge(other_edges: Column) -> Column:
        return F.exists(
            candidate_edges(a, b),
            lambda e: F.exists(other_edges, lambda f: edges_intersect(e, f)),
        )

    return (
        covers_ring_start(a, b)
        | covers_ring_start(b, a)
        | let(candidate_edges(b, a), intersects_any_edge)
    )


def outline(polygon: Column) -> Column:
    """Precompute a polygon's bounding box, edges and ring start points for :func:`polygons_intersect`."""
    return F.struct(
        polygon_bounds(polygon).alias("box"),
        edges(polygon).alias("edges"),
        F.transform(polygon, lambda ring: ring[0]).alias("starts"),
    )


def _clip_ring_to_half_plane(
    ring: Column, axis: str, limit: Column, keep_above: bool
) -> Column:
    """Clip a ring to one side of a horizontal or vertical line (Sutherland-Hodgman algorithm)."""
    other = "y" if axis == "x" else "x"

    def is_inside(p: Column) -> Column:
        return p[axis] >= limit if keep_above else p[axis] <= limit

    def clip_edge(a: Column, b: Column) -> Column:
        coords = {
            axis: limit,
            other: a[other]
            + (b[other] - a[other]) * ((limit - a[axis]) / (b[axis] - a[axis])),
        }
        return F.array(
            F.when(is_inside(a) != is_inside(b), point(coords["x"], coords["y"])),
            F.when(is_inside(b), b),
        )

    clipped = let(
        ring,
        lambda vertices: F.array_compact(
            F.flatten(F.zip_with(*_edge_endpoints(vertices), clip_edge))
        ),
    )
    return let(clipped, lambda vertices: F.concat(vertices, F.slice(vertices, 1, 1)))


def clip_ring(
    ring: Column, minx: Column, miny: Column, maxx: Column, maxy: Column
) -> Column:
    """Clip a ring to a bounding box and close it; return an empty array if nothing remains.

    Parts split by the box stay connected along its boundary, so the enclosed area is still correct.
    """
    for axis, limit, keep_above in (
        ("x", minx, True),
        ("x", maxx, False),
        ("y", miny, True),
        ("y", maxy, False),
    ):
        ring = _clip_ring_to_half_plane(ring, axis, limit, keep_above)
    return ring

"""Polygon overlay that uses self-joins on edges to extract the boundary of the covered region.

Every polygon has a ``tag``. The coverage of a point is the XOR of the tags of all edges west of it, which applies
the even-odd rule to all polygons at once. Edges are bucketed into thin grid rows, and two joins within those rows find
the coverage at each edge's start and the split points where other edges change it. A running XOR along the edge
then gives the coverage on both sides of each segment.

Points are snapped to a grid of 1e-12 degrees and orientation tests are exact, so shared edges and touching vertices
are detected. All coordinates in this module are in units of that grid.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import geometry
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, repartition_fixed, with_columns_evaluated_once

STEPS_PER_DEGREE = 1e12

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
_EDGE_COLUMNS = ("shape", "edge", *_ENDPOINT_COLUMNS)
_DELTA_COLUMNS = ("left_cover", "own_tags", "hidden_by")
# Grid row height, as a multiple of the shape's mean edge height.
_ROW_HEIGHT = 2


def extract_boundary_segments(
    polygons: DataFrame,
    is_inside: Callable[[Column], Column] = lambda coverage: coverage != 0,
) -> DataFrame:
    """Return the boundary segments of the region whose coverage satisfies ``is_inside``, with the interior on the left.

    ``polygons`` has ``shape`` (the overlay's grouping key), a ``polygon_no`` unique within that shape, ``tag`` and
    ``polygon``. Returns ``shape``, ``x1``, ``y1``, ``x2``, ``y2``, the ``bearing`` in radians, and each segment's
    contribution to the shape's ``area`` in square degrees, as a decimal so that the sum is deterministic.
    """
    edges = _bucket_edges_by_grid_row(polygons)
    left_edges = edges.hint("merge")
    right_edges = edges.toDF(*[f"other_{name}" for name in edges.columns])
    pairs = left_edges.join(
        right_edges, F.expr("shape = other_shape AND row = other_row")
    )
    split_points = (
        _compute_start_coverage(pairs)
        .unionByName(_find_edge_intersections(pairs))
        .repartition("edge")
    )
    split_points = split_points.groupBy(*_EDGE_COLUMNS, "west", "along").agg(
        F.min("x").alias("x"),
        F.min("y").alias("y"),
        *[F.bit_xor(name).alias(name) for name in _DELTA_COLUMNS],
    )
    edge_window = Window.partitionBy("edge").orderBy("along")
    left_coverage, own_tags, hidden_by = (
        F.bit_xor(name).over(edge_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in _DELTA_COLUMNS
    )
    segments = split_points.withColumns(
        {
            **{f"next_{axis}": F.lead(axis).over(edge_window) for axis in "xy"},
            "is_forward": is_inside(left_coverage),
            "is_border": (hidden_by == 0)
            & (
                is_inside(left_coverage)
                != is_inside(left_coverage.bitwiseXOR(own_tags))
            ),
        }
    ).filter("is_border")
    segments = segments.withColumns(
        {f"next_{axis}": F.coalesce(f"next_{axis}", f"{axis}2") for axis in "xy"}
    )
    return segments.withColumn("sign", F.expr("if(is_forward, 1, -1)")).selectExpr(
        "shape",
        *[f"if(is_forward, {axis}, next_{axis}) AS {axis}1" for axis in "xy"],
        *[f"if(is_forward, next_{axis}, {axis}) AS {axis}2" for axis in "xy"],
        "atan2(sign * (y2 - y1), sign * (x2 - x1)) AS bearing",
        f"try_cast(sign * (x - west + (next_x - west)) * (next_y - y) / {2 * STEPS_PER_DEGREE**2} AS decimal(38, 24))"
        " AS area",
    )


def _bucket_edges_by_grid_row(polygons: DataFrame) -> DataFrame:
    """Orient each edge northward (eastward if horizontal) and emit it once per grid ``row`` that it spans."""
    exploded = polygons.select(
        "shape",
        "polygon_no",
        "tag",
        F.posexplode(geometry.edges("polygon")).alias("pos", "e"),
    )
    endpoints = [
        F.struct(
            *[
                (F.rint(F.col(f"e.{axis}{end}") * STEPS_PER_DEGREE) + 0.0).alias(axis)
                for axis in "yx"
            ]
        )
        for end in "12"
    ]
    edges = with_columns_evaluated_once(
        exploded, low=F.least(*endpoints), high=F.greatest(*endpoints)
    ).filter("low != high")
    edges = edges.selectExpr(
        "shape",
        # Include the shape in the hash, since a retried task may reuse a polygon_no first assigned in another shape.
        "xxhash64(shape, polygon_no, pos) AS edge",
        "tag",
        *[
            f"{end}.{axis} AS {axis}{suffix}"
            for suffix, end in ((1, "low"), (2, "high"))
            for axis in "xy"
        ],
    )
    # Average as decimals so that a retried task computes the same height regardless of row order.
    row_height = F.greatest(
        _ROW_HEIGHT * F.avg(F.expr("try_cast(y2 - y1 AS decimal(20))")).cast("double"),
        F.lit(1.0),
    )
    shape_stats = edges.groupBy("shape").agg(
        row_height.alias("height"), F.min(F.least("x1", "x2")).alias("west")
    )
    first_row, last_row = (F.floor(F.col(y) / F.col("height")) for y in ("y1", "y2"))
    bucketed = lookup(edges, shape_stats, ["shape"]).withColumn("first_row", first_row)
    bucketed = bucketed.withColumn("row", F.explode(F.sequence("first_row", last_row)))
    return repartition_fixed(materialize(bucketed.drop("height")), "shape", "row")


def _orientation_sql(prefix: str, x: str, y: str, exact: bool) -> str:
    """Build SQL for twice the signed area of the triangle formed by an edge and a point, positive on the edge's left.

    The sign is always correct. Uses doubles, falling back to decimals if the result is near 0 or ``exact`` is set.
    """
    factors = (
        f"{prefix}x2 - {prefix}x1",
        f"{y} - {prefix}y1",
        f"{prefix}y2 - {prefix}y1",
        f"{x} - {prefix}x1",
    )
    a, b, c, d = (f"({factor})" for factor in factors)
    exact_sql = "double({} * {} - {} * {})".format(
        *[f"cast(try_cast({factor} AS bigint) AS decimal(18))" for factor in factors]
    )
    is_sign_reliable = f"abs({a} * {b} - {c} * {d}) >= 1e-15 * abs({a} * {b}) OR ({x} = {prefix}x2 AND {y} = {prefix}y2)"
    return (
        exact_sql
        if exact
        else f"if({is_sign_reliable}, {a} * {b} - {c} * {d}, {exact_sql})"
    )


def _compute_start_coverage(pairs: DataFrame) -> DataFrame:
    """Return each edge's initial split point, with the coverage on its left immediately after its start."""
    start_orientation, end_orientation = (
        _orientation_sql("other_", f"x{end}", f"y{end}", exact=False) for end in "12"
    )
    may_cross_ray = (
        "other_y1 <= y1 AND y1 < other_y2 AND least(other_x1, other_x2) <= x1"
    )
    # Putting both orientation tests in one expression would generate a method too large for the JVM to compile.
    side = F.expr(f"if(greatest(other_x1, other_x2) < x1, -1, {start_orientation})")
    is_west = f"side < 0 OR (side = 0 AND {end_orientation} < 0)"
    return (
        pairs.filter(f"row = first_row AND (edge = other_edge OR {may_cross_ray})")
        .withColumn("side", side)
        .groupBy(*_EDGE_COLUMNS, "west", "row", "tag")
        .agg(F.expr(f"bit_xor(if({is_west}, other_tag, 0))").alias("left_cover"))
        .selectExpr(
            *_EDGE_COLUMNS,
            "west",
            "0D AS along",
            "x1 AS x",
            "y1 AS y",
            "left_cover",
            "tag AS own_tags",
        )
        .withColumn("hidden_by", F.lit(0))
    )


def _find_edge_intersections(pairs: DataFrame) -> DataFrame:
    """Find the split points where other edges cross, touch, or start or stop overlapping each edge.

    ``along`` is the position on the edge, from 0 to 1. Where collinear edges overlap, the one with the lowest ID
    represents them all and the others are suppressed.
    """
    candidates = pairs.filter(
        """row = greatest(first_row, other_first_row) AND y1 <= other_y2 AND other_y1 <= y2
           AND least(x1, x2) <= greatest(other_x1, other_x2) AND least(other_x1, other_x2) <= greatest(x1, x2)
           AND edge != other_edge AND (x1 != other_x2 OR y1 != other_y2) AND (x2 != other_x1 OR y2 != other_y1)"""
    )
    sides = {
        f"side{end}": F.signum(
            F.expr(_orientation_sql("", f"other_x{end}", f"other_y{end}", exact=False))
        )
        for end in "12"
    }
    straddling = with_columns_evaluated_once(candidates, **sides).filter(
        "side1 * side2 <= 0"
    )
    orientations = {
        f"turn{end}": _orientation_sql("other_", f"x{end}", f"y{end}", exact=True)
        for end in "12"
    }
    orientations |= {
        f"other_turn{end}": _orientation_sql(
            "", f"other_x{end}", f"other_y{end}", exact=True
        )
        for end in "12"
    }
    with_orientations = with_columns_evaluated_once(
        straddling, **{name: F.expr(sql) for name, sql in orientations.items()}
    )

    def intersection_sql(axis: str) -> str:
        """Build SQL for one intersection coordinate. Both edges interpolate along the same edge, so they agree."""
        interpolated = [
            f"{prefix}{axis}1 + ({prefix}{axis}2 - {prefix}{axis}1) * ({prefix}turn1 / ({prefix}turn1 - {prefix}turn2))"
            for prefix in ("", "other_")
        ]
        return f"""CASE WHEN side1 = 0 THEN other_{axis}1 WHEN side2 = 0 THEN other_{axis}2
                        WHEN {axis}1 = {axis}2 THEN {axis}1 WHEN other_{axis}1 = other_{axis}2 THEN other_{axis}1
                        WHEN edge < other_edge THEN {interpolated[0]} ELSE {interpolated[1]} END"""

    def split_point_sql(fraction: str, x: str, y: str, *deltas: str) -> str:
        fields = zip((fraction, x, y, *deltas), ("along", "x", "y", *_DELTA_COLUMNS))
        return f"struct({', '.join(f'{value} AS {name}' for value, name in fields)})"

    def collinear_endpoint_sql(end: str) -> str:
        fraction = f"if(y1 = y2, (other_x{end} - x1) / (x2 - x1), (other_y{end} - y1) / (y2 - y1))"
        return split_point_sql(
            fraction,
            f"other_x{end}",
            f"other_y{end}",
            "0L",
            "other_tag",
            "if(other_edge < edge, other_edge, 0)",
        )

    left_coverage_delta = "if(side1 > 0 OR side2 > 0, other_tag, 0)"
    crossing_point = split_point_sql(
        "turn1 / (turn1 - turn2)",
        intersection_sql("x"),
        intersection_sql("y"),
        left_coverage_delta,
        "0L",
        "0L",
    )
    split_points = with_orientations.selectExpr(
        *_EDGE_COLUMNS,
        "west",
        f"""inline(CASE WHEN side1 = 0 AND side2 = 0 THEN array({collinear_endpoint_sql("1")}, {collinear_endpoint_sql("2")})
                        WHEN turn1 * turn2 < 0 THEN array({crossing_point}) END)""",
    )
    edge_start = {"along": F.lit(0.0), "x": F.col("x1"), "y": F.col("y1")}
    return split_points.filter("along < 1").withColumns(
        {
            name: F.when(F.col("along") > 0, F.col(name)).otherwise(value)
            for name, value in edge_start.items()
        }
    )

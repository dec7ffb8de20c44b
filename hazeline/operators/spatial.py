"""Spatial joins. Each is an equi-join on grid cells followed by an exact predicate, so results are exact.

The two sides may share only the columns named in ``on``, which are used as additional join keys.
Inputs are read more than once, so expensive ones should be materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry, sphere
from hazeline.operators.joins import salted_join

# The result of :func:`join_within_km` is partitioned by ``on`` and these columns. All matches of a left row share
# their values, so including them in the grouping keys aggregates each left row's matches without a shuffle.
SEARCH_COLUMNS = ("_band", "_cell", "_slice")

_CELL_COLUMNS = ["_level", "_column", "_row"]

# Bounding box grids have cells 4 ** level degrees wide, from 1/64 of a degree up to the whole globe.
_FINEST_LEVEL = -3
_GRID_LIMIT = 512


def join_within_km(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    right_coord_cols: Sequence[str],
    on: Sequence[str] = (),
    left_rows_whole: bool = True,
) -> DataFrame:
    """Join rows at most ``radius_km`` apart, adding ``distance_km`` and :data:`SEARCH_COLUMNS`.

    ``left`` has ``latitude`` and ``longitude``; ``right_coord_cols`` names the equivalent columns of ``right``.
    The globe is divided into latitude bands, and each band into as many cells as fit around it, so a
    search covers only a few cells, even at the poles and across the antimeridian. Callers that don't group by
    :data:`SEARCH_COLUMNS` should disable ``left_rows_whole``, so that hot keys on the right can be split too.
    """
    latitude_delta = sphere.max_latitude_delta(radius_km)
    band_height = 1.5 * latitude_delta

    def band_index(latitude: Column) -> Column:
        return F.floor(latitude / band_height)

    max_abs_latitude = F.least(
        (F.abs(F.col("_band") + 0.5) + 0.5) * band_height + latitude_delta, F.lit(90.0)
    )
    cells_in_band = F.greatest(
        F.floor(F.cos(F.radians(max_abs_latitude)) * 360 / band_height), F.lit(1)
    )

    def cell_index(longitude: Column) -> Column:
        return F.floor((longitude + 180) / 360 * cells_in_band)

    left_cells = left.withColumn("_band", band_index(F.col("latitude"))).withColumn(
        "_cell", F.pmod(cell_index(F.col("longitude")), cells_in_band)
    )
    latitude, longitude = (F.col(name) for name in right_coord_cols)
    longitude_delta = sphere.max_longitude_delta(latitude, radius_km)
    first_cell = cell_index(longitude - longitude_delta)
    last_cell = cell_index(longitude + longitude_delta)
    right_cells = (
        right.withColumn(
            "_band",
            F.explode(
                F.sequence(
                    band_index(latitude - latitude_delta),
                    band_index(latitude + latitude_delta),
                )
            ),
        )
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(
                    first_cell, F.least(last_cell, first_cell + cells_in_band - 1)
                )
            ),
        )
        .withColumn("_cell", F.pmod(F.col("_cell"), cells_in_band))
    )
    return (
        salted_join(
            left_cells,
            right_cells,
            [*on, "_band", "_cell"],
            left_rows_whole=left_rows_whole,
        )
        .withColumn(
            "distance_km",
            sphere.distance_km("latitude", "longitude", *right_coord_cols),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def _clamp_to_grid_sql(degrees: str) -> str:
    """Build SQL that clamps a coordinate to the grid extent, so out-of-range values fall in the outermost cells."""
    return f"greatest(least({degrees}, {_GRID_LIMIT}), -{_GRID_LIMIT})"


def _cell_index_sql(degrees: str) -> str:
    """Build SQL for the index of the cell containing a coordinate, at the row's grid ``_level``."""
    return f"floor({_clamp_to_grid_sql(degrees)} / pow(4, _level))"


def _level(box_col: str) -> Column:
    """Return a box's native level: the finest grid on which it spans at most about three cells per axis."""
    width, height = (
        f"{_clamp_to_grid_sql(f'{box_col}.max{axis}')} - {_clamp_to_grid_sql(f'{box_col}.min{axis}')}"
        for axis in "xy"
    )
    return F.expr(
        f"int(greatest(ceil(log(4, greatest({width}, {height}) / 2)), {_FINEST_LEVEL}))"
    )


def _levels_used(boxes: DataFrame, box_col: str) -> Column:
    """Collect the distinct native levels of the boxes, at most nine, into an array literal."""
    levels = boxes.agg(F.collect_set(_level(box_col))).first()[0]
    return F.lit(sorted(levels)).cast("array<int>")


def _explode_box_cells(rows: DataFrame, box_col: str) -> DataFrame:
    x_cells, y_cells = (
        f"explode(sequence({_cell_index_sql(f'{box_col}.min{axis}')}, {_cell_index_sql(f'{box_col}.max{axis}')}))"
        for axis in "xy"
    )
    return rows.selectExpr("*", f"{x_cells} AS _column").selectExpr(
        "*", f"{y_cells} AS _row"
    )


def _join_points(
    points: DataFrame, boxes: DataFrame, box_cells: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Look up each point at every grid level in use, and keep the boxes that contain it."""
    point_cells = points.withColumn(
        "_level", F.explode(_levels_used(boxes, "box"))
    ).selectExpr(
        "*",
        f"{_cell_index_sql('longitude')} AS _column",
        f"{_cell_index_sql('latitude')} AS _row",
    )
    is_inside = "longitude BETWEEN box.minx AND box.maxx AND latitude BETWEEN box.miny AND box.maxy"
    return (
        salted_join(point_cells, box_cells, [*on, *_CELL_COLUMNS])
        .filter(is_inside)
        .drop(*_CELL_COLUMNS, "_slice")
    )


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join points (``latitude``, ``longitude``) to the rows whose ``box`` contains them."""
    box_cells = _explode_box_cells(boxes.withColumn("_level", _level("box")), "box")
    return _join_points(points, boxes, box_cells, on)


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join points (``latitude``, ``longitude``) to the rows whose ``polygon`` covers them.

    Each cell keeps only the edges that overlap its latitude range. ``polygon`` is dropped from the result.
    """
    boxes = polygons.withColumns(
        {"box": geometry.polygon_bounds(), "_edges": geometry.edges("polygon")}
    )
    box_cells = _explode_box_cells(
        boxes.drop("polygon").withColumn("_level", _level("box")), "box"
    )
    edges_in_row = F.expr(
        f"filter(_edges, edge -> {_cell_index_sql('edge.y1')} <= _row AND _row <= {_cell_index_sql('edge.y2')})"
    )
    return (
        _join_points(points, boxes, box_cells.withColumn("_edges", edges_in_row), on)
        .filter(geometry.covers("_edges", "longitude", "latitude"))
        .drop("box", "_edges")
    )


def join_intersecting_boxes(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose bounding boxes, in ``left_col`` and ``right_col``, intersect or touch.

    Each pair is emitted once: at the native level of its larger box, in the cell containing the south-west corner
    of the intersection. Boxes are replicated to coarser levels, where they match only boxes native to that level.
    """

    def explode_to_grid_levels(
        rows: DataFrame, box_col: str, other_levels: Column
    ) -> DataFrame:
        rows = rows.withColumns({"_home": _level(box_col), "_level": other_levels})
        levels = F.array_append(
            F.filter("_level", lambda level: level > F.col("_home")), F.col("_home")
        )
        return _explode_box_cells(rows.withColumn("_level", F.explode(levels)), box_col)

    is_native_level = F.col("_level") == F.col("_home")
    left_cells = explode_to_grid_levels(
        left, left_col, _levels_used(right, right_col)
    ).withColumn("_left_at_home", is_native_level)
    right_cells = explode_to_grid_levels(
        right, right_col, _levels_used(left, left_col)
    ).withColumn(
        "_left_at_home",
        F.explode(
            F.when(is_native_level, F.lit([True, False])).otherwise(F.lit([True]))
        ),
    )
    corner_column, corner_row = (
        _cell_index_sql(f"greatest({left_col}.min{axis}, {right_col}.min{axis})")
        for axis in "xy"
    )
    return (
        salted_join(
            left_cells.drop("_home"),
            right_cells.drop("_home"),
            [*on, *_CELL_COLUMNS, "_left_at_home"],
        )
        .filter(
            geometry.boxes_intersect(F.col(left_col), F.col(right_col))
            & F.expr(f"_column = {corner_column} AND _row = {corner_row}")
        )
        .drop(*_CELL_COLUMNS, "_left_at_home", "_slice")
    )

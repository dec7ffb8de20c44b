"""Cluster detections that are close in space and time into fire events.

A large fire has too many nearby detections to enumerate every pair. Instead, space and time are
bucketed into cells small enough that all detections within a cell are linked. Events are then the
connected components of the graph of neighbouring cells that share at least one link.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import sphere, times
from hazeline.operators.components import with_component
from hazeline.operators.joins import salted_semi_join
from hazeline.operators.spatial import join_within_km
from hazeline.runtime import materialize

LINK_KM, LINK_HOURS = 2.0, 12

_CELL_COLUMNS = ["cell_x", "cell_y", "cell_z", "slot"]


def cluster_fire_events(
    detections: DataFrame, max_km: float = LINK_KM, max_hours: int = LINK_HOURS
) -> DataFrame:
    """Return one row per single-linkage cluster, linking detections at most ``max_km`` and ``max_hours`` apart."""
    cell_size_km = max_km / math.sqrt(3) * 0.999
    coords = sphere.cartesian_coordinates("latitude", "longitude")
    # Coordinates are rounded, so the number of locations per cell is bounded regardless of its detection count.
    locations = materialize(
        detections.groupBy(
            "latitude",
            "longitude",
            F.floor(times.hour_number("utc_ts") / max_hours).alias("slot"),
        )
        .agg(
            F.min("utc_ts").alias("first_ts"),
            F.max("utc_ts").alias("last_ts"),
            F.count("*").alias("detections"),
            F.sum("frp").alias("total_frp"),
        )
        .withColumns(
            {
                **coords,
                **{
                    f"cell_{axis}": F.floor(value / cell_size_km)
                    for axis, value in coords.items()
                },
            }
        )
    )
    cells = materialize(
        locations.groupBy(*_CELL_COLUMNS)
        .agg(
            F.min(F.struct("first_ts", "latitude", "longitude")).alias("first"),
            F.max(F.struct("last_ts", "latitude", "longitude")).alias("last"),
            F.sum("detections").alias("detections"),
            F.sum("total_frp").alias("total_frp"),
            *[
                F.min(name).alias(f"min_{name}")
                for name in (*coords, "longitude", "latitude")
            ],
            *[
                F.max(name).alias(f"max_{name}")
                for name in (*coords, "longitude", "latitude")
            ],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    first_detection = F.min("first")
    return (
        with_component(
            cells, _find_connected_cells(cells, locations, max_km, max_hours)
        )
        .groupBy("component")
        .agg(
            first_detection["first_ts"].alias("first_ts"),
            first_detection["latitude"].alias("first_latitude"),
            first_detection["longitude"].alias("first_longitude"),
            F.max("last.last_ts").alias("last_ts"),
            F.sum("detections").alias("detections"),
            F.sum("total_frp").alias("total_frp"),
            F.min("min_longitude").alias("minx"),
            F.min("min_latitude").alias("miny"),
            F.max("max_longitude").alias("maxx"),
            F.max("max_latitude").alias("maxy"),
        )
        .drop("component")
    )


def _find_connected_cells(
    cells: DataFrame, locations: DataFrame, max_km: float, max_hours: int
) -> DataFrame:
    """Return the edges (``a``, ``b``) between linked cells; ``b`` is in the same time slot as ``a`` or the next."""
    other = F.col("other")

    def may_link_to_other(min_prefix: str, max_prefix: str, last_ts_col: str) -> Column:
        axis_gaps = [
            F.greatest(
                other[f"min_{axis}"] - F.col(max_prefix + axis),
                F.col(min_prefix + axis) - other[f"max_{axis}"],
                F.lit(0.0),
            )
            for axis in "xyz"
        ]
        within_time = other["first"]["first_ts"] <= times.plus_hours(
            last_ts_col, max_hours
        )
        return within_time & (
            sum(gap * gap for gap in axis_gaps) <= max_km * max_km * 1.001
        )

    other_cells = cells.select(
        F.struct("*").alias("other"),
        F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"),
    )
    # Every detection is within `max_km` of its cell's representative, which bounds the search radius.
    nearby_pairs = join_within_km(
        cells.select("*", "last.*"),
        other_cells,
        3 * max_km,
        ("other.first.latitude", "other.first.longitude"),
        on=["slot"],
    )
    is_canonical_pair = (other["slot"] > F.col("slot")) | (
        other["node"] > F.col("node")
    )
    candidates = materialize(
        nearby_pairs.filter(
            is_canonical_pair & may_link_to_other("min_", "max_", "last_ts")
        ).select(*_CELL_COLUMNS, "node", "other", "distance_km")
    )

    edge_cols = [F.col("node").alias("a"), other["node"].alias("b")]
    # Most pairs are resolved by their representative detections. The rest need only one link, so use a semi join.
    unresolved = materialize(
        candidates.filter(F.col("distance_km") > max_km)
        .join(locations, _CELL_COLUMNS)
        .filter(may_link_to_other("", "", "last_ts"))
        .select(
            *edge_cols,
            "latitude",
            "longitude",
            "last_ts",
            *[other[name].alias(name) for name in _CELL_COLUMNS],
        )
    )
    within_time = F.col("target.first_ts") <= times.plus_hours("last_ts", max_hours)
    within_distance = (
        sphere.distance_km(
            "latitude", "longitude", "target.latitude", "target.longitude"
        )
        <= max_km
    )
    matches = salted_semi_join(
        unresolved,
        locations.select(*_CELL_COLUMNS, F.struct("*").alias("target")),
        _CELL_COLUMNS,
        within_time & within_distance,
    )
    return (
        candidates.filter(F.col("distance_km") <= max_km)
        .select(edge_cols)
        .union(matches.select("a", "b"))
    )

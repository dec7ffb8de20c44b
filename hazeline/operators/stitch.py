"""Stitch segments from :func:`hazeline.operators.overlay.extract_boundary_segments` into polygons, vectorized per batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.geometry import GEOMETRY
from hazeline.operators.overlay import STEPS_PER_DEGREE
from hazeline.operators.rings import Rings, offsets_to_parent_indices, expand_ranges

# In grid steps: the maximum rounding error of an intersection, and the maximum width of a sliver caused by the grid.
_SAME_POINT, _SLIVER = 0.25, 2.0


def polygonize(segments: Column) -> Column:
    """Build the geometry bounded by an array of ``struct<x1, y1, x2, y2, bearing>``, largest polygon first."""
    return F.arrow_udf(_polygonize_batch, GEOMETRY)(segments)


def _polygonize_batch(shapes: pa.Array) -> pa.Array:
    x1, y1, x2, y2, bearings = (
        column.to_numpy() for column in shapes.flatten().flatten()
    )
    row_ids = np.repeat(
        np.arange(len(shapes)), shapes.value_lengths().fill_null(0).to_numpy()
    )
    nodes, points = _snap_nodes(
        np.tile(row_ids, 2), np.concatenate([x1, x2]), np.concatenate([y1, y2])
    )
    starts, ends = nodes.reshape(2, -1)
    # Snapping can leave zero-length segments, or opposite pairs that cancel out. Drop both.
    _, edge_ids = np.unique(
        np.minimum(starts, ends) * len(points) + np.maximum(starts, ends),
        return_inverse=True,
    )
    is_boundary = np.bincount(edge_ids, np.sign(ends - starts))[edge_ids] != 0
    starts, ends, bearings, row_ids = (
        column[is_boundary] for column in (starts, ends, bearings, row_ids)
    )

    # Taking the leftmost turn at every node traces one face. Taking the rightmost turn within that face then
    # separates its outer ring from the holes that touch it.
    face_ids, _ = _label_cycles(_find_next_segments(starts, ends, bearings))
    ring_ids, positions = _label_cycles(
        _find_next_segments(
            face_ids * len(points) + starts, face_ids * len(points) + ends, -bearings
        )
    )
    order = np.lexsort((positions, ring_ids))
    ring_offsets = np.append(np.flatnonzero(positions[order] == 0), len(order))
    return _assemble_polygons(
        points[starts[order]],
        points[ends[order]],
        ring_offsets,
        row_ids[order],
        len(shapes),
    ).to_arrow()


def _snap_nodes(
    row_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Snap nearly equal points within a row together. Return each point's node id and each node's coordinates."""
    node_ids = row_ids
    for values in (x, y):
        order = np.lexsort((x, values, node_ids))
        is_new_node = (np.diff(node_ids[order], prepend=-1) != 0) | (
            np.diff(values[order], prepend=0) > _SAME_POINT
        )
        node_ids = np.empty_like(order)
        node_ids[order] = np.cumsum(is_new_node) - 1
    return node_ids, np.column_stack([x, y])[order[is_new_node]]


def _find_next_segments(
    starts: np.ndarray, ends: np.ndarray, bearings: np.ndarray
) -> np.ndarray:
    """Find each segment's leftmost successor. Assumes incoming and outgoing segments alternate around a node."""
    reverse_bearings = np.where(bearings > 0, bearings - np.pi, bearings + np.pi)
    incoming = np.lexsort((reverse_bearings, ends))
    outgoing = np.lexsort((bearings, starts))
    group_start, group_end = (
        np.searchsorted(ends[incoming], ends[incoming], side=side)
        for side in ("left", "right")
    )
    shift = reverse_bearings[incoming[group_start]] < bearings[outgoing[group_start]]
    successors = np.empty_like(outgoing)
    successors[incoming] = outgoing[
        group_start
        + (np.arange(len(outgoing)) - group_start - shift) % (group_end - group_start)
    ]
    return successors


def _label_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum index in each item's cycle and the item's offset from it, using pointer jumping."""
    labels = np.arange(len(successors))
    positions = np.zeros_like(successors)
    predecessors = np.argsort(successors)
    stride = 1
    while (is_lower := labels[predecessors] < labels).any():
        labels = np.where(is_lower, labels[predecessors], labels)
        positions = np.where(is_lower, positions[predecessors] + stride, positions)
        predecessors = predecessors[predecessors]
        stride = 2 * stride
    return labels, positions


def _assemble_polygons(
    starts: np.ndarray,
    ends: np.ndarray,
    ring_offsets: np.ndarray,
    row_ids: np.ndarray,
    count: int,
) -> Rings:
    """Build a polygon from each counter-clockwise ring and assign each hole to the smallest enclosing one."""
    ring_ids = offsets_to_parent_indices(ring_offsets)
    ring_starts = ring_offsets[:-1]
    u = starts - starts[ring_starts][ring_ids]
    v = ends - starts[ring_starts][ring_ids]
    areas = (
        np.bincount(ring_ids, u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0], len(ring_starts))
        / 2
    )
    extents = (
        np.maximum.reduceat(starts, ring_starts)
        - np.minimum.reduceat(starts, ring_starts)
    ).sum(axis=1)
    areas[np.abs(areas) <= _SLIVER * extents] = 0

    longest_hole_edges = np.lexsort((-np.abs(ends - starts).sum(axis=1), ring_ids))[
        ring_starts[areas < 0]
    ]
    test_points = (starts[longest_hole_edges] + ends[longest_hole_edges]) / 2
    # Complex numbers sort by their real part first, so they act as a composite (row, y) sort key.
    point_order = np.argsort(
        sort_keys := row_ids[longest_hole_edges] + 1j * test_points[:, 1]
    )
    shell_edges = np.flatnonzero(areas[ring_ids] > 0)
    search_bounds = [
        np.searchsorted(
            sort_keys[point_order],
            row_ids[shell_edges] + 1j * endpoints[shell_edges, 1],
        )
        for endpoints in (starts, ends)
    ]
    low, high = np.sort(search_bounds, axis=0)
    edge_idx, point_idx = expand_ranges(low, high - low)
    edge_idx = shell_edges[edge_idx]
    point_idx = point_order[point_idx]
    edge_vec = ends[edge_idx] - starts[edge_idx]
    point_vec = test_points[point_idx] - starts[edge_idx]
    is_west = (
        edge_vec[:, 0] * point_vec[:, 1] - edge_vec[:, 1] * point_vec[:, 0]
    ) * edge_vec[:, 1] < 0
    pairs, crossing_counts = np.unique(
        (
            ring_ids[longest_hole_edges[point_idx]] * len(ring_starts)
            + ring_ids[edge_idx]
        )[is_west],
        return_counts=True,
    )
    holes, enclosing_shells = np.divmod(
        pairs[crossing_counts % 2 == 1], max(len(ring_starts), 1)
    )

    # Rings are ranked by row and descending area, so the smallest ring enclosing a hole has the highest rank.
    ranks = np.argsort(np.lexsort((-areas, row_ids[ring_starts])))
    polygon_ids = np.where(areas > 0, ranks, -1)
    np.maximum.at(polygon_ids, holes, ranks[enclosing_shells])
    valid_rings = np.lexsort((ranks, polygon_ids))[np.count_nonzero(polygon_ids < 0) :]
    ring_sizes = np.diff(ring_offsets)[valid_rings]
    parent_idx, positions = expand_ranges(np.zeros_like(valid_rings), ring_sizes + 1)
    shell_idx = np.flatnonzero(areas[valid_rings] > 0)
    return Rings(
        starts[
            ring_starts[valid_rings][parent_idx] + positions % ring_sizes[parent_idx]
        ]
        / STEPS_PER_DEGREE,
        np.append(0, np.cumsum(ring_sizes + 1)),
        np.append(shell_idx, len(valid_rings)),
        np.searchsorted(
            row_ids[ring_starts[valid_rings[shell_idx]]], np.arange(count + 1)
        ),
    )

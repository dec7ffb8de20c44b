"""Topology-preserving Douglas-Peucker simplification, vectorized over Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.geometry import GEOMETRY
from hazeline.operators.rings import (
    Rings,
    iter_candidate_pairs,
    cross_properly,
    expand_ranges,
)

# Distance in degrees within which a point is treated as lying on an edge.
_TOUCH_TOLERANCE = 1e-12


def simplify_geometry(geom: Column, tolerance: float) -> Column:
    """Drop the vertices of a usable geometry that lie within ``tolerance`` of the edge replacing them.

    Rings keep their order and at least four points. Vertices are restored wherever a simplified edge would
    cross another edge or pass over another ring.
    """

    def simplify(geometries: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometries)
        keep_mask = compute_keep_mask(rings, tolerance)
        ring_starts = np.concatenate([[0], np.cumsum(keep_mask)])[rings.ring_starts]
        return rings._replace(
            points=rings.points[keep_mask], ring_starts=ring_starts
        ).to_arrow()

    return F.arrow_udf(simplify, GEOMETRY)(geom)


def compute_keep_mask(rings: Rings, tolerance: float) -> np.ndarray:
    """Return a boolean mask of the points in a batch that simplification retains."""
    points, (ring_ids, row_ids) = rings.points, rings.owners()
    keep_mask = np.zeros(len(points), dtype=bool)
    starts = rings.ring_starts[:-1]
    ends = rings.ring_starts[1:] - 1
    keep_mask[starts] = keep_mask[ends] = True
    while len(starts):
        is_pending = np.isin(row_ids, row_ids[starts])
        _split_at_farthest_points(points, keep_mask, starts, ends, tolerance)
        vertices = np.flatnonzero(keep_mask & is_pending)
        same_ring = ring_ids[vertices[:-1]] == ring_ids[vertices[1:]]
        starts = vertices[:-1][same_ring]
        ends = vertices[1:][same_ring]
        needs_split = _find_topology_conflicts(
            points[starts], points[ends], ring_ids[starts], row_ids[starts], tolerance
        )
        needs_split[_longer_of_two_edges(starts, ends, ring_ids[starts])] = True
        needs_split &= ends - starts > 1
        starts = starts[needs_split]
        ends = ends[needs_split]
    return keep_mask


def _point_segment_distance(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the distance from each point ``p`` to the corresponding segment a-b."""
    ab, ap = b - a, p - a
    squared_length = (ab * ab).sum(axis=1)
    fraction = np.clip(
        (ap * ab).sum(axis=1) / np.where(squared_length > 0, squared_length, 1), 0, 1
    )
    return np.hypot(*(ap - fraction[:, None] * ab).T)


def _split_at_farthest_points(
    points: np.ndarray,
    keep_mask: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tolerance: float,
) -> None:
    """Split each span at its farthest point, then keep splitting the parts that exceed ``tolerance``.

    The split points are marked in ``keep_mask`` in place.
    """
    threshold = -1.0
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        span_ids, interior_indices = expand_ranges(starts + 1, sizes)
        distance = _point_segment_distance(
            points[interior_indices], points[starts[span_ids]], points[ends[span_ids]]
        )
        offsets = np.cumsum(sizes) - sizes
        max_distance = np.maximum.reduceat(distance, offsets)
        needs_split = ~(max_distance <= threshold)
        split_indices = np.minimum.reduceat(
            np.where(distance < max_distance[span_ids], len(points), interior_indices),
            offsets,
        )[needs_split]
        keep_mask[split_indices] = True
        starts = np.concatenate([starts[needs_split], split_indices])
        ends = np.concatenate([split_indices, ends[needs_split]])
        threshold = tolerance * (1 - 1e-8)


def _longer_of_two_edges(
    starts: np.ndarray, ends: np.ndarray, ring_ids: np.ndarray
) -> np.ndarray:
    """For each ring that has collapsed to a line, return the index of the edge that spans more original points."""
    first_edge, second_edge = (
        np.flatnonzero(np.bincount(ring_ids)[ring_ids] == 2).reshape(-1, 2).T
    )
    return np.where(
        (ends - starts)[first_edge] >= (ends - starts)[second_edge],
        first_edge,
        second_edge,
    )


def _find_topology_conflicts(
    a: np.ndarray,
    b: np.ndarray,
    ring_ids: np.ndarray,
    row_ids: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Flag edges that cross an edge, pass through a vertex of their own ring, or may have passed over another ring."""
    conflict_mask = np.zeros(len(a), dtype=bool)
    for left, right in iter_candidate_pairs(a, b, row_ids, tolerance):
        i = np.concatenate([left, right])
        j = np.concatenate([right, left])
        clearance = np.where(ring_ids[i] == ring_ids[j], _TOUCH_TOLERANCE, tolerance)
        has_conflict = cross_properly(a[i], b[i], a[j], b[j])
        for vertex in (a[j], b[j]):
            is_shared = (vertex == a[i]).all(axis=1) | (vertex == b[i]).all(axis=1)
            has_conflict |= ~is_shared & (
                _point_segment_distance(vertex, a[i], b[i]) <= clearance
            )
        conflict_mask[i[has_conflict]] = True
    return conflict_mask

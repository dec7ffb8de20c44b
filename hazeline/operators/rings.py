"""Flat NumPy representation of Arrow geometry batches, and a sweep-line search for nearby edges."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_PAIRS_PER_BATCH = 1_000_000

# Sweep diagonally so that long north-south and east-west boundaries don't put many edges on the sweep line at once.
_SWEEP_DIRECTION = np.array([1.0, 0.618034])


class Rings(NamedTuple):
    """A batch of geometries, stored as a flat array of points with offsets for each nesting level."""

    points: np.ndarray
    ring_starts: np.ndarray
    polygon_starts: np.ndarray
    geometry_starts: np.ndarray

    @staticmethod
    def from_arrow(geometries: pa.Array) -> "Rings":
        """Build a batch from an Arrow array, treating null geometries as empty."""
        offsets, values = [], geometries
        for _ in range(3):
            offsets.append(
                np.concatenate(
                    [[0], np.cumsum(values.value_lengths().fill_null(0).to_numpy())]
                )
            )
            values = values.flatten()
        points = np.column_stack(
            [axis.to_numpy(zero_copy_only=False) for axis in values.flatten()]
        )
        return Rings(points, *reversed(offsets))

    @staticmethod
    def from_lists(geometries: list[list[list[np.ndarray]]]) -> "Rings":
        """Build a batch from one nested list per row, in the format returned by :meth:`geometry`."""
        polygons = [polygon for geometry in geometries for polygon in geometry]
        rings = [ring for polygon in polygons for ring in polygon]
        offsets = [
            np.cumsum([0, *map(len, parts)]) for parts in (rings, polygons, geometries)
        ]
        return Rings(np.concatenate([np.empty((0, 2)), *rings]), *offsets)

    def to_arrow(self) -> pa.Array:
        values = pa.StructArray.from_arrays(
            [self.points[:, 0], self.points[:, 1]], ["x", "y"]
        )
        for offsets in (self.ring_starts, self.polygon_starts, self.geometry_starts):
            values = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        return values

    def geometry(self, row: int) -> list[list[np.ndarray]]:
        """Return one row's polygons, each as a list of rings."""
        return [
            [
                self.points[slice(*self.ring_starts[ring : ring + 2])]
                for ring in range(*self.polygon_starts[p : p + 2])
            ]
            for p in range(*self.geometry_starts[row : row + 2])
        ]

    def owners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ring index and row index of each point."""
        return offsets_to_parent_indices(self.ring_starts), offsets_to_parent_indices(
            self.ring_starts[self.polygon_starts[self.geometry_starts]]
        )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert list offsets to the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges, returning each value's range index and the values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(sizes) - sizes))[range_ids],
    )


def iter_candidate_pairs(
    a: np.ndarray, b: np.ndarray, group_ids: np.ndarray | int = 0, margin: float = 0.0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of segments in the same group whose bounding boxes, padded by ``margin``, intersect.

    Segment ``i`` runs from ``a[i]`` to ``b[i]``. Sweep and prune avoids comparing all pairs, and results are
    yielded in batches of bounded size.
    """
    box_min = np.minimum(a, b) - margin
    box_max = np.maximum(a, b) + margin
    # Complex numbers sort by their real part first, which keeps the groups separate.
    sweep_starts = group_ids + 1j * (box_min * _SWEEP_DIRECTION).sum(axis=1)
    sweep_ends = group_ids + 1j * (box_max * _SWEEP_DIRECTION).sum(axis=1)
    order = np.argsort(sweep_starts)
    positions = np.arange(len(order))
    candidate_counts = (
        np.searchsorted(sweep_starts[order], sweep_ends[order], side="right")
        - positions
        - 1
    )
    batch_ids = np.cumsum(candidate_counts) // _PAIRS_PER_BATCH
    for batch in np.split(positions, np.flatnonzero(np.diff(batch_ids)) + 1):
        source_indices, candidate_positions = expand_ranges(
            batch + 1, candidate_counts[batch]
        )
        i = order[batch[source_indices]]
        j = order[candidate_positions]
        intersects = ((box_min[i] <= box_max[j]) & (box_min[j] <= box_max[i])).all(
            axis=1
        )
        yield i[intersects], j[intersects]


def cross_properly(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return whether each segment a-b crosses the corresponding segment c-d at a single point interior to both."""

    def orientation(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
        pq, pr = q - p, r - p
        return np.sign(pq[:, 0] * pr[:, 1] - pq[:, 1] * pr[:, 0])

    return (orientation(a, b, c) * orientation(a, b, d) < 0) & (
        orientation(c, d, a) * orientation(c, d, b) < 0
    )


def _has_self_intersection(geometries: pa.Array) -> pa.Array:
    rings = Rings.from_arrow(geometries)
    ring_ids, row_ids = rings.owners()
    edge_starts = np.flatnonzero(ring_ids[:-1] == ring_ids[1:])
    a = rings.points[edge_starts]
    b = rings.points[edge_starts + 1]
    self_intersects = np.zeros(len(geometries), dtype=bool)
    for i, j in iter_candidate_pairs(a, b, ring_ids[edge_starts]):
        self_intersects[
            row_ids[edge_starts[i[cross_properly(a[i], b[i], a[j], b[j])]]]
        ] = True
    return pa.array(self_intersects)


def has_self_intersection(geom: Column) -> Column:
    """Return true if two edges of the same ring cross. The geometry must be usable or null."""
    return F.arrow_udf(_has_self_intersection, "boolean")(geom)

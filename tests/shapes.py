"""Brute-force reference implementations of planar geometry. A geometry is a list of polygons of NumPy rings."""

import numpy as np


def arrays(geom):
    return [
        [np.array([(p["x"], p["y"]) for p in ring]) for ring in polygon]
        for polygon in geom
    ]


def edges(geometry):
    """Return the start points and end points of all edges."""
    rings = [np.empty((1, 2)), *[ring for polygon in geometry for ring in polygon]]
    return np.concatenate([ring[:-1] for ring in rings]), np.concatenate(
        [ring[1:] for ring in rings]
    )


def _cross(u, v):
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def find_edge_crossings(geometry, clearance=0.0):
    """Return edge intersections where all four endpoints are more than ``clearance`` from the other edge's line."""
    a, b = edges(geometry)
    direction = b - a
    start, end = (
        _cross(direction[:, None], endpoints[None] - a[:, None]) for endpoints in (a, b)
    )
    straddles = (start * end < 0) & (
        np.minimum(abs(start), abs(end)) > clearance * np.hypot(*direction.T)[:, None]
    )
    i, j = np.nonzero(straddles & straddles.T)
    return a[j] + direction[j] * (start[i, j] / (start[i, j] - end[i, j]))[:, None]


def covered_area(geometry):
    """Return the area of the union of the polygons, each filled by the even-odd rule.

    The covered width varies linearly between the latitudes of consecutive vertices and edge crossings,
    so the midpoint rule gives the exact area of each horizontal strip.
    """
    y_levels = np.unique(
        np.concatenate([edges(geometry)[0][:, 1], find_edge_crossings(geometry)[:, 1]])
    )
    polygon_edges = [edges([polygon]) for polygon in geometry]
    total_area = 0.0
    for low, high in zip(y_levels, y_levels[1:]):
        intervals = []
        for a, b in polygon_edges:
            crosses_strip = (a[:, 1] > low) != (b[:, 1] > low)
            (x1, y1), (x2, y2) = a[crosses_strip].T, b[crosses_strip].T
            intervals += (
                np.sort(x1 + (x2 - x1) * ((low + high) / 2 - y1) / (y2 - y1))
                .reshape(-1, 2)
                .tolist()
            )
        max_east = -np.inf
        for west, east in sorted(intervals):
            total_area += max(0.0, east - max(west, max_east)) * (high - low)
            max_east = max(max_east, east)
    return total_area


def compute_area_from_rings(geometry):
    """Return the area of exterior rings minus holes, which equals :func:`covered_area` only for valid geometry."""
    areas = [
        [abs(_cross(r[:-1] - r[0], r[1:] - r[0]).sum()) / 2 for r in polygon]
        for polygon in geometry
    ]
    return sum(exterior - sum(holes) for exterior, *holes in areas)


def distances_to_nearest_segment(points, a, b):
    """Return the distance from each point to its nearest segment."""
    direction, offsets = b - a, points[:, None] - a
    fraction = np.clip(
        (offsets * direction).sum(axis=-1)
        / np.maximum((direction**2).sum(axis=-1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(offsets - fraction[..., None] * direction, axis=-1).min(
        axis=1
    )


def douglas_peucker_count(line, tolerance):
    distances = distances_to_nearest_segment(line[1:-1], line[:1], line[-1:])
    if not len(distances) or distances.max() <= tolerance:
        return 2
    split = distances.argmax() + 1
    return (
        douglas_peucker_count(line[: split + 1], tolerance)
        + douglas_peucker_count(line[split:], tolerance)
        - 1
    )


def assert_is_union(union, parts):
    """Assert that ``union`` is valid and covers exactly the same region as ``parts``."""
    assert all(
        len(ring) >= 4 and (ring[0] == ring[-1]).all()
        for polygon in union
        for ring in polygon
    )
    assert len(find_edge_crossings(union, clearance=1e-12)) == 0
    segments = [frozenset(map(tuple, endpoints)) for endpoints in zip(*edges(union))]
    assert len(set(segments)) == len(segments)
    areas = [
        compute_area_from_rings(union),
        covered_area(union),
        covered_area([*union, *parts]),
    ]
    np.testing.assert_allclose(areas, covered_area(parts), rtol=1e-8, atol=1e-11)

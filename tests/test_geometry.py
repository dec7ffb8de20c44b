"""Test unions, intersection areas and simplification against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline import crosscheck
from hazeline.functions.geometry import BOUNDS, GEOMETRY
from hazeline.jobs.fires import fire_perimeters_load
from hazeline.operators.dissolve import covered_area, dissolve, shared_area
from hazeline.operators.overlay import extract_boundary_segments
from hazeline.operators.rings import Rings
from hazeline.operators.simplify import compute_keep_mask
from hazeline.reports import fires, smoke
from tests import shapes
from tests.awkward import EdgeCaseTables
from tests.support import (
    InputFolder,
    assert_matches_reference_sql,
    box,
    run_duckdb_query,
    options,
    ring,
    read_sample_table,
)

TOLERANCE = 0.00001

NUM_EXAMPLES = 600


def generate_lattice_polygons(rng, max_polygons, scale=1.0, offset=0.0):
    """Generate polygons on a coarse lattice, where shared edges and vertices, spikes and self-crossings are common."""
    grid_size = rng.integers(3, 8)

    def generate_ring():
        vertices = rng.integers(grid_size, size=(rng.integers(3, 8), 2))
        return np.vstack([vertices, vertices[0]]) * scale + offset

    return [
        [generate_ring() for _ in range(rng.integers(1, 3))]
        for _ in range(rng.integers(1, max_polygons + 1))
    ]


def make_geometry_df(spark, **geometries):
    columns = {
        name: Rings.from_lists(rows).to_arrow() for name, rows in geometries.items()
    }
    return spark.createDataFrame(
        pa.table({"key": range(len(next(iter(columns.values())))), **columns})
    )


def compute_unions(spark, geometries):
    unions = (
        dissolve(make_geometry_df(spark, geom=geometries), ["key"])
        .toArrow()
        .sort_by("key")
    )
    return [shapes.arrays(geom) for geom in unions["geom"].to_pylist()]


@pytest.mark.parametrize("placement", [(1.0, 0.0), (0.001, -120.123456), (1 / 3, 39.1)])
def test_union_of_random_polygons_matches_brute_force(spark, placement):
    rng = np.random.default_rng(0)
    examples = [
        generate_lattice_polygons(rng, 9, *placement) for _ in range(NUM_EXAMPLES // 2)
    ]
    for union, polygons in zip(compute_unions(spark, examples), examples, strict=True):
        shapes.assert_is_union(union, polygons)


def test_intersection_area_of_random_polygons_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    left, right = (
        [generate_lattice_polygons(rng, 1) for _ in range(NUM_EXAMPLES)]
        for _ in range(2)
    )
    pairs_df = make_geometry_df(spark, a=left, b=right).selectExpr(
        "key", "a[0] AS a", "b[0] AS b"
    )
    expected = [
        sum(map(shapes.covered_area, (a, b))) - shapes.covered_area(a + b)
        for a, b in zip(left, right)
    ]
    assert dict(shared_area(pairs_df, ["key"], "a", "b").collect()) == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_coarse_simplification_preserves_validity(spark):
    rng = np.random.default_rng(2)
    for geom in compute_unions(
        spark, [generate_lattice_polygons(rng, 4) for _ in range(NUM_EXAMPLES // 2)]
    ):
        keep_mask = iter(
            compute_keep_mask(Rings.from_lists([geom]), rng.choice([0.3, 1.0, 5.0]))
        )
        simplified = [
            [np.array([p for p in points if next(keep_mask)]) for points in polygon]
            for polygon in geom
        ]
        assert all(len(points) >= 4 for polygon in simplified for points in polygon)
        assert len(shapes.find_edge_crossings(simplified, clearance=1e-12)) == 0
        assert shapes.compute_area_from_rings(simplified) == pytest.approx(
            shapes.covered_area(simplified)
        )


def test_union_creates_holes_and_keeps_corner_touching_polygons_separate(spark):
    border_cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    layouts = border_cells, border_cells[1:], [(0, 0), (1, 1)]
    examples = [
        shapes.arrays([[box(x, y, x + 1, y + 1)] for x, y in cells])
        for cells in layouts
    ]
    assert [list(map(len, union)) for union in compute_unions(spark, examples)] == [
        [2],
        [2],
        [1, 1],
    ]


def test_large_geometry_is_distributed_across_partitions(spark):
    angles = np.linspace(0, 2 * np.pi, 2_001) % (2 * np.pi)
    circles = [
        [[np.column_stack([np.cos(angles) + n / 10, np.sin(angles)])]] for n in range(5)
    ]
    columns = (
        "'one' AS shape",
        "key AS polygon_no",
        "xxhash64(key) AS tag",
        "geom[0] AS polygon",
    )
    df = make_geometry_df(spark, geom=circles).selectExpr(*columns)
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats = (
            extract_boundary_segments(df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("area"))
            .collect()
        )
    overlap_area = 2 * np.arccos(0.05) - 0.1 * np.sqrt(1 - 0.05**2)
    assert float(sum(row[2] for row in partition_stats)) == pytest.approx(
        5 * np.pi - 4 * overlap_area, rel=1e-5
    )
    assert (
        max(row[1] for row in partition_stats)
        < sum(row[1] for row in partition_stats) / 3
    )


def test_tree_aggregation_computes_union_and_area_of_skewed_key(spark):
    origins = np.random.default_rng(1).uniform(-5, 5, (40, 2)).tolist()
    triangles = [[ring((x, y), (x + 2, y + 0.5), (x + 1, y + 2))] for x, y in origins]
    rows = [(1, [triangle]) for triangle in triangles * 2] + [(2, [[box(0, 0, 3, 1)]])]
    outlines_df = spark.createDataFrame(rows, f"key int, geom {GEOMETRY}")
    skewed, singleton = (
        dissolve(outlines_df, ["key"], fan_in=4).orderBy("key").collect()
    )
    shapes.assert_is_union(shapes.arrays(skewed.geom), shapes.arrays(triangles))
    assert (skewed.outlines, singleton.outlines) == (80, 1)
    expected = {1: shapes.covered_area(shapes.arrays(triangles)), 2: 3}
    assert dict(
        covered_area(outlines_df, ["key"], fan_in=4).collect()
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Create an input directory with edge-case geometries and the sample outlines small enough for brute force."""
    inputs = InputFolder(tmp_path_factory.mktemp("shapes"))
    tables = EdgeCaseTables(seed=3)
    sample = read_sample_table("fire_perimeters").to_pylist()
    small_rows = [
        row
        for row in sample
        if sum(len(points) for polygon in row["geom"] or [] for points in polygon) < 400
    ]
    inputs.deliver("fire_perimeters", *tables.fire_perimeters(), *small_rows)
    inputs.deliver("smoke_files", *tables.smoke_files())
    return inputs.path


@pytest.fixture(scope="module")
def outlines(data_dir):
    """Return the usable geometries grouped by fire ID."""
    geoms_by_fire = defaultdict(list)
    for row in run_duckdb_query(
        data_dir, crosscheck.build_statement("perimeter_rows")
    ).to_pylist():
        if row["usable"] and row["fire_id"] is not None:
            geoms_by_fire[row["fire_id"]].append(shapes.arrays(row["geom"]))
    return dict(geoms_by_fire)


def test_perimeter_dissolve_matches_brute_force(spark, data_dir, outlines):
    rows = fires.perimeter_dissolve(spark, data_dir).collect()
    assert {row.fire_id: row.outlines for row in rows} == {
        fire_id: len(geoms) for fire_id, geoms in outlines.items()
    }
    for row in rows:
        parts = sum(outlines[row.fire_id], [])
        points = shapes.edges(parts)[0]
        shapes.assert_is_union(shapes.arrays(row.geom), parts)
        assert row.area == pytest.approx(shapes.covered_area(parts), rel=1e-8)
        assert [row[name] for name in BOUNDS] == [
            *points.min(axis=0),
            *points.max(axis=0),
        ]


def test_perimeter_overlaps_match_brute_force(spark, data_dir, outlines):
    parts = {fire_id: sum(geoms, []) for fire_id, geoms in outlines.items()}
    areas = {
        fire_id: shapes.covered_area(polygons) for fire_id, polygons in parts.items()
    }
    expected = {}
    for a, b in combinations(sorted(parts), 2):
        overlap_area = areas[a] + areas[b] - shapes.covered_area(parts[a] + parts[b])
        if overlap_area >= 0.01 * min(areas[a], areas[b]):
            expected[a, b] = pytest.approx(
                (overlap_area, overlap_area / areas[a], overlap_area / areas[b])
            )
    assert (
        {
            row[:2]: row[2:]
            for row in fires.perimeter_overlaps(spark, data_dir).collect()
        }
        == expected
        != {}
    )


def test_map_layer_is_within_tolerance_of_exact_geometries(spark, data_dir):
    layer_df = fire_perimeters_load(spark, data_dir)
    assert_matches_reference_sql(layer_df.drop("geom"), "shown_fires", data_dir)
    exact_geoms = dict(
        fires.perimeter_dissolve(spark, data_dir).select("fire_id", "geom").collect()
    )
    for fire_id, geom in (
        layer_df.filter("geom IS NOT NULL").select("fire_id", "geom").collect()
    ):
        layer_edges, exact_edges = (
            shapes.edges(shapes.arrays(g)) for g in (geom, exact_geoms[fire_id])
        )
        assert (
            shapes.distances_to_nearest_segment(exact_edges[0], *layer_edges).max()
            <= TOLERANCE
        )
        assert (
            shapes.distances_to_nearest_segment(
                sum(layer_edges) / 2, *exact_edges
            ).max()
            <= TOLERANCE
        )


def test_simplified_point_count_is_close_to_douglas_peucker(spark, inputs):
    sample = read_sample_table("fire_perimeters", "sf0.01").to_pylist()
    inputs.deliver(
        "fire_perimeters",
        *[row | {"fire_id": index} for index, row in enumerate(sample)],
    )
    rows = fires.perimeter_simplify(spark, inputs.path).collect()
    reference_count = 0
    for row in rows:
        original, simplified = (
            sum(shapes.arrays(geom), [])
            for geom in (sample[row.fire_id]["geom"], row.geom)
        )
        assert (row.rings, row.points_in, row.points_out) == (
            len(simplified),
            sum(map(len, original)),
            sum(map(len, simplified)),
        )
        for before, after in zip(original, simplified, strict=True):
            retained_indices = [0]
            for point in after[1:].tolist():
                retained_indices.append(
                    before.tolist().index(point, retained_indices[-1] + 1)
                )
            for start, end in pairwise(retained_indices):
                assert (
                    shapes.distances_to_nearest_segment(
                        before[start:end], before[[start]], before[[end]]
                    ).max()
                    <= TOLERANCE
                )
            reference_count += shapes.douglas_peucker_count(before, TOLERANCE)
    assert (
        sum(row.points_out for row in rows)
        <= 1.1 * reference_count
        < sum(row.points_in for row in rows)
    )


def test_daily_smoke_coverage_matches_brute_force(spark, data_dir):
    groups = defaultdict(list)
    for row in run_duckdb_query(
        data_dir, crosscheck.build_statement("smoke_plume_records")
    ).to_pylist():
        groups[row["sector_id"], row["end_utc"].date(), row["density_class"]].append(
            shapes.arrays(row["geom"])
        )
    expected = {
        key: pytest.approx((len(geoms), shapes.covered_area(sum(geoms, []))))
        for key, geoms in groups.items()
    }
    assert {
        row[:3]: row[3:]
        for row in smoke.smoke_daily_coverage(spark, data_dir).collect()
    } == expected


def test_shapes_with_same_polygon_number_are_not_merged(spark):
    rows = [("small", 0, 1, [box(0, 0, 1, 1)]), ("large", 0, 1, [box(5, 5, 7, 8)])]
    polygon_type = "array<array<struct<x: double, y: double>>>"
    segments_df = extract_boundary_segments(
        spark.createDataFrame(
            rows, f"shape string, polygon_no bigint, tag bigint, polygon {polygon_type}"
        )
    )
    assert dict(segments_df.groupBy("shape").sum("area").collect()) == {
        "small": 1,
        "large": 6,
    }

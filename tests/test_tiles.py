"""Round-trip tests for vector tile encoding."""

import math
import struct
import tracemalloc
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from hazeline import crosscheck
from hazeline.functions.geometry import GEOMETRY
from hazeline.jobs.tiles import read_tile, vector_tile_export
from hazeline.plans.tiles import ZOOMS, vector_tiles
from hazeline.sinks.vector_tiles import _encode_parts
from tests import shapes
from tests.support import box, run_duckdb_query, ring

EXTENT = 4096


def decode_varints(stream):
    number = shift = 0
    for byte in stream:
        number = number | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield number
            number = shift = 0


def message(data):
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, stream = defaultdict(list), iter(data)
    for tag in decode_varints(stream):
        value = 8 if tag & 7 == 1 else next(decode_varints(stream))
        fields[tag >> 3].append(bytes(islice(stream, value)) if tag & 7 else value)
    return fields


def signed(number):
    return number >> 1 ^ -(number & 1)


def decode(tile):
    """Decode a tile into lists of (properties, rings) features keyed by layer name."""
    decoders = {
        1: bytes.decode,
        3: lambda data: struct.unpack("<d", data)[0],
        6: signed,
        7: bool,
    }
    layers = defaultdict(list)
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [EXTENT])
        value_table = [
            decoders[field](payloads[0])
            for value in layer[4]
            for field, payloads in message(value).items()
        ]
        for feature in map(message, layer[2]):
            tags, commands, rings, cursor = (
                decode_varints(feature[2][0]),
                decode_varints(feature[4][0]),
                [],
                np.zeros(2),
            )
            for command in commands:
                if command & 7 == 1:
                    rings.append([])
                for _ in range(command >> 3):
                    if command & 7 != 7:
                        cursor = cursor + [
                            signed(next(commands)),
                            signed(next(commands)),
                        ]
                    rings[-1].append(rings[-1][0] if command & 7 == 7 else cursor)
            properties = {
                layer[3][key].decode(): value_table[value]
                for key, value in zip(tags, tags)
            }
            layers[layer[1][0].decode()].append(
                (properties, [np.array(vertices) for vertices in rings])
            )
    return layers


def project_to_global_pixels(longitude, latitude, zoom):
    normalized_xy = (
        longitude / 360 + 0.5,
        0.5 - math.asinh(math.tan(math.radians(latitude))) / math.tau,
    )
    return np.array(normalized_xy) * 2**zoom * EXTENT


def test_multipart_tile_decodes_to_one_layer_preserving_positions_and_properties(spark):
    columns = (
        "id AS n",
        "concat('Cañón ', id % 7) AS name",
        "nullif(id % 2 = 0, false) AS even",
        "id / 4 AS share",
    )
    layer_df = spark.range(-12_500, 12_500).selectExpr(
        *columns, "40 + id / 1e5 AS latitude", "-120D AS longitude"
    )
    parts = vector_tiles({"monitors": layer_df}, range(5, 6)).orderBy("part").collect()
    tile = b"".join(row.tile for row in parts)
    assert len(parts) == 3 and len(message(tile)[3]) == 1
    ((name, features),) = decode(tile).items()
    assert name == "monitors" and sorted(
        properties["n"] for properties, _ in features
    ) == list(range(-12_500, 12_500))
    for properties, ((point,),) in features:
        n = properties["n"]
        global_position = point + np.array([parts[0].tile_x, parts[0].tile_y]) * EXTENT
        assert (
            abs(global_position - project_to_global_pixels(-120, 40 + n / 1e5, 5)).max()
            <= 0.5
        )
        expected = {"n": n, "name": f"Cañón {int(math.fmod(n, 7))}", "share": n / 4}
        assert properties == expected | ({} if n % 2 else {"even": True})


def test_encoding_peak_memory_does_not_scale_with_batch_size():
    feature = {
        "properties": [b"\x38\x01", None],
        "rings": [[{"x": n, "y": n * n % 97} for n in range(500)]],
    }
    part = pa.array([[feature] * 10])
    expected = [_encode_parts(part, pa.array([offset]))[0] for offset in range(400)]
    peak_memory = []
    for batch_size in (40, 400):
        parts = pa.concat_arrays([part] * batch_size)
        tracemalloc.start()
        encoded = _encode_parts(parts, pa.array(range(batch_size)))
        peak_memory.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert list(encoded) == expected[:batch_size]
    assert peak_memory[1] < 1.5 * peak_memory[0]


def test_clipping_polygon_to_tiles_preserves_total_area(spark):
    polygon = [
        ring((-124, 36), (-117, 37), (-120, 39), (-118, 43), (-123.5, 42)),
        box(-123, 38, -121, 41),
    ]
    layer_df = spark.createDataFrame(
        [("plume", [polygon])], f"name string, geom {GEOMETRY}"
    )
    tile_bounds = shapes.arrays([[box(0, 0, EXTENT, EXTENT)]])
    total_area = 0.0
    for row in (
        vector_tiles({"smoke": layer_df}, range(3, 8)).filter("zoom = 7").collect()
    ):
        ((_, rings),) = decode(row.tile)["smoke"]
        orientations = [
            np.sign(r[:-1, 0] @ r[1:, 1] - r[1:, 0] @ r[:-1, 1]) for r in rings
        ]
        assert orientations == [1] + [-1] * (len(rings) - 1)
        total_area += (
            shapes.covered_area([rings])
            + EXTENT**2
            - shapes.covered_area([rings, *tile_bounds])
        )
    projected = [
        [
            np.array([project_to_global_pixels(p["x"], p["y"], 7) for p in vertices])
            for vertices in polygon
        ]
    ]
    assert total_area == pytest.approx(
        shapes.compute_area_from_rings(projected), rel=1e-3
    )


def test_export_includes_all_layers_and_every_monitor_at_each_zoom(
    spark, sample_dir, settings, warehouse
):
    rows = vector_tile_export(spark, sample_dir, settings).collect()
    monitor_counts = Counter()
    for row in rows:
        assert len(decode(row.tile)[row.layer]) == row.features
        monitor_counts[row.zoom] += row.features * (row.layer == "monitors")
    expected_monitors = run_duckdb_query(
        sample_dir, crosscheck.build_statement("current_air_quality_layer")
    )
    assert monitor_counts == dict.fromkeys(ZOOMS, expected_monitors.num_rows)
    x, y = (project_to_global_pixels(-120.5, 39.5, 4) // EXTENT).astype(int).tolist()
    expected_layers = {
        "monitors",
        "fire_points",
        "fire_perimeters",
        "fire_detects",
        "smoke",
        "outlooks",
    }
    assert decode(read_tile(warehouse, 4, x, y)).keys() == expected_layers

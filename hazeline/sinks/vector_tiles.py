"""Encode features that are already clipped to a tile in the Mapbox Vector Tile (MVT) format, version 2.

MVT is a protobuf format, so repeated fields can be concatenated. A layer is therefore its header
(:func:`encode_layer_header`) followed by any number of parts, which are encoded independently in batches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.operators.rings import offsets_to_parent_indices

EXTENT = 4096

# Temporary arrays take hundreds of bytes per point or property, so batches are encoded in chunks of about this size.
_ITEMS_PER_CHUNK = 100_000

# Constants from the MVT specification: geometry types, command IDs and protobuf field numbers.
_POINT, _POLYGON = 1, 3
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_LAYER = 3
_NAME = 1
_FEATURE = 2
_KEY = 3
_VALUE = 4
_EXTENT = 5
_VERSION = 15
_TAGS, _TYPE, _GEOMETRY = 2, 3, 4
_TEXT, _DOUBLE, _WHOLE, _BOOLEAN = 1, 3, 6, 7


def encode_values(properties: Column) -> Column:
    """Encode a struct of strings, numbers and booleans as an array of MVT values, preserving nulls."""
    return F.arrow_udf(_encode_values, "array<binary>")(properties)


def layer_preamble(name: str, keys: Sequence[str]) -> bytes:
    """Encode the layer-level fields: name, property keys, version and extent."""
    string_fields = _encode_length_delimited(
        _NAME, pa.array([name], pa.binary())
    ), _encode_length_delimited(_KEY, pa.array(keys, pa.binary()))
    varint_fields = _encode_varints(np.array([_VERSION << 3, 2, _EXTENT << 3, EXTENT]))
    return b"".join(pa.concat_arrays([*string_fields, varint_fields]).to_pylist())


def encode_part(features: Column, first_value_index: Column) -> Column:
    """Encode a subset of a layer's features and their distinct values, indexed from ``first_value_index``.

    Each feature is a struct of ``properties`` from :func:`encode_values` and ``rings`` of tile coordinates: either a
    single one-point ring, or a polygon's rings without their closing points.
    """
    return F.arrow_udf(_encode_parts, "binary")(features, first_value_index)


def encode_layer_header(size: Column) -> Column:
    """Encode the field tag and length prefix for a layer whose preamble and parts total ``size`` bytes."""
    shifted = [F.shiftright(size, shift) for shift in range(0, 63, 7)]
    hex_bytes = [
        F.when(value > 127, F.hex(value % 128 + 128)).when(
            value > 0, F.lpad(F.hex(value), 2, "0")
        )
        for value in shifted
    ]
    return F.unhex(F.concat_ws("", F.lit(f"{_LAYER << 3 | 2:02x}"), *hex_bytes))


def _to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _concat_by_offsets(items: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the items between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), items), b""
    )


def _concat_elementwise(*columns: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*columns, b"")


def _encode_varints(values: np.ndarray) -> pa.Array:
    values = values.astype(np.uint64)
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = values[:, None] >> shifts
    mask = (shifted > 0) | (shifts == 0)
    return _to_binary_array(
        np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[mask],
        _sizes_to_offsets(mask.sum(axis=1)),
    )


def _zigzag(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.int64)
    return values << 1 ^ values >> 63


def _encode_length_delimited(field_number: int, payloads: pa.Array) -> pa.Array:
    return _concat_elementwise(
        bytes([field_number << 3 | 2]),
        _encode_varints(pc.binary_length(payloads).to_numpy()),
        payloads,
    )


def _encode_values(properties: pa.Array) -> pa.Array:
    def encode_column(column: pa.Array) -> pa.Array:
        if pa.types.is_boolean(column.type):
            return _concat_elementwise(
                bytes([_BOOLEAN << 3]),
                _encode_varints(column.fill_null(False).to_numpy(zero_copy_only=False)),
            )
        if pa.types.is_integer(column.type):
            return _concat_elementwise(
                bytes([_WHOLE << 3]),
                _encode_varints(_zigzag(column.fill_null(0).to_numpy())),
            )
        if pa.types.is_floating(column.type):
            doubles = _to_binary_array(
                column.fill_null(0).to_numpy().astype("<f8"),
                8 * np.arange(len(column) + 1),
            )
            return _concat_elementwise(bytes([_DOUBLE << 3 | 1]), doubles)
        return _encode_length_delimited(_TEXT, column.fill_null("").cast(pa.binary()))

    columns = [
        pc.if_else(column.is_valid(), encode_column(column), None)
        for column in properties.flatten()
    ]
    row_major_indices = (
        np.arange(len(columns) * len(properties)).reshape(len(columns), -1).T.ravel()
    )
    offsets = len(columns) * np.arange(len(properties) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(columns).take(row_major_indices)
    )


def _encode_geometry_commands(features: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each feature's geometry type and encoded commands.

    Each point emits an optional MoveTo or LineTo, a coordinate delta, and an optional ClosePath.
    """
    rings = features.flatten()
    ring_offsets = _sizes_to_offsets(rings.value_lengths().to_numpy())
    feature_offsets = ring_offsets[
        _sizes_to_offsets(features.value_lengths().to_numpy())
    ]
    points = np.column_stack([axis.to_numpy() for axis in rings.flatten().flatten()])
    previous_points = np.roll(points, 1, axis=0)
    previous_points[feature_offsets[:-1]] = 0
    ring_indices = offsets_to_parent_indices(ring_offsets)
    positions = np.arange(len(points)) - ring_offsets[ring_indices]
    ring_sizes = np.diff(ring_offsets)[ring_indices]
    command_ints = np.where(
        positions == 0, _MOVE_TO | 1 << 3, _LINE_TO | (ring_sizes - 1) << 3
    )
    geometry_ints = np.column_stack(
        [
            command_ints,
            _zigzag(points - previous_points),
            np.full(len(points), _CLOSE_PATH | 1 << 3),
        ]
    )
    mask = np.column_stack(
        [
            positions < 2,
            np.ones_like(points, bool),
            (positions == ring_sizes - 1) & (ring_sizes > 1),
        ]
    )
    commands = _concat_by_offsets(
        _encode_varints(geometry_ints[mask]),
        _sizes_to_offsets(mask.sum(axis=1))[feature_offsets],
    )
    return np.where(np.diff(feature_offsets) == 1, _POINT, _POLYGON), commands


def _encode_parts(parts: pa.Array, first_values: pa.Array) -> pa.Array:
    properties, rings = parts.flatten().flatten()
    part_offsets, property_offsets, geometry_offsets, ring_offsets = (
        _sizes_to_offsets(list_array.value_lengths().to_numpy())
        for list_array in (parts, properties, rings, rings.flatten())
    )
    item_offsets = (property_offsets + ring_offsets[geometry_offsets])[
        part_offsets[:-1]
    ]
    chunk_bounds = [
        0,
        *np.flatnonzero(np.diff(item_offsets // _ITEMS_PER_CHUNK)) + 1,
        len(parts),
    ]
    return pa.concat_arrays(
        [
            _encode_chunk(parts[start:end], first_values[start:end])
            for start, end in zip(chunk_bounds, chunk_bounds[1:])
        ]
    )


def _encode_chunk(parts: pa.Array, first_values: pa.Array) -> pa.Array:
    features = parts.flatten()
    part_offsets = _sizes_to_offsets(parts.value_lengths().to_numpy())
    properties, rings = features.flatten()
    property_offsets = _sizes_to_offsets(properties.value_lengths().to_numpy())
    flat_values = properties.flatten()
    non_null_indices = np.flatnonzero(
        flat_values.is_valid().to_numpy(zero_copy_only=False)
    )
    feature_indices = offsets_to_parent_indices(property_offsets)[non_null_indices]
    values = flat_values.drop_null().dictionary_encode()
    part_indices = offsets_to_parent_indices(part_offsets)[feature_indices]
    cardinality = max(len(values.dictionary), 1)
    part_value_keys, value_indices = np.unique(
        part_indices * cardinality + values.indices.to_numpy(), return_inverse=True
    )
    value_offsets = np.searchsorted(
        part_value_keys // cardinality, np.arange(len(parts) + 1)
    )
    value_indices += (first_values.to_numpy() - value_offsets[:-1])[part_indices]
    tags = np.column_stack(
        [non_null_indices - property_offsets[feature_indices], value_indices]
    )
    tags = _concat_by_offsets(
        _encode_varints(tags.ravel()),
        2 * np.searchsorted(feature_indices, np.arange(len(features) + 1)),
    )
    geometry_types, commands = _encode_geometry_commands(rings)
    encoded_features = _concat_elementwise(
        _encode_length_delimited(_TAGS, tags),
        bytes([_TYPE << 3]),
        _encode_varints(geometry_types),
        _encode_length_delimited(_GEOMETRY, commands),
    )
    value_table = _encode_length_delimited(
        _VALUE, values.dictionary.cast(pa.binary())
    ).take(part_value_keys % cardinality)
    return _concat_elementwise(
        _concat_by_offsets(
            _encode_length_delimited(_FEATURE, encoded_features), part_offsets
        ),
        _concat_by_offsets(value_table, value_offsets),
    )

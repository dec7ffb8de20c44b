"""Shuffle large numbers of small records as compressed blocks.

Hashing a corpus at every word produces more records than words, and a Spark row is several times the size of a
record. To avoid that overhead, a task packs its records for each bucket into a single row. Records are stored in a
``uint64`` array of shape ``(num_fields, num_records)``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.llm.arrays import lengths_to_offsets, changes
from hazeline.runtime import repartition_fixed

BLOCK_SCHEMA = "bucket int, records int, widths binary, planes binary"
RECORDS_PER_BUCKET = 250_000
_RECORDS_PER_FLUSH = 500_000
_HOT_KEY_THRESHOLD = 8


def pack_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed block per bucket, preserving their order.

    Fields are split into byte planes. The first field is delta-encoded, which gives small values if it is sorted.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = np.flatnonzero(changes(buckets))
    widths = bytes(
        (int(field.max(initial=0)).bit_length() + 7) // 8 for field in records
    )
    planes = np.empty((sum(widths), len(order)), np.uint8)
    plane_offsets = lengths_to_offsets(list(widths))
    for field_index in np.flatnonzero(list(widths)):
        values, offset, width = (
            records[field_index][order],
            plane_offsets[field_index],
            widths[field_index],
        )
        if field_index == 0:
            values[1:] -= values[:-1] * (buckets[1:] == buckets[:-1])
        planes[offset : offset + width] = (
            values.view(np.uint8).reshape(-1, 8)[:, :width].T
        )
    sizes = np.diff(starts, append=len(order))
    codec = pa.Codec("zstd", 1)
    blocks = [
        codec.compress(planes[:, pos : pos + size].tobytes(), asbytes=True)
        for pos, size in zip(starts, sizes)
    ]
    columns = {
        "bucket": buckets[starts].astype(np.int32),
        "records": sizes.astype(np.int32),
    }
    binary_columns = {"widths": [widths] * len(blocks), "planes": blocks}
    return pa.record_batch(
        columns
        | {
            name: pa.array(values, pa.binary())
            for name, values in binary_columns.items()
        }
    )


def unpack_blocks(blocks: pa.Table) -> np.ndarray:
    """Decode one or more blocks into records. Record order is not guaranteed."""
    by_widths = defaultdict(list)
    codec = pa.Codec("zstd")
    for size, widths, planes in zip(
        *(blocks[name].to_pylist() for name in ("records", "widths", "planes"))
    ):
        by_widths[widths].append(
            np.frombuffer(
                codec.decompress(planes, size * sum(widths)), np.uint8
            ).reshape(-1, size)
        )
    buffer = np.zeros(
        (len(next(iter(by_widths))), blocks["records"].to_numpy().sum(), 8), np.uint8
    )
    offset = 0
    records = buffer.view(np.uint64)[:, :, 0]
    for widths, block_group in by_widths.items():
        planes = np.concatenate(block_group, axis=1)
        targets = [
            (field, byte_index)
            for field, width in enumerate(widths)
            for byte_index in range(width)
        ]
        for (field, byte_index), plane in zip(targets, planes):
            buffer[field, offset : offset + len(plane), byte_index] = plane
        for block in block_group:
            deltas = records[0, offset : (offset := offset + block.shape[1])]
            deltas[:] = np.cumsum(deltas) & (1 << 8 * widths[0]) - 1
    return records


def as_records(*fields: np.ndarray) -> np.ndarray:
    return np.stack(fields, dtype=np.uint64, casting="unsafe")


def rebatch_records(
    batches: Iterable[np.ndarray], batch_size: int = _RECORDS_PER_FLUSH
) -> Iterator[np.ndarray]:
    """Regroup records into batches of ``batch_size``. The last batch may be smaller but is never empty."""
    buffer, count = [], 0
    for batch in batches:
        while batch.size:
            head = batch[..., : batch_size - count]
            batch = batch[..., batch_size - count :]
            buffer.append(head)
            count += head.shape[-1]
            if count == batch_size:
                yield np.concatenate(buffer, axis=-1)
                buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, axis=-1)


def for_each_bucket(
    blocks: DataFrame, reducer: Callable[[int, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Call ``reducer`` with the id and records of each non-empty bucket."""

    def reduce_blocks(table: pa.Table) -> pa.Table:
        return reducer(table["bucket"][0].as_py(), unpack_blocks(table))

    return (
        repartition_fixed(blocks, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_blocks, schema)
    )


def records_with_shared_keys(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    fields: Sequence[str],
    expected_records: float,
) -> DataFrame:
    """Extract records from ``df`` and return those that could join with another owner's, as bigint columns.

    The first field is a hashed join key and the second identifies its owner. Every record whose key has multiple
    owners is returned at least once, with few false positives. When a task detects a shared key, it sends one flagged
    record to the key's bucket and spreads the rest across all buckets, so hot keys do not cause skew.
    """
    num_buckets = int(expected_records // RECORDS_PER_BUCKET) + 1

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in rebatch_records(extract_records(batches), RECORDS_PER_BUCKET):
            records, is_first, is_shared = _sort_and_flag_keys(
                records, np.zeros(records.shape[1], bool)
            )
            buckets = (
                np.where(
                    is_shared & ~is_first,
                    np.arange(len(is_shared), dtype=np.uint64),
                    records[0],
                )
                % num_buckets
            )
            yield pack_blocks(as_records(*records, is_shared), buckets)

    def filter_shared_keys(_: int, bucket_records: np.ndarray) -> pa.Table:
        records, _, is_shared = _sort_and_flag_keys(
            bucket_records[:-1], bucket_records[-1] > 0
        )
        return pa.table(
            dict(zip(fields, records.compress(is_shared, axis=1).view(np.int64)))
        )

    # Sort so that a retried task assigns records to the same buckets, regardless of input order.
    blocks = df.sortWithinPartitions(df.columns).mapInArrow(
        partition_records, BLOCK_SCHEMA
    )
    return for_each_bucket(
        blocks, filter_shared_keys, ", ".join(f"{name} bigint" for name in fields)
    )


def _sort_and_flag_keys(
    records: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key and drop adjacent duplicates, then flag each key's first record and all records with shared keys."""
    order = np.argsort(records[0])
    records, known_shared = records.take(order, axis=1), known_shared[order]
    is_run_start = np.logical_or.reduce(
        [changes(field) for field in (*records, known_shared)]
    )
    records, known_shared = (
        records.compress(is_run_start, axis=1),
        known_shared[is_run_start],
    )
    is_first = changes(records[0])
    key_indices = np.cumsum(is_first) - 1
    is_shared = np.bincount(key_indices) > _HOT_KEY_THRESHOLD
    is_shared[key_indices[known_shared | (changes(records[1]) & ~is_first)]] = True
    return records, is_first, is_shared[key_indices]

"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the UTF-8 bytes selects chunk boundaries, so an insertion or deletion changes only nearby
chunks. Chunking is normalized: the boundary condition is strict before the target size and loose after it (Xia et al.,
"FastCDC", 2016). A fingerprint is the sorted set of a text's chunks, each packed into eight bytes as a 48-bit digest
and the chunk's length. No shuffle is required.

Texts are never truncated, unspecified columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from hazeline.llm.arrays import (
    distinct_per_row,
    from_binary,
    hash_spans,
    mix64,
    parent_indices,
    chunk_slices,
    to_binary,
)
from hazeline.llm.corpus import text_or_empty

NORMAL_CHUNK_BYTES = 48
# The window size in bytes equals the hash width in bits. No chunk is shorter, so a boundary depends only on its chunk.
WINDOW_BYTES = 16
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_LENGTH_MASK = np.uint64(0xFFFF)


def fingerprint_texts(
    df: DataFrame,
    compare_columns: Sequence[str] = (),
    keep_columns: Sequence[str] = ("doc_id",),
    normal_bytes: int = NORMAL_CHUNK_BYTES,
) -> DataFrame:
    """Fingerprint each row's ``text`` and compute its containment in each of the row's ``compare_columns``.

    Returns ``keep_columns`` and the binary ``fingerprint``. Each comparison column adds ``<name>_fingerprint`` and
    ``in_<name>``, the length-weighted fraction of the text's distinct chunks that also occur in that column.

    Produces one row per input row, including duplicates and null ids. A null or empty text has an empty fingerprint,
    with containment 1 in another empty text and 0 in any other text.
    """
    if not WINDOW_BYTES <= normal_bytes <= int(_LENGTH_MASK) // 4:
        raise ValueError(
            f"normal_bytes must lie between {WINDOW_BYTES} and {int(_LENGTH_MASK) // 4}"
        )
    texts = df.select(
        F.struct(*keep_columns).alias("kept"),
        *[text_or_empty(name).alias(name) for name in ("text", *compare_columns)],
    )
    new_fields = [StructField("fingerprint", BinaryType())]
    for name in compare_columns:
        new_fields += [
            StructField(f"{name}_fingerprint", BinaryType()),
            StructField(f"in_{name}", DoubleType()),
        ]
    schema = StructType([texts.schema["kept"], *new_fields])

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                columns = [
                    batch["kept"][row_slice],
                    fingerprints := _compute_fingerprints(
                        batch["text"][row_slice], normal_bytes
                    ),
                ]
                for name in compare_columns:
                    columns += [
                        other := _compute_fingerprints(
                            batch[name][row_slice], normal_bytes
                        ),
                        _compute_containment(fingerprints, other),
                    ]
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(fingerprint_batches, schema).select(
        "kept.*", *schema.names[1:]
    )


def chunk_ends(data: np.ndarray, offsets: np.ndarray, normal_bytes: int) -> np.ndarray:
    """Return chunk end offsets for a ragged array of texts. Chunks span a third to four times ``normal_bytes``."""
    hashes, window = GEAR_TABLE[data], 1
    while window < WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    threshold = (1 << WINDOW_BYTES) // normal_bytes
    find_strict = (hashes < threshold // 2).tobytes().find
    find_loose = (hashes < threshold * 2).tobytes().find
    min_size = max(WINDOW_BYTES, normal_bytes // 3)
    max_size = 4 * normal_bytes
    ends, start = [], 0
    for text_end in offsets[1:].tolist():
        while start < text_end:
            target = start + normal_bytes - 1
            end = (
                find_strict(1, start + min_size - 1, target) + 1
                or find_loose(1, target, start + max_size) + 1
                or start + max_size
            )
            start = end if end < text_end else text_end
            ends.append(start)
    return np.array(ends, np.int64)


def _compute_fingerprints(texts: pa.Array, normal_bytes: int) -> pa.Array:
    fingerprints = []
    for row_slice in chunk_slices(texts):
        data, offsets = from_binary(texts[row_slice])
        ends = chunk_ends(data, offsets, normal_bytes)
        lengths = np.diff(ends, prepend=0)
        chunks = hash_spans(data, ends - lengths, ends) & ~_LENGTH_MASK | lengths.view(
            np.uint64
        )
        fingerprints.append(
            to_binary(
                *distinct_per_row(chunks, np.searchsorted(ends, offsets, side="right"))
            )
        )
    return pa.concat_arrays(fingerprints)


def _compute_containment(
    fingerprints: pa.Array, other_fingerprints: pa.Array
) -> np.ndarray:
    scores = np.empty(len(fingerprints))
    chunks, offsets = from_binary(fingerprints, np.uint64)
    other_chunks, other_offsets = from_binary(other_fingerprints, np.uint64)
    rows = parent_indices(offsets)
    lengths = chunks & _LENGTH_MASK
    row_chunk_keys = np.concatenate(
        [chunks ^ mix64(rows), other_chunks ^ mix64(parent_indices(other_offsets))]
    )
    order = np.argsort(row_chunk_keys)
    duplicates = np.flatnonzero(np.diff(row_chunk_keys[order]) == 0)
    shared = np.minimum(order[duplicates], order[duplicates + 1])
    total = np.bincount(rows, lengths, len(scores))
    scores[:] = np.diff(other_offsets) == 0
    return np.divide(
        np.bincount(rows[shared], lengths[shared], len(scores)),
        total,
        out=scores,
        where=total > 0,
    )

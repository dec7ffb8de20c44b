"""Word splitting and shingling, as Spark column expressions and as vectorized hashing of text batches in a task."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary,
    hash_spans,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


SPLIT_PRESERVING_CASE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


class Words(NamedTuple):
    """The words in a batch of texts: a ragged array of hashes, and each word's byte span in the concatenated texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    folded: np.ndarray


def alphanumeric_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words, discarding punctuation and whitespace."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def split_words(
    texts: pa.Array, translation_table: bytes = SPLIT_ON_WHITESPACE
) -> Words:
    """Normalize the texts' bytes with ``translation_table`` and split on spaces. The default lowercases ASCII."""
    data, text_bounds = from_binary(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = normalized != ord(" ")
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        hash_spans(normalized, starts, ends),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
        normalized,
    )


def shingle_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles, in order, into a ragged array; a shorter non-empty text yields one."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + (width - 1) * np.arange(len(lengths))
    num_positions = bounds[-1] + (width - 1) * len(lengths)
    padded_hashes = np.zeros(num_positions + width, np.uint64)
    padded_hashes[concat_ranges(starts, lengths)] = word_hashes
    window_hashes = np.zeros(num_positions, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[offset : offset + num_positions]
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(
        window_hashes[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)

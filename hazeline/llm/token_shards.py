"""Token ids of a corpus, stored as one wavelet matrix per shard.

Documents are concatenated in id order. Each shard is a compressed, single-row Parquet file containing its offset in
the token stream, its documents' ids and lengths, and its :mod:`~hazeline.llm.wavelet` matrix. The same file supports
full decoding as well as counting or locating a token without decoding the others. Spark's own writer commits the
files, so task retries do not create duplicates.

Texts are never truncated, other columns are ignored, and empty input produces an empty set of shards.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import lengths_to_offsets, pieces, release_memory, to_binary
from hazeline.llm.corpus import nested_literal, limit_arrow_batch_size, text_or_empty
from hazeline.llm.encoding import WordEncoder, encode_texts, load_tokenizer
from hazeline.llm.wavelet import WaveletMatrix
from hazeline.runtime import get_fixed_partition_count

SHARD_TOKENS = 1 << 22
# The encoder's word cache is already large, so keep the temporary arrays small.
_CHUNK_BYTES = 1 << 20
_SHARD_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary"
_PART_SCHEMA = "part int, part_start bigint"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for the shards that :func:`write_token_shards` wrote to ``folder``. Token positions are zero-based."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # The parts table is small: one row per task that wrote shards.
        parts_df = F.broadcast(
            spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
        )
        shards_df = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{folder}/shards")
            .join(parts_df, "part")
        )
        self._shards = shards_df.withColumn(
            "start", F.col("part_start") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode(shard: _Shard) -> dict:
            ids = to_binary(shard.matrix.decode().astype("<u4"), shard.bounds)
            starts = shard.start + shard.bounds[:-1]
            lengths = np.diff(shard.bounds)
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }

        return _map_shards(
            self._shards,
            decode,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each ``position``, ignoring out-of-range positions."""
        unique_positions = np.array(sorted(set(positions)), np.int64)

        def read_tokens(shard: _Shard) -> dict:
            shard_positions = unique_positions[
                (unique_positions >= shard.start)
                & (unique_positions < shard.start + shard.matrix.length)
            ]
            return {
                "position": shard_positions,
                "token_id": shard.matrix.access(shard_positions - shard.start),
            }

        last_position = F.col("start") + F.col("n_tokens") - 1
        contains_position = F.exists(
            nested_literal(unique_positions.tolist(), "array<bigint>"),
            lambda pos: pos.between(F.col("start"), last_position),
        )
        return _map_shards(
            self._shards.filter(contains_position),
            read_tokens,
            "position bigint, token_id bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token_id``."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            columns = {
                "token_id": unique_ids,
                "count": [shard.matrix.count(token_id) for token_id in unique_ids],
            }
            return {
                name: np.array(values, np.int64) for name, values in columns.items()
            }

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id bigint, count bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return _map_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    word_by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text, append ``eos_token_id``, and write the shards to a ``folder`` with no existing shards.

    ``tokenizer_path`` points to a definition for the ``tokenizers`` library. If the tokenizer drops whitespace and
    never merges across it, ``word_by_word`` produces the same ids many times faster by caching encoded words.

    Texts are shuffled once, to range-partition them by id. A shard ends with the document that brings it to
    ``shard_tokens``, so no document is split. Null or empty text produces only the EOS token. Rows are not
    deduplicated. Null ids sort last, and ties on id are broken by the CRC-32 of the text, then by the text itself.
    """
    spark = docs.sparkSession
    # Python workers retain broadcast values between tasks, so the encoder's word cache is reused too.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), [])
    )

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, encoders = tokenizer_broadcast.value
        if not encoders:
            encoders.append(
                WordEncoder(tokenizer)
                if word_by_word
                else partial(encode_texts, tokenizer)
            )
        for chunk in pieces(batches, size=_CHUNK_BYTES):
            ids, bounds = encoders[0](chunk["text"])
            ids_with_eos = np.insert(ids, bounds[1:], eos_token_id)
            ids_with_eos = ids_with_eos.astype(np.min_scalar_type(ids_with_eos.max()))
            yield from zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids_with_eos, (bounds + np.arange(len(bounds)))[1:-1]),
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.crc32("text")]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(
        get_fixed_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys, "text")
    shards_df = sorted_df.mapInArrow(
        lambda batches: _split_into_shards(encode(batches), shard_tokens), _SHARD_SCHEMA
    )
    with limit_arrow_batch_size(spark):
        shards_df.write.option("maxRecordsPerFile", 1).parquet(
            f"{folder}/shards", compression="zstd"
        )
    tokenizer_broadcast.unpersist()

    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    part_sizes_df = written_df.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    return TokenShards(spark, folder)


def _split_into_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], size: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    while True:
        doc_ids, token_arrays, num_tokens = [], [], 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            token_arrays.append(ids)
            if (num_tokens := num_tokens + len(ids)) >= size:
                break
        release_memory()
        if not token_arrays:
            return
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_tokens": [num_tokens],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [list(map(len, token_arrays))],
                "matrix": [WaveletMatrix.of(np.concatenate(token_arrays)).to_bytes()],
            }
        )
        offset += num_tokens


def _map_shards(
    shards_df: DataFrame, map_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*batch.columns):
                bounds = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix.from_bytes(data.as_py())
                yield pa.record_batch(
                    map_fn(_Shard(start.as_py(), doc_ids.values, bounds, matrix))
                )
        release_memory()

    return shards_df.select("start", "doc_ids", "lengths", "matrix").mapInArrow(
        map_batches, schema
    )

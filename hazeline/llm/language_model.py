"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1999).

Spark counts every n-gram in the training texts, without pruning. The counts are stored as
:mod:`~hazeline.llm.hash_arrays`, which workers memory-map, so scoring needs no shuffle. At order 3 the model takes one
to two bytes per byte of training text, and every worker needs that much shared or local disk storage.

Each order takes one shuffle, partitioned by the hash of the full n-gram. Each task writes its shard and emits updates
for the next lower order: a continuation count for each n-gram's suffix, and follower counts for its prefix. Records
are pre-aggregated before the shuffle, so frequent words and contexts do not cause skew.

Texts are tokenised by splitting on whitespace, lowercasing A-Z and appending an end token. A null or empty text yields
only the end token. Every row is counted and scored, including duplicates and rows with a null id.

Texts are never truncated, other columns are ignored, and empty input produces no scores.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    lengths_to_offsets,
    changes,
    mix64,
    parent_indices,
    pieces,
)
from hazeline.llm.blocks import (
    BLOCK_SCHEMA,
    as_records,
    for_each_bucket,
    rebatch_records,
    pack_blocks,
)
from hazeline.llm.corpus import total_text_bytes, text_or_empty
from hazeline.llm.hash_arrays import ShardedHashTable
from hazeline.llm.words import split_words
from hazeline.storage import Storage

ORDER = 3
TEXT_BYTES_PER_SHARD = 6 << 20
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 1
# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Counters per n-gram: its adjusted count, then four context statistics: the sum of its followers' counts, that sum
# restricted to counts above 1, and the numbers of followers with a count of 2 and of 3+.
_NUM_COUNTERS = 5
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model stored in ``folder``, trained on ``tokens`` tokens, of which ``vocabulary`` are distinct."""

    folder: str
    order: int
    shard_bits: int
    tokens: int = 0
    vocabulary: int = 0
    empty_context: Sequence[int] = (0, 0, 0, 0)
    discounts: Sequence[Sequence[float]] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        storage = Storage(spark, folder)
        return cls(
            **json.loads(storage.read_text(f"{folder}/model.json"))
            | {"folder": storage.uri(folder)}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10
        probability) and ``perplexity``. ``unigram_score`` is a unigram baseline with add-0.5 smoothing.

        All out-of-vocabulary words map to one token, which gets a share of the lowest order's backoff mass.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        scored = texts.mapInArrow(partial(_score_batches, self), _SCORE_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def words(self) -> ShardedHashTable:
        """Return the vocabulary table, which maps each word's hash to its id and count."""
        return ShardedHashTable(f"{self.folder}/words", self.shard_bits, 2)

    def grams(self, length: int) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.folder}/{length}-grams",
            self.shard_bits,
            1 if length == self.order else _NUM_COUNTERS,
        )


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on ``docs`` and write it to ``folder``, which must be empty and accessible to Spark and PyArrow.

    ``model.json`` is written last as the commit marker. A model trained on empty input gives every text probability 1.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession, folder)
    if order < 1:
        raise ValueError("the order must be at least 1")
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(text_or_empty().alias("text"))
    model = KneserNeyModel(
        storage.uri(folder),
        order,
        (total_text_bytes(texts) // text_bytes_per_shard).bit_length(),
    )

    word_counts = texts.mapInArrow(partial(_count_words, model), BLOCK_SCHEMA)
    _run(for_each_bucket(word_counts, partial(_store_words, model), BLOCK_SCHEMA))
    ngram_counts = texts.mapInArrow(partial(_count_ngrams, model), BLOCK_SCHEMA)
    for length in range(order, 0, -1):
        ngram_counts = for_each_bucket(
            ngram_counts, partial(_store_ngrams, model, length), BLOCK_SCHEMA
        )
    _run(ngram_counts)

    model = _with_statistics(spark, model)
    with storage.create(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    n = [0, *counts_of_counts]
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), lengths_to_offsets(
        np.diff(words.bounds) + 1
    )


def _pad_with_start_tokens(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the positions of the original ids."""
    positions = np.arange(len(ids)) + (order - 1) * (parent_indices(bounds) + 1)
    padded = np.full(positions[-1] + 1, _START_ID, np.uint64)
    padded[positions] = ids
    return padded, positions


def _hash_ngrams(ids: np.ndarray) -> np.ndarray:
    hashes = np.zeros(ids.shape[1], np.uint64)
    for column in ids:
        hashes = mix64(hashes + column)
    return hashes


def _sum_by_hash(
    hashes: np.ndarray, records: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate to one record per hash, sorted by hash, keeping the first ``length`` fields and summing the rest."""
    sort_idx = np.argsort(hashes)
    starts = np.flatnonzero(changes(hashes[sort_idx]))
    first_idx = sort_idx[starts]
    ends = np.append(starts[1:], len(sort_idx)) - 1
    summed = np.zeros((len(records), len(starts)), np.uint64)
    for field_idx, column in enumerate(records):
        if field_idx < length:
            summed[field_idx] = column[first_idx]
        elif column.any():
            summed[field_idx] = np.diff(
                np.cumsum(column[sort_idx])[ends], prepend=np.uint64(0)
            )
    return hashes[first_idx], summed


def _pack_ngrams_by_shard(
    table: ShardedHashTable, records: np.ndarray, length: int
) -> pa.RecordBatch:
    hashes, records = _sum_by_hash(_hash_ngrams(records[:length]), records, length)
    # Records compress much better when sorted by their leading word ids.
    sort_idx = np.argsort(records[0] << 32 | records[min(1, length - 1)])
    return pack_blocks(records.take(sort_idx, axis=1), table.shard_of(hashes[sort_idx]))


def _empty_block_table() -> pa.Table:
    return pa.table(pack_blocks(np.zeros((1, 0), np.uint64), np.zeros(0, np.uint64)))


def _count_words(
    model: KneserNeyModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes in rebatch_records(
        (_hash_tokens(batch["text"])[0] for batch in pieces(batches)), 3_000_000
    ):
        hashes.sort()
        starts = np.flatnonzero(changes(hashes))
        word_counts = as_records(hashes[starts], np.diff(starts, append=len(hashes)))
        yield pack_blocks(word_counts, model.words().shard_of(word_counts[0]))


def _store_words(model: KneserNeyModel, shard: int, records: np.ndarray) -> pa.Table:
    """Assign word ids by descending count and write the vocabulary shard.

    Ids are interleaved across shards, so frequent words get small ids.
    """
    hashes, (_, counts) = _sum_by_hash(records[0], records, 1)
    ids = np.empty(len(hashes), np.int64)
    ids[np.argsort(~counts, kind="stable")] = (
        _FIRST_WORD_ID + shard + (np.arange(len(ids)) << model.shard_bits)
    )
    model.words().write(shard, hashes, as_records(ids, counts))
    return _empty_block_table()


def _count_ngrams(
    model: KneserNeyModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab = model.words()

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        hashes, bounds = _hash_tokens(batch["text"])
        padded, positions = _pad_with_start_tokens(
            vocab.lookup(hashes)[0], bounds, model.order
        )
        return as_records(
            *[padded[positions - lag] for lag in reversed(range(model.order))],
            np.ones_like(positions),
        )

    for records in rebatch_records(map(extract_ngrams, pieces(batches))):
        yield _pack_ngrams_by_shard(model.grams(model.order), records, model.order)


def _store_ngrams(
    model: KneserNeyModel, length: int, shard: int, records: np.ndarray
) -> pa.Table:
    hashes, records = _sum_by_hash(_hash_ngrams(records[:length]), records, length)
    model.grams(length).write(shard, hashes, records[length:])
    if length == 1:
        return _empty_block_table()
    observed = records[: length + 1].compress(records[length] > 0, axis=1)
    if not observed.size:
        return _empty_block_table()
    (*ids, counts), pack_lower_order = observed, partial(
        _pack_ngrams_by_shard, model.grams(length - 1), length=length - 1
    )
    # N-grams at the start of a text have no preceding word, so they keep their raw counts.
    continuations = np.where(ids[1] == _START_ID, counts, 1)
    zeros = np.zeros_like(counts)
    # At the highest order, a context's follower total equals its own count, and every context except a text's first
    # also occurs as a suffix. Suffix records can thus carry the totals, so the many singletons need no prefix record.
    is_highest_order = length == model.order
    suffix_totals, prefix_totals = (
        (counts, counts * (ids[-2] == _START_ID))
        if is_highest_order
        else (zeros, counts)
    )
    suffixes = pack_lower_order(
        as_records(*ids[1:], continuations, suffix_totals, zeros, zeros, zeros)
    )
    prefixes = as_records(
        *ids[:-1], zeros, prefix_totals, counts * (counts > 1), counts == 2, counts > 2
    )
    prefixes = prefixes.compress((prefix_totals > 0) | (counts > 1), axis=1)
    return pa.Table.from_batches(
        [suffixes, pack_lower_order(prefixes)] if prefixes.size else [suffixes]
    )


def _with_statistics(spark: SparkSession, model: KneserNeyModel) -> KneserNeyModel:
    """Compute model statistics from the counts of counts in the stored shards. Length 0 denotes the vocabulary."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length in range(model.order + 1):
                rows, entries = (
                    model.grams(length) if length else model.words()
                ).tally(shard)
                counts = rows[0 if length else 1]
                yield pa.record_batch(
                    {
                        "length": np.full(len(counts), length),
                        "count": counts,
                        "entries": entries,
                    }
                )

    histograms = spark.range(1 << model.shard_bits).mapInArrow(
        compute_histograms, "length bigint, count bigint, entries bigint"
    )
    count_bins = histograms.groupBy("length", F.least("count", F.lit(5)))
    entries, totals = np.zeros((2, model.order + 1, 6), np.int64)
    for length, count, *sums in count_bins.agg(
        F.sum("entries"), F.sum(F.col("count") * F.col("entries"))
    ).collect():
        entries[length, count], totals[length, count] = sums
    return replace(
        model,
        tokens=int(totals[0].sum()),
        vocabulary=int(entries[0].sum()),
        empty_context=[
            int(part.sum())
            for part in (totals[1], totals[1, 2:], entries[1, 2], entries[1, 3:])
        ],
        discounts=[
            list(estimate_discounts(counts[1:5].tolist())) for counts in entries[1:]
        ],
    )


def _score_batches(
    model: KneserNeyModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab = model.words()
    tables = [model.grams(length + 1) for length in range(model.order)]
    log_unigram_total = math.log10(model.tokens + 0.5 * (model.vocabulary + 1))
    for batch in pieces(batches):
        hashes, bounds = _hash_tokens(batch["text"])
        ids, word_counts = vocab.lookup(hashes)
        padded, positions = _pad_with_start_tokens(ids, bounds, model.order)
        probability = np.full(len(ids), 1 / (model.vocabulary + 1))
        (total, repeated_total, n2, n3_plus), contexts = (
            model.empty_context,
            np.zeros_like(padded),
        )
        for table, discounts in zip(tables, model.discounts):
            ngrams = mix64(contexts + padded)
            counters = table.lookup(ngrams).view(np.int64)
            counts = counters[0, positions]
            discounted_counts = (
                counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            )
            backoff_mass = (
                discounts[0] * (total - repeated_total)
                + discounts[1] * n2
                + discounts[2] * n3_plus
            )
            np.divide(
                discounted_counts + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if table is not tables[-1]:
                (total, repeated_total, n2, n3_plus), contexts = counters[1:].take(
                    positions - 1, axis=1
                ), np.roll(ngrams, 1)
        token_metrics = {
            "n_known": (word_counts > 0).astype(np.int64),
            "unigram_score": np.log10(word_counts + 0.5) - log_unigram_total,
            "score": np.log10(probability),
        }
        doc_metrics = {
            name: np.add.reduceat(values, bounds[:-1])
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds), **doc_metrics}
        )

"""Find and remove exact and near-duplicate passages across documents using compact windows.

In the Cartesian tree over a text's shingle hashes, each node's subtree is a compact window: every subsequence in the
window that contains the node has that node as its min-hash. Only nodes near the root are wide enough for a passage,
about two per passage length (Peng, Wang and Deng, "Near-duplicate sequence search at scale", 2023). The steps are:

1. Build one tree per hash function. Intersecting the intervals of a band's trees gives windows in which all passages
   have the same min-hashes for that band. These min-hashes form the window's signature.
2. Join each window to the first occurrence of its signature in the corpus, and merge overlapping matches. A passage
   in a million documents produces a million candidates rather than a quadratic number of pairs.
3. Verify the candidates by comparing their words.
4. The first occurrence may be a false positive, such as a shorter piece of boilerplate. Passages that fail
   verification are therefore also joined to each other on a hash of all their words, so that no passage remains
   verbatim in two documents.
5. Retry unmatched passages against the other occurrences of their signatures. A match can miss only a few of a
   passage's shingles, so it must contain one of the rarest (prefix filtering). All such candidates are tried until
   one passes.

A passage with Jaccard similarity ``s`` to an earlier one shares a signature with it with probability
``1 - (1 - s ** hashes_per_band) ** bands``: 100% for an exact duplicate, and 95% per start position at 0.8.

Texts are searched in full regardless of length, other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    mix64,
    parent_indices,
    pieces,
    concat_ranges,
    to_binary,
)
from hazeline.llm.blocks import as_records, records_with_shared_keys
from hazeline.llm.corpus import (
    MOST_BROADCAST_ROWS,
    broadcast_if_small,
    total_text_bytes,
    text_or_empty,
)
from hazeline.llm.words import shingle_hashes, split_words
from hazeline.operators.joins import lookup, prefilter_by_keys
from hazeline.runtime import materialize

# The version hash distinguishes texts that share an id. It is kept short because every window stores it.
_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source_id", "source_version"]
_WINDOW_COLUMNS = ["signature", *_KEY, "start", "words"]
_PAIR_COLUMNS = [*_KEY, *_SOURCE_KEY, "start", "end", "source_start", "source_end"]
_BYTES_PER_WORD = 6
_PARTNER_GROWTH = 16
_PASSAGES_PER_BATCH = 20_000
_WORD_HASH_DTYPE = np.uint32
# Break ties between equal shingles by scrambled position, which keeps the tree shallow for repetitive text.
_SCRAMBLE, _LOW_HALF = 0x9E3779B9, 0xFFFFFFFF
_UNSCRAMBLE = pow(_SCRAMBLE, -1, _LOW_HALF + 1)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria: spans of ``least_words`` words match if their shingle similarity reaches ``similarity``."""

    least_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.shingle_words < self.least_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and the similarity must lie in (0, 1]"
            )

    @property
    def shingles(self) -> int:
        return self.least_words - self.shingle_words + 1

    @property
    def common_shingles(self) -> int:
        """Minimum shared shingles for a match. Sharing ``m`` of ``n`` shingles gives similarity ``m / (2n - m)``."""
        return math.ceil(
            round(2 * self.shingles * self.similarity / (1 + self.similarity), 9)
        )


def find_duplicate_passages(
    docs: DataFrame, rule: PassageRule | None = None
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a lower id.

    Returns ``doc_id`` with the zero-based word range ``[start, end)``, and ``source_id`` with ``source_start`` and
    ``source_end``. ``version`` and ``source_version`` distinguish texts that share an id. Words are split on
    whitespace, and ASCII case is ignored. Rows with a null id are skipped, rows with the same id are not compared,
    and texts shorter than a passage never match.
    """
    rule = rule or PassageRule()
    texts = _with_text_version(docs).filter(F.col("doc_id").isNotNull())
    estimated_rows = (
        total_text_bytes(texts)
        / _BYTES_PER_WORD
        * 2
        * rule.bands
        * rule.hashes_per_band
        / rule.shingles
    )
    windows = _as_ranges(
        records_with_shared_keys(
            texts, partial(_build_window_records, rule), _WINDOW_COLUMNS, estimated_rows
        )
    )
    candidates = _pair_with_first_occurrence(windows)

    candidate_keys = broadcast_if_small(
        candidates.select(_KEY).union(candidates.select(_SOURCE_KEY)).distinct()
    )
    doc_hashes = texts.join(candidate_keys, _KEY, "semi").mapInArrow(
        _word_hashes, "doc_id bigint, version bigint, hashes binary"
    )
    doc_hashes = materialize(doc_hashes.dropDuplicates(_KEY))
    results = materialize(_verify_candidates(rule, candidates, doc_hashes))

    failed = results.filter(F.isnotnull("failed")).withColumnRenamed("failed", "hashes")
    exact_matches = _pair_with_first_occurrence(_shared_runs(failed, rule.least_words))
    matches = [
        results.filter(F.isnull("failed")),
        exact_matches,
        *_retry_failed_passages(rule, windows, doc_hashes, results),
    ]
    return reduce(DataFrame.union, [pairs.select(_PAIR_COLUMNS) for pairs in matches])


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageRule | None = None
) -> DataFrame:
    """Remove passages found by :func:`find_duplicate_passages`, keeping each only in the document with the lowest id.

    Returns, for every input row, ``doc_id``, ``shared_words`` (the number of words in passages shared with any other
    document), ``removed_words``, the ``removed`` word ranges, and ``text`` without those ranges and their trailing
    whitespace. Texts with no duplicate passages are unchanged, and null text becomes an empty string. Duplicate rows
    get the same result.
    """
    duplicates = find_duplicate_passages(docs, rule)
    duplicate_spans = duplicates.select(*_KEY, "start", "end")
    shared_spans = duplicate_spans.union(
        duplicates.select(*_SOURCE_KEY, "source_start", "source_end").distinct()
    )
    spans = duplicate_spans.withColumn("cut", F.lit(True)).union(
        shared_spans.withColumn("cut", F.lit(False))
    )
    word_count = F.col("end") - F.col("start")
    doc_stats = _merged(spans, [*_KEY, "cut"]).groupBy(_KEY)
    doc_stats = doc_stats.agg(
        F.sum(F.when(~F.col("cut"), word_count)).alias("shared_words"),
        F.sum(F.when(F.col("cut"), word_count)).alias("removed_words"),
        F.sort_array(
            F.collect_list(F.when(F.col("cut"), F.struct("start", "end")))
        ).alias("removed"),
    )
    # Each duplicate adds at most two documents and one range, so the count bounds the broadcast size.
    doc_stats = (
        F.broadcast(materialize(doc_stats))
        if duplicates.count() <= MOST_BROADCAST_ROWS
        else doc_stats
    )
    annotated = lookup(_with_text_version(docs), doc_stats, _KEY).select(
        "doc_id",
        *[F.zeroifnull(name).alias(name) for name in ("shared_words", "removed_words")],
        F.coalesce("removed", F.array()).alias("removed"),
        "text",
    )
    return annotated.mapInArrow(_remove_text_spans, annotated.schema)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Build Cartesian trees over a ragged array of hashes level by level, keeping nodes at least ``min_width`` wide.

    Returns three rows with each node's window start, position and window end, sorted by position.
    """
    tiebreakers = np.arange(len(hashes) + 1, dtype=np.uint64) * _SCRAMBLE & _LOW_HALF
    ranks = np.append(hashes >> 32 << 32, np.uint64(0)) | tiebreakers
    nodes = [np.zeros((3, 0), np.int64)]
    intervals = np.column_stack([offsets[:-1], offsets[1:]])
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= min_width]):
        roots = (
            np.minimum.reduceat(ranks, intervals.ravel())[::2] * _UNSCRAMBLE & _LOW_HALF
        ).view(np.int64)
        nodes.append(np.stack([intervals[:, 0], roots, intervals[:, 1]]))
        intervals = np.column_stack(
            [intervals[:, 0], roots, roots + 1, intervals[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def _with_text_version(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.crc32(text).alias("version"),
        text.alias("text"),
    )


def _build_window_records(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    multipliers = (mix64(np.arange(rule.bands * rule.hashes_per_band)) | 1).reshape(
        rule.bands, -1
    )
    for batch in pieces(batches):
        words = split_words(batch["text"])
        shingles, offsets = shingle_hashes(
            words.hashes, words.bounds, rule.shingle_words
        )
        for band in multipliers:
            trees = [
                compact_windows(shingles * multiplier, offsets, rule.shingles)
                for multiplier in band
            ]
            # Within each tree, the intervals where the nodes' minimum-length passages start are contiguous.
            interval_starts = [
                np.maximum(start, root - rule.shingles + 1) for start, root, _ in trees
            ]
            starts = np.sort(np.concatenate(interval_starts))
            signatures = np.full(len(starts), band[0])
            for (_, roots, _), tree_starts in zip(trees, interval_starts):
                signatures = mix64(
                    signatures
                    + shingles[
                        roots[np.searchsorted(tree_starts, starts, side="right") - 1]
                    ]
                )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            is_new_window = changes(signatures) | changes(rows)
            signatures, starts, rows = (
                signatures[is_new_window],
                starts[is_new_window],
                rows[is_new_window],
            )
            ends = np.minimum(
                np.append(starts, offsets[-1])[1:],
                offsets[rows + 1] - rule.shingles + 1,
            )
            keys = [batch[name].to_numpy()[rows] for name in _KEY]
            yield as_records(
                signatures,
                *keys,
                starts - offsets[rows],
                ends - starts + rule.least_words - 1,
            )


def _runs(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Emit a window for each n-gram of length ``words`` in the input spans, with the n-gram's hash as its signature."""
    for batch in pieces(batches, "hashes"):
        signatures, offsets = shingle_hashes(
            *from_binary(batch["hashes"], _WORD_HASH_DTYPE), words
        )
        keys = [batch[name].to_numpy()[parent_indices(offsets)] for name in _KEY]
        starts = concat_ranges(batch["start"].to_numpy(), np.diff(offsets))
        yield as_records(signatures, *keys, starts, np.full(len(starts), words))


def _shared_runs(spans: DataFrame, words: int) -> DataFrame:
    estimated_rows = (
        spans.agg(F.sum(F.col("end") - F.col("start") - words + 1)).first()[0] or 0
    )
    spans = spans.select(*_KEY, "start", "hashes")
    return _as_ranges(
        records_with_shared_keys(
            spans, partial(_runs, words), _WINDOW_COLUMNS, estimated_rows
        )
    )


def _as_ranges(windows: DataFrame) -> DataFrame:
    end = (F.col("start") + F.col("words")).cast("int").alias("end")
    return materialize(
        windows.select("signature", *_KEY, F.col("start").cast("int"), end)
    )


def _pair_with_first_occurrence(windows: DataFrame) -> DataFrame:
    """Pair each later window with the first occurrence of its signature, and merge overlapping pairs."""
    doc_cols = [*_KEY, "start", "end"]
    source_cols = [*_SOURCE_KEY, "source_start", "source_end"]
    first_windows = (
        windows.groupBy("signature")
        .agg(F.min(F.struct(doc_cols)).alias("first"))
        .select("signature", "first.*")
    )
    matched = lookup(
        windows, first_windows.toDF("signature", *source_cols), ["signature"]
    ).filter(F.struct(doc_cols) != F.struct(source_cols))
    return _merge_candidates(matched)


def _retry_failed_passages(
    rule: PassageRule,
    windows: DataFrame,
    doc_hashes: DataFrame,
    initial_results: DataFrame,
) -> Iterator[DataFrame]:
    """Yield verified pairs for passages that failed against the first occurrences of all their signatures.

    Documents containing a passage's rarest shingles are tried in increasingly large groups until one passes or none
    remain. A large cluster of near duplicates is thus resolved by a few of its members, while the remaining passages
    are still checked against every possible match.
    """
    # A document that contains the first occurrence itself has no earlier source.
    results = initial_results.filter(F.col("doc_id") != F.col("source_id"))
    shingles = _shingles_for_failed_passages(
        rule, windows, doc_hashes, results.filter(F.isnotnull("failed"))
    )
    shingle_stats = shingles.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_id")
    )
    shingle_stats = broadcast_if_small(shingle_stats)
    seen_shingles = (
        lookup(shingles, shingle_stats, ["signature"])
        .filter(F.col("first_id") < F.col("doc_id"))
        .groupBy(_KEY)
    )
    seen_shingles = seen_shingles.agg(
        F.collect_list(F.struct("start", "signature", "holders")).alias("seen")
    )
    seen_shingles = materialize(
        seen_shingles.filter(F.size("seen") >= rule.common_shingles)
    )
    probes = _build_probes(rule, seen_shingles, results)
    if probes.isEmpty():
        return

    hash_rank = 1 + F.pmod(
        F.xxhash64(*_KEY), F.greatest(F.col("holders") - 1, F.lit(1))
    )
    probe_stats = broadcast_if_small(
        _filter_by_keys(shingle_stats, probes, ["signature"])
    )
    sources = lookup(
        prefilter_by_keys(shingles, probes, ["signature"]),
        probe_stats,
        ["signature"],
        "inner",
    )
    sources = sources.withColumn(
        "turn", F.when(F.col("doc_id") == F.col("first_id"), 0).otherwise(hash_rank)
    )
    sources = materialize(_expand_to_passage_ranges(rule, sources, "turn"))
    sources = sources.toDF(
        "signature", *_SOURCE_KEY, "turn", "source_start", "source_end"
    )
    rank_start, rank_end = 0, 1
    while not probes.isEmpty():
        matched = probes.join(
            sources.filter(F.col("turn").between(rank_start, rank_end - 1)), "signature"
        )
        candidates = _merge_candidates(
            matched.filter(F.col("source_id") < F.col("doc_id"))
        )
        passed = materialize(
            _verify_candidates(rule, candidates, doc_hashes).filter(F.isnull("failed"))
        )
        yield passed
        results = results.union(passed)
        rank_start = rank_end
        rank_end = rank_end * _PARTNER_GROWTH
        probes = _build_probes(
            rule, _filter_by_keys(seen_shingles, probes, _KEY), results
        ).filter(F.col("holders") > rank_start)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join ``df`` to a materialized ``keys_df``, dropping most unmatched rows at the scan, before the shuffle."""
    return lookup(
        prefilter_by_keys(df, keys_df, keys),
        keys_df.select(keys).distinct(),
        keys,
        "semi",
    )


def _shingles_for_failed_passages(
    rule: PassageRule, windows: DataFrame, doc_hashes: DataFrame, failed: DataFrame
) -> DataFrame:
    """Return the shared shingles in all windows that have the signature of a failed passage."""
    overlaps = (F.col("start") <= F.col("last")) & (
        F.col("first") <= F.col("end") - rule.least_words
    )
    failed_windows = (
        prefilter_by_keys(windows, failed, _KEY)
        .join(failed.select(*_KEY, "first", "last"), _KEY)
        .filter(overlaps)
    )
    signatures = materialize(failed_windows.select("signature").distinct())
    spans = materialize(
        _merged(_filter_by_keys(windows, signatures, ["signature"]), _KEY)
    )
    spans = _with_word_hashes(spans, doc_hashes, _KEY).withColumn(
        "hashes", _slice_hashes("start", "end")
    )
    return _shared_runs(spans, rule.shingle_words).drop("end")


def _build_probes(
    rule: PassageRule, seen_shingles: DataFrame, results: DataFrame
) -> DataFrame:
    """Return probe shingles with their surrounding ranges. Any match for an unresolved passage must contain one."""
    result = F.struct("first", "last", F.isnull("failed").alias("passed"))
    texts = seen_shingles.join(
        results.groupBy(_KEY).agg(F.collect_set(result).alias("verdicts")), _KEY
    )
    schema = (
        "doc_id bigint, version bigint, start int, signature bigint, holders bigint"
    )
    return materialize(
        _expand_to_passage_ranges(
            rule, texts.mapInArrow(partial(_rarest_shingles, rule), schema), "holders"
        )
    )


def _rarest_shingles(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = batch["seen"].flatten(), lengths_to_offsets(
            batch["seen"].value_lengths().to_numpy()
        )
        positions, frequencies = (
            shingles.field(name).to_numpy() for name in ("start", "holders")
        )
        mask = np.zeros(len(shingles), bool)
        for start, end, results in zip(offsets, offsets[1:], batch["verdicts"]):
            mask[start:end] = _rarest_shingle_mask(
                rule, positions[start:end], frequencies[start:end], results.as_py()
            )
        keys = batch.select(_KEY).take(parent_indices(offsets)[mask])
        yield pa.record_batch(
            [*keys.columns, *shingles.filter(mask).flatten()],
            [*_KEY, "start", "signature", "holders"],
        )


def _rarest_shingle_mask(
    rule: PassageRule,
    positions: np.ndarray,
    frequencies: np.ndarray,
    results: list[dict],
) -> np.ndarray:
    """Mark the rarest shingles of each passage that failed and never passed: one more than a match may be missing.

    The shingles at ``positions`` occur in earlier documents. All others rank as rarest but produce no candidates.
    """
    size = max(
        positions.max() + 1, *(result["last"] + rule.shingles for result in results)
    )
    counts, (failed, passed, rarest) = np.zeros(size, np.int64), np.zeros(
        (3, size), bool
    )
    counts[positions] = frequencies
    for result in results:
        (passed if result["passed"] else failed)[
            result["first"] : result["last"] + 1
        ] = True
    starts = np.flatnonzero(failed & ~passed)
    prefix_sums = lengths_to_offsets(counts > 0)
    starts = starts[
        prefix_sums[starts + rule.shingles] - prefix_sums[starts]
        >= rule.common_shingles
    ]
    for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
        batch_starts = starts[offset : offset + _PASSAGES_PER_BATCH, None]
        order = np.argsort(
            counts[batch_starts + np.arange(rule.shingles)], kind="stable"
        )
        rarest[batch_starts + order[:, : rule.shingles - rule.common_shingles + 1]] = (
            True
        )
    return rarest[positions]


def _expand_to_passage_ranges(
    rule: PassageRule, shingles: DataFrame, extra_key: str
) -> DataFrame:
    """Expand each shingle to cover all passages containing it, merging overlaps where it repeats within a text."""
    start = F.greatest(F.col("start") - rule.shingles + 1, F.lit(0))
    end = F.col("start") + rule.least_words
    return _merged(
        shingles.withColumns({"start": start, "end": end}),
        ["signature", *_KEY, extra_key],
    )


def _merge_candidates(matched: DataFrame) -> DataFrame:
    source_range = F.min("source_start").alias("source_start"), F.max(
        "source_end"
    ).alias("source_end")
    return materialize(_merged(matched, _KEY + _SOURCE_KEY, *source_range))


def _merged(spans: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Merge overlapping ``[start, end)`` ranges within each key."""
    window_spec = Window.partitionBy(keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.withColumn("gap", F.col("start") >= prev_max_end)
    with_group_ids = with_gaps.withColumn(
        "stretch", F.count_if("gap").over(window_spec)
    )
    merged = with_group_ids.groupBy(*keys, "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    )
    return merged.drop("stretch")


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = split_words(batch["text"])
        yield batch.select(_KEY).append_column(
            "hashes", to_binary(words.hashes.astype(_WORD_HASH_DTYPE), words.bounds)
        )


def _slice_hashes(start_col: str, end_col: str) -> Column:
    itemsize = np.dtype(_WORD_HASH_DTYPE).itemsize
    return F.substring(
        "hashes",
        itemsize * F.col(start_col) + 1,
        itemsize * (F.col(end_col) - F.col(start_col)),
    )


def _with_word_hashes(
    spans: DataFrame, doc_hashes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join materialized ``spans`` to their texts' ``hashes``, prefiltering so that few other texts are shuffled."""
    return spans.join(
        prefilter_by_keys(doc_hashes.toDF(*join_keys, "hashes"), spans, join_keys),
        join_keys,
    )


def _verify_candidates(
    rule: PassageRule, candidates: DataFrame, doc_hashes: DataFrame
) -> DataFrame:
    with_source = _with_word_hashes(candidates, doc_hashes, _SOURCE_KEY)
    with_source = with_source.withColumn(
        "theirs", _slice_hashes("source_start", "source_end")
    ).drop("hashes")
    with_both = with_source.join(prefilter_by_keys(doc_hashes, candidates, _KEY), _KEY)
    with_both = with_both.withColumn("ours", _slice_hashes("start", "end")).drop(
        "hashes"
    )
    result_types = {"first": "int", "last": "int", "failed": "binary"}
    schema = candidates.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in result_types.items()}
    ).schema
    return with_both.mapInArrow(
        partial(_verify_batches, rule, candidates.columns), schema
    )


def _verify_batches(
    rule: PassageRule, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Narrow each candidate to the spans whose passages share enough shingles with the other side.

    Passages outside these spans are also emitted, with their word hashes in ``failed``. In both cases, a row covers
    the passages that start at word positions ``first`` through ``last``.
    """
    for batch in pieces(pieces(batches, "ours"), "theirs"):
        word_hashes = (
            from_binary(batch[name], _WORD_HASH_DTYPE) for name in ("ours", "theirs")
        )
        sides = [
            shingle_hashes(hashes, offsets, rule.shingle_words)
            for hashes, offsets in word_hashes
        ]
        shared_masks = _intersection_masks(
            *[shingles ^ mix64(parent_indices(offsets)) for shingles, offsets in sides]
        )
        (rows, *doc_spans), source_spans = (
            _find_matching_spans(rule, mask, offsets)
            for mask, (_, offsets) in zip(shared_masks, sides)
        )
        lo, hi = (
            np.searchsorted(source_spans[0], rows, side=side)
            for side in ("left", "right")
        )
        passed = (lo < hi) & (
            batch["doc_id"].to_numpy() != batch["source_id"].to_numpy()
        )[rows]
        rows, starts, ends, *passed_range = (
            values[passed] for values in (rows, *doc_spans)
        )
        candidates = batch.select(columns)
        verified = _narrow_spans(candidates.take(rows), "", starts, ends)
        verified = _narrow_spans(
            verified,
            "source_",
            source_spans[1][lo[passed]],
            source_spans[2][hi[passed] - 1],
        )
        yield _with_verification_result(
            verified,
            *(batch["start"].to_numpy()[rows] + passed_range),
            pa.nulls(len(rows), pa.binary()),
        )

        hashes, offsets = from_binary(batch["ours"], _WORD_HASH_DTYPE)
        starts, lengths = _find_uncovered_ranges(
            rule.least_words, offsets, rows, starts, ends
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        failed = _narrow_spans(
            candidates.take(rows),
            "",
            starts - offsets[rows],
            starts - offsets[rows] + lengths,
        )
        failed_range = (
            failed["start"].to_numpy(),
            failed["end"].to_numpy() - rule.least_words,
        )
        yield _with_verification_result(
            failed,
            *failed_range,
            to_binary(
                hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        )


def _with_verification_result(
    spans: pa.RecordBatch, first: np.ndarray, last: np.ndarray, failed: pa.Array
) -> pa.RecordBatch:
    spans = spans.append_column("first", pa.array(first, pa.int32())).append_column(
        "last", pa.array(last, pa.int32())
    )
    return spans.append_column("failed", failed)


def _narrow_spans(
    spans: pa.RecordBatch, prefix: str, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Replace one side's ranges with subranges, given relative to the original start positions."""
    origin = spans[f"{prefix}start"].to_numpy()
    for name, positions in ((f"{prefix}start", starts), (f"{prefix}end", ends)):
        spans = spans.set_column(
            spans.schema.get_field_index(name),
            name,
            pa.array(origin + positions, pa.int32()),
        )
    return spans


def _find_uncovered_ranges(
    min_length: int,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return starts and lengths of the ranges covering every run of ``min_length`` values not within a given span."""
    gap_starts = np.maximum(ends - min_length + 1, starts)
    gap_ends = np.minimum(starts + min_length - 1, np.diff(offsets)[rows])
    range_starts = np.sort(np.concatenate([offsets[:-1], offsets[rows] + gap_starts]))
    lengths = (
        np.sort(np.concatenate([offsets[1:], offsets[rows] + gap_ends])) - range_starts
    )
    return np.stack([range_starts, lengths])[:, lengths >= min_length]


def _intersection_masks(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return a mask for each array marking the values that also occur in the other."""
    distinct, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    sides = np.split(inverse, [len(left)])
    in_both = np.logical_and(
        *[np.bincount(side, minlength=len(distinct)) for side in sides]
    )
    return [in_both[side] for side in sides]


def _find_matching_spans(
    rule: PassageRule, shared_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end word of each run of overlapping matching passages, trimmed to shared shingles.

    These are followed by the untrimmed start positions of the run's first and last passage.
    """
    prefix_sums = lengths_to_offsets(shared_mask)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - rule.shingles + 1, 0)
    )
    starts = starts[
        prefix_sums[starts + rule.shingles] - prefix_sums[starts]
        >= rule.common_shingles
    ]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_run_start = changes(rows) | (np.diff(starts, prepend=0) > rule.shingles)
    positions = np.flatnonzero(shared_mask)
    rows = rows[is_run_start]
    start_range = np.stack([starts[is_run_start], starts[np.roll(is_run_start, -1)]])
    first = positions[prefix_sums[start_range[0]]]
    last = positions[prefix_sums[start_range[1] + rule.shingles] - 1]
    return (
        rows,
        first - offsets[rows],
        last - offsets[rows] + rule.shingle_words,
        *(start_range - offsets[rows]),
    )


def _remove_text_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        affected_rows = np.flatnonzero(batch["removed_words"].to_numpy())
        texts = batch["text"].take(affected_rows)
        removed = batch["removed"].take(affected_rows)
        (data, offsets), words = from_binary(texts), split_words(texts)
        rows, spans = removed.value_parent_indices().to_numpy(), removed.flatten()
        start_words, end_words = (
            words.bounds[rows] + spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        starts = words.starts[start_words]
        lengths = (
            np.minimum(np.append(words.starts, len(data))[end_words], offsets[rows + 1])
            - starts
        )
        boundaries = np.column_stack([starts, starts + lengths]).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        deduplicated = to_binary(
            data[keep_mask],
            offsets
            - lengths_to_offsets(
                np.bincount(rows, lengths, len(affected_rows)).astype(np.int64)
            ),
        )
        indices = np.arange(len(batch))
        indices[affected_rows] = len(batch) + np.arange(len(affected_rows))
        updated_texts = pa.concat_arrays(
            [batch["text"], deduplicated.cast(texts.type)]
        ).take(indices)
        yield batch.drop_columns("text").append_column("text", updated_texts)

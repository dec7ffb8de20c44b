"""Exact Jaccard similarity join on word shingles, using a partition-based filter.

Sets of similar size hash their shingles into the same number of segments. By the pigeonhole principle, if two sets
differ in at most ``h`` shingles and one of them allocates ``h + 1`` probe steps across its segments, some segment has
fewer differences than allocated steps. The first step finds identical segments, and the second finds segments that
differ by one shingle, using their one-deletion neighbourhoods. Each set picks the steps that generate the fewest
candidates (Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins", 2015).
The join has four stages:

1. Prefilter: a text with more than ``h`` segments unique to it cannot match anything. This eliminates most texts.
2. Deduplicate the remaining sets, index their segments and neighbourhoods, and allocate their probe steps.
3. Compare each set with the most frequent leader of its posting lists. Sets that match the same leader are already
   connected and need no pairwise comparison, so a large cluster of near-duplicates costs one comparison per set.
4. Verify the remaining candidates exactly, in bounded-size tiles that emit only the edges that merge components.

A text's set holds its distinct word n-grams, after splitting on whitespace and lowercasing A-Z. A text shorter than
the shingle size becomes a single shingle. A null text or one without words has an empty set and matches nothing.
Shingles are compared by their 64-bit hashes.

Texts are never truncated, other columns do not affect matching, and empty input produces empty output.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    from_binary,
    mix64,
    parent_indices,
    pieces,
    concat_ranges,
    to_binary,
)
from hazeline.llm.blocks import as_records, records_with_shared_keys
from hazeline.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    broadcast_if_small,
    document_key,
    total_text_bytes,
    text_or_empty,
)
from hazeline.llm.set_tiles import verified_links
from hazeline.llm.words import shingle_hashes, split_words
from hazeline.operators.components import with_component
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize

_BYTES_PER_WORD = 6
_BAND_GROWTH = 1.5
_POSTING_LIST_KEY = ["signature", "whole"]


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 50 and 100"
            )

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two matching sets whose sizes sum to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def band_tops(self) -> np.ndarray:
        """Return each size band's upper bound. Bands grow fast enough that a match is at most one band higher."""
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)


@dataclass(frozen=True)
class _Segments:
    """Sets segmented for one size band each. ``bounds`` holds per-set offsets, ``segment`` each shingle's segment."""

    rows: np.ndarray
    in_own_band: bool
    most_differences: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    segment: np.ndarray


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``set_id`` (the smallest id with an identical shingle set, or its own id if the set is empty).

    Rows with null or duplicate ids are matched by text like any other row. ``component_id`` is null only if every id
    in the component is null.
    """
    grouped = _assign_components(docs, similarity or Similarity())
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "first_equal.doc_id AS set_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, unchanged. Rows without words are always kept.

    Null ids sort last. Ties on id are broken by the text hash, then by a hash of the other columns.
    """
    grouped = _assign_components(docs, similarity or Similarity()).filter(
        F.col("n_shingles") > 0
    )
    is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    key_counts = grouped.groupBy(*DOCUMENT_KEY, is_first.alias("is_first")).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    unique_docs = join_on_document_key(docs, duplicate_keys, "anti").select("row.*")
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(F.xxhash64(F.to_json("row")))
    )
    tied_docs = join_on_document_key(
        docs, duplicate_keys.filter("is_first"), "semi"
    ).withColumn("place", row_number)
    return unique_docs.union(tied_docs.filter(F.col("place") == 1).select("row.*"))


def similar_pairs(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """Return every matching pair of distinct shingle sets as ``doc_id``, ``other_id`` and ``jaccard``.

    Rows with identical sets are represented by their shared ``set_id``. The output is quadratic in the size of each
    near-duplicate cluster, so prefer :func:`near_duplicate_groups` unless the individual pairs are needed.
    """
    similarity = similarity or Similarity()
    members, sets = _distinct_sets(docs, similarity)
    entries, probes = _build_inverted_index(sets, similarity)
    groups = _assign_leaders(entries).select(
        "node", F.struct("leader", F.lit(False).alias("linked")).alias("group")
    )
    edges = verified_links(
        _build_tiles(entries, probes, groups), sets, similarity.percent, spanning=False
    ).distinct()
    set_ids = (
        members.groupBy("digest")
        .agg(F.min("doc_id").alias("id"))
        .join(sets, "digest")
        .select("node", "id")
    )
    pairs = edges.join(set_ids.toDF("a", "one"), "a").join(
        set_ids.toDF("b", "other"), "b"
    )
    ids = F.array_sort(F.array("one", "other"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key and ``n_shingles``, with the smallest key in its component (``first``) and among rows
    with an identical set (``first_equal``).
    """
    members, sets = _distinct_sets(docs, similarity)
    entries, probes = _build_inverted_index(sets, similarity)

    leaders = _assign_leaders(entries)
    followers = leaders.filter(F.col("node") != F.col("leader"))
    leader_tiles = followers.select(
        F.col("leader").alias("tile"), "node", F.lit(True).alias("probing")
    ).union(followers.select("leader", "leader", F.lit(False)).distinct())
    leader_edges = materialize(
        verified_links(leader_tiles, sets, similarity.percent, spanning=False)
    )
    endpoints = F.least("node", "leader").alias("a"), F.greatest(
        "node", "leader"
    ).alias("b")
    matches_leader = (
        F.col("jaccard").isNotNull() | (F.col("node") == F.col("leader"))
    ).alias("linked")
    groups = leaders.select("*", *endpoints).join(leader_edges, ["a", "b"], "left")
    groups = materialize(
        groups.select("node", F.struct("leader", matches_leader).alias("group"))
    )
    edges = leader_edges.union(
        verified_links(
            _build_tiles(entries, probes, groups),
            sets,
            similarity.percent,
            spanning=True,
        )
    )

    components = with_component(sets.select("node", "digest"), edges).drop("node")
    row_key = F.struct(F.col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY)
    by_set = members.filter(F.col("n_shingles") > 0).groupBy("digest")
    by_set = by_set.agg(F.min(row_key).alias("first"), F.count("*").alias("n"))
    by_set = materialize(
        by_set.join(components, "digest", "left").filter(
            (F.col("n") > 1) | F.isnotnull("component")
        )
    )
    labelled = by_set.withColumn(
        "label", F.coalesce(F.col("component").cast("string").cast("binary"), "digest")
    )
    canonical_keys = labelled.groupBy("label").agg(F.min("first").alias("first"))
    canonical_keys = lookup(
        labelled.withColumnRenamed("first", "first_equal"), canonical_keys, ["label"]
    )
    assignments = lookup(
        members, canonical_keys.select("digest", "first", "first_equal"), ["digest"]
    )
    return assignments.withColumns(
        {name: F.coalesce(name, row_key) for name in ("first", "first_equal")}
    )


def _distinct_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set's ``digest``, and the distinct sets that pass the prefilter with a ``node`` id."""
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    expected_records = 2.5 * similarity.most_differences(
        2 * total_text_bytes(texts) // _BYTES_PER_WORD
    )
    fields = ["signature", "text_hash", "segments", "needed"]
    shared = records_with_shared_keys(
        texts.drop("doc_id"),
        partial(_build_prefilter_records, similarity),
        fields,
        expected_records,
    )
    candidates = (
        shared.groupBy("text_hash", "segments", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    candidates = candidates.groupBy("text_hash").agg(
        F.max(F.col("count") / F.col("segments")).alias("centrality")
    )

    schema = "doc_id bigint, text_hash bigint, centrality double, n_shingles bigint, digest binary, shingles binary"
    with_centrality = lookup(texts, broadcast_if_small(candidates), ["text_hash"])
    members = materialize(
        with_centrality.mapInArrow(partial(_summarise_sets, similarity), schema)
    )
    sets = members.filter(F.isnotnull("centrality")).groupBy("digest", "n_shingles")
    sets = sets.agg(
        F.max("centrality").alias("centrality"), F.first("shingles").alias("shingles")
    )
    return members.drop("centrality", "shingles"), materialize(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _build_inverted_index(
    sets: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of all posting lists that can yield a candidate pair, and the lists that each set probes.

    A posting list holds the sets that have a ``signature`` either as a ``whole`` segment or as a one-deletion variant.
    """
    expected_records = 2 * (sets.agg(F.sum("n_shingles")).first()[0] or 0)
    fields = ["signature", "owner", "node", "centrality", "segment", "spare_steps"]
    index_input = sets.select("node", "centrality", "shingles")
    entries = records_with_shared_keys(
        index_input, partial(_index_records, similarity), fields, expected_records
    )
    entries = materialize(entries.withColumn("whole", F.col("owner") > 0).drop("owner"))
    is_whole = F.col("whole")
    signature_stats = entries.groupBy("signature").agg(
        F.count_if(is_whole).alias("wholes"),
        F.count_if(~is_whole).alias("shortened"),
        F.max(F.when(is_whole, F.struct("centrality", "node")))["node"].alias("leader"),
    )
    signature_stats = signature_stats.filter(
        (F.col("wholes") > 0) & (F.col("wholes") + F.col("shortened") > 1)
    )
    entries = materialize(
        lookup(entries.drop("centrality"), signature_stats, ["signature"], "inner")
    )

    def make_probe(step: int, whole_list: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(whole_list).alias("whole"),
            cost.alias("cost"),
        )

    whole_probes = F.array(
        make_probe(1, True, F.col("wholes") - 1),
        make_probe(2, False, F.col("shortened")),
    )
    probe_options = F.when(is_whole, whole_probes).otherwise(
        F.array(make_probe(2, True, F.col("wholes")))
    )
    steps = entries.filter(F.col("spare_steps") > 0).repartition("node")
    steps = steps.select(
        "node", "segment", "spare_steps", "signature", F.inline(probe_options)
    )
    window = Window.partitionBy("node", "segment")
    cost1, cost2 = (
        F.sum(F.when(F.col("step") == step, F.col("cost")).otherwise(0)).over(window)
        for step in (1, 2)
    )
    # Step 2 depends on step 1, so it must never rank as cheaper. Steps without a posting list here have zero cost.
    step_costs = steps.withColumn(
        "price", F.when(F.col("step") == 1, cost1).otherwise(F.greatest(cost1, cost2))
    )
    cost_rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("price"), F.desc("step"), "segment")
    )
    selected_steps = step_costs.withColumn("dearness", cost_rank).filter(
        F.col("dearness") > F.col("spare_steps")
    )
    return entries, materialize(
        selected_steps.filter(F.col("cost") > 0).select("node", *_POSTING_LIST_KEY)
    )


def _assign_leaders(entries: DataFrame) -> DataFrame:
    """Assign each set the most frequent leader of its posting lists.

    A list's leader is the set with the highest fraction of shared segments.
    """
    return materialize(
        entries.groupBy("node").agg(
            F.mode("leader", deterministic=True).alias("leader")
        )
    )


def _build_tiles(entries: DataFrame, probes: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a tile of candidate sets for each pair of groups that share a posting list, joining at group level."""
    probe_side, index_side = (
        side.select("node", *_POSTING_LIST_KEY).join(groups, "node")
        for side in (probes, entries)
    )
    index_side = index_side.withColumnRenamed("group", "other")
    group_pairs = (
        probe_side.drop("node")
        .distinct()
        .join(index_side.drop("node").distinct(), _POSTING_LIST_KEY)
    )
    group_pairs = materialize(
        group_pairs.filter((F.col("group") != F.col("other")) | ~F.col("group.linked"))
    )
    sides = [
        side.join(group_pairs, [*_POSTING_LIST_KEY, key]).selectExpr(
            "struct(`group`, other) AS tile", "node", f"{is_probe} AS probing"
        )
        for side, key, is_probe in (
            (probe_side, "group", True),
            (index_side, "other", False),
        )
    ]
    return sides[0].union(sides[1]).distinct()


def _shingle_sets(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return distinct_per_row(
        *shingle_hashes(words.hashes, words.bounds, similarity.shingle_words)
    )


def _segment_sets(
    shingles: np.ndarray, bounds: np.ndarray, similarity: Similarity
) -> Iterator[_Segments]:
    """Segment each set for its own size band, and for the next band if that could contain a match.

    A pair is compared in the higher of its two bands. A signature is the sum of a segment's shingle hashes plus a salt
    derived from the band and segment.
    """
    sizes = np.diff(bounds)
    band_limits = similarity.band_tops()
    own_band = np.searchsorted(band_limits, sizes)
    max_match_size = 100 * sizes // similarity.percent
    for band_offset, mask in enumerate(
        (sizes > 0, max_match_size > band_limits[own_band])
    ):
        rows = np.flatnonzero(mask)
        band_limit = band_limits[own_band[rows] + band_offset]
        # Slightly exceed the pigeonhole minimum so that empty segments and shared boilerplate can be skipped.
        counts = 9 * similarity.most_differences(2 * band_limit) // 8 + 4
        segment_bounds = lengths_to_offsets(counts)
        values = shingles[concat_ranges(bounds[rows], sizes[rows])]
        local_segment = (values >> 32).view(np.int64) * np.repeat(
            counts, sizes[rows]
        ) >> 32
        segment = np.repeat(segment_bounds[:-1], sizes[rows]) + local_segment
        signatures = mix64(concat_ranges(band_limit << 30, counts))
        np.add.at(signatures, segment, values)
        max_differences = similarity.most_differences(
            sizes[rows] + np.minimum(band_limit, max_match_size[rows])
        )
        yield _Segments(
            rows,
            band_offset == 0,
            max_differences,
            segment_bounds,
            signatures,
            values,
            segment,
        )


def _build_prefilter_records(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each text's non-empty segments, with their count and the minimum number that a match must share."""
    for batch in pieces(batches):
        for segments in _segment_sets(
            *_shingle_sets(batch["text"], similarity), similarity
        ):
            non_empty = np.flatnonzero(np.bincount(segments.segment))
            set_idx = parent_indices(segments.bounds)[non_empty]
            hashes = batch["text_hash"].to_numpy()[segments.rows]
            n_segments = np.bincount(set_idx, minlength=len(segments.rows))
            min_shared = np.maximum(n_segments - segments.most_differences, 0)
            yield as_records(
                segments.signatures[non_empty],
                hashes[set_idx],
                n_segments[set_idx],
                min_shared[set_idx],
            )
            # A set that needs no shared segments must always pass, so emit a key that it shares with a dummy owner.
            exempt = np.flatnonzero(min_shared == 0)
            for owners in (hashes[exempt], ~hashes[exempt]):
                yield as_records(
                    hashes[exempt], owners, n_segments[exempt], min_shared[exempt]
                )


def _summarise_sets(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        shingles, bounds = _shingle_sets(batch["text"], similarity)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, bounds[1:-1])
        ]
        sizes = np.diff(bounds)
        output_sizes = sizes * batch["centrality"].is_valid().to_numpy(
            zero_copy_only=False
        )
        new_cols = (
            sizes,
            pa.array(digests),
            to_binary(
                shingles[concat_ranges(bounds[:-1], output_sizes)],
                lengths_to_offsets(output_sizes),
            ),
        )
        names = [*DOCUMENT_KEY, "centrality"]
        yield pa.record_batch(
            [*batch.select(names).columns, *new_cols],
            [*names, "n_shingles", "digest", "shingles"],
        )


def _index_records(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each set's segments and their one-deletion variants, with the number of steps it can skip when probing.

    Two one-deletion variants do not count as a match, so all variants use owner 0.
    """
    for batch in pieces(batches, "shingles"):
        shingles, bounds = from_binary(batch["shingles"], np.uint64)
        for segments in _segment_sets(shingles, bounds, similarity):
            nodes = batch["node"].to_numpy()[segments.rows]
            set_idx = parent_indices(segments.bounds)
            centrality = np.minimum(
                250 * batch["centrality"].to_numpy()[segments.rows], 255
            )
            required_steps = (
                similarity.most_differences(2 * np.diff(bounds)[segments.rows]) + 1
            )
            spare_steps = (
                2 * np.diff(segments.bounds) - required_steps
            ) * segments.in_own_band
            metadata = as_records(
                nodes[set_idx],
                centrality[set_idx],
                np.arange(len(set_idx)) - segments.bounds[set_idx],
                spare_steps[set_idx],
            )
            yield as_records(segments.signatures, metadata[0] + 1, *metadata)
            variants = segments.signatures[segments.segment] - segments.shingles
            yield as_records(
                variants,
                np.zeros_like(variants),
                *metadata.take(segments.segment, axis=1),
            )

"""Shard documents along a Hilbert curve, so that a filter on any clustering column can skip most files.

Each column is bucketed by quantile, the resulting grid is ordered along the curve, and the curve is split into range
partitions of equal byte size. All boundaries are exact and computed from a narrow table of keys; the documents
themselves are shuffled once, directly into their target partitions.

Null text is treated as empty, long texts are never split, other columns are preserved, and empty input writes no files.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.corpus import nested_literal, text_or_empty
from hazeline.runtime import get_fixed_partition_count, materialize, run_concurrently

LEVEL_BITS = 5
# The sort key is the Hilbert index followed by this many row-hash bits, so that a skewed grid cell can be split.
_TIE_BITS = 31


class _Cut(NamedTuple):
    part: int
    lowest: Any
    rows: int


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflected = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflected)
            axes[0] ^= low_mask * reflected | swap_mask
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> bit ^ index) & 1
    return index


def document_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so that empty documents are distributed too."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = LEVEL_BITS
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within a shard in curve order.

    ``dimensions`` are columns of any atomic type; nulls sort first. A shard's byte size differs from the mean by at
    most the largest document. For that bound, rows with the same id, text and dimensions count as one document: each
    has its own slot, but they share a shard. With fewer documents than shards, some shards are empty.
    Existing columns with any of the three output names are replaced.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= 63 - _TIE_BITS:
        raise ValueError(
            f"there must be a shard, and 1 to {63 - _TIE_BITS} bits over all dimensions"
        )
    spark = docs.sparkSession
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    annotated_df = docs.select(
        F.struct("*").alias("row"),
        document_size().alias("size"),
        F.shiftrightunsigned(
            F.xxhash64("doc_id", text_or_empty()), 64 - _TIE_BITS
        ).alias("tie"),
        *[
            F.col(name).alias(value_col)
            for name, value_col in zip(dimensions, value_cols)
        ],
    )
    keys_df = materialize(annotated_df.drop("row"))
    dimension_cuts = run_concurrently(
        spark,
        *[
            lambda c=c: _weighted_quantile_cuts(keys_df, F.col(c), F.lit(1), 1 << bits)
            for c in value_cols
        ],
    )

    @F.arrow_udf("bigint")
    def build_sort_key(coordinates: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        index = hilbert_index([axis.to_numpy() for axis in coordinates.flatten()], bits)
        return pa.array(index << _TIE_BITS | tiebreaker.to_numpy())

    coordinates = [
        _level(F.col(value_col), cuts).alias(value_col)
        for value_col, cuts in zip(value_cols, dimension_cuts)
    ]
    sort_key = build_sort_key(F.struct(*coordinates), "tie")
    partitions_per_shard = math.ceil(get_fixed_partition_count(spark) / num_shards)
    partitions = _weighted_quantile_cuts(
        keys_df, sort_key, F.col("size"), num_shards * partitions_per_shard
    )
    lower_bounds = np.array([partition.lowest for partition in partitions], np.int64)

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(lower_bounds, keys.to_numpy(), side="right") - 1, pa.int32()
        )

    partition_shards = [
        partition.part // partitions_per_shard for partition in partitions
    ]
    slot_offsets = []
    shard_row_counts = [0] * num_shards
    for shard, partition in zip(partition_shards, partitions):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += partition.rows
    keyed_df = annotated_df.select(
        "row", sort_key.alias("key"), get_partition_id(sort_key).alias("run")
    )
    row_index = F.row_number().over(Window.partitionBy("run").orderBy("key")) - 1
    added_cols = {
        "curve_index": F.shiftright("key", _TIE_BITS),
        "shard": F.get(nested_literal(partition_shards, "array<int>"), "run"),
        "slot": F.get(nested_literal(slot_offsets, "array<bigint>"), "run")
        + F.col("place"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    partitioned_df = keyed_df.repartitionById(
        max(1, len(partitions)), "run"
    ).withColumn("place", row_index)
    return partitioned_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in added_cols.items()]
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = LEVEL_BITS,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``folder`` and return the written table.

    Each shard is a partition directory whose files each cover one contiguous range of the curve, sorted by ``slot``.
    Readers skip files using the min/max statistics in the Parquet footers.
    """
    sharded_df = assign_shards(docs, dimensions, num_shards, bits)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a manifest for reader-side shard pruning: ``rows``, ``bytes``, ``min_<name>`` and ``max_<name>``."""
    min_max_cols = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum(document_size()).alias("bytes"), *min_max_cols
    )


def _weighted_quantile_cuts(
    df: DataFrame, value: Column, weight: Column, num_buckets: int
) -> list[_Cut]:
    """Split the sorted values into at most ``num_buckets`` buckets of roughly equal weight.

    Each value is assigned by the midpoint of its cumulative weight interval. The cumulative sum is computed per range
    partition and offset by the totals of earlier partitions, so no single task processes all values.
    """
    weights = df.select(value.alias("value"), weight.alias("weight")).groupBy("value")
    weights = weights.agg(F.sum("weight").alias("weight"), F.count("*").alias("rows"))
    partitioned_df = materialize(
        weights.repartitionByRange("value").withColumn("range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range").sum("weight").collect())
    if not totals:
        return []
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0) for partition_id in range(max(totals) + 1)
        ),
    ]
    running_weight = F.sum("weight").over(Window.partitionBy("range").orderBy("value"))
    midpoint = (
        F.get(nested_literal(offsets, "array<bigint>"), "range")
        + running_weight
        - F.col("weight") / 2
    )
    bucketed_df = partitioned_df.withColumn(
        "part", F.floor(midpoint / offsets[-1] * num_buckets).cast("int")
    )
    return sorted(
        _Cut(*row)
        for row in bucketed_df.groupBy("part")
        .agg(F.min("value"), F.sum("rows"))
        .collect()
    )


def _level(value: Column, cuts: Sequence[_Cut]) -> Column:
    """Find a value's bucket by binary search; null fails every comparison and falls into the first bucket."""
    if len(cuts) < 2:
        return F.lit(cuts[0].part if cuts else 0)
    mid = len(cuts) // 2
    return F.when(
        value >= F.lit(cuts[mid].lowest), _level(value, cuts[mid:])
    ).otherwise(_level(value, cuts[:mid]))

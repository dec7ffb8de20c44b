"""Exact many-to-many Jaccard similarity without materializing a row per candidate pair."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import changes, from_binary, parent_indices
from hazeline.operators.components import label_components
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, repartition_fixed

SETS_PER_SLICE = 512
SHINGLES_PER_SLICE = 1 << 19
_SHINGLES_PER_PRODUCT = 4_096


def verified_links(
    tiles: DataFrame, shingle_sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Compare each tile's ``probing`` sets with its other sets and return edges ``a`` < ``b`` with their ``jaccard``.

    ``tiles`` has columns ``tile``, ``node`` and ``probing``; ``shingle_sets`` has ``node``, ``n_shingles`` and
    ``shingles``. ``percent`` is the minimum similarity. Both sides of a large tile are split into slices, and each
    pair of slices is compared in one task. With ``spanning``, each slice pair emits only enough edges to preserve its
    connected components, and ``jaccard`` is null.
    """
    sized_df = materialize(
        tiles.join(shingle_sets.select("node", "n_shingles"), "node")
    )
    slice_fraction = F.greatest(
        F.col("n_shingles") / SHINGLES_PER_SLICE, F.lit(1 / SETS_PER_SLICE)
    )
    is_probe = F.col("probing")
    slice_counts = [
        F.ceil(F.sum(F.when(side, F.least(slice_fraction, F.lit(1)))))
        for side in (is_probe, ~is_probe)
    ]
    sliced_df = lookup(
        sized_df,
        sized_df.groupBy("tile").agg(
            slice_counts[0].alias("rows"), slice_counts[1].alias("columns")
        ),
        ["tile"],
    )

    def explode_slice_ids(count_col: str, on_this_side: Column) -> Column:
        hashed_slice = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(on_this_side, hashed_slice).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    replicated_df = (
        sliced_df.join(shingle_sets.select("node", "shingles"), "node")
        .withColumn("row", explode_slice_ids("rows", is_probe))
        .withColumn("column", explode_slice_ids("columns", ~is_probe))
        .select(
            F.xxhash64("tile", "row", "column").alias("meeting"),
            "node",
            "probing",
            "shingles",
        )
    )
    compare = partial(_compare_tile, percent, spanning)
    slice_pairs = repartition_fixed(replicated_df, "meeting").groupBy("meeting")
    return slice_pairs.applyInArrow(
        lambda table: compare(table), "a bigint, b bigint, jaccard double"
    )


def _compare_tile(percent: int, spanning: bool, table: pa.Table) -> pa.Table:
    nodes, first_indices, node_indices = np.unique(
        table["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingles, bounds = from_binary(
        table["shingles"].take(first_indices).combine_chunks(), np.uint64
    )
    is_probe = table["probing"].to_numpy()
    sizes = np.diff(bounds)
    rows = node_indices[is_probe]
    columns = node_indices[~is_probe]
    intersection = _count_intersections(shingles, bounds, rows, columns)
    union = sizes[rows, None] + sizes[columns] - intersection
    is_match = (100 * intersection >= percent * union) & (rows[:, None] != columns)
    row_indices, column_indices = np.nonzero(is_match)
    a = rows[row_indices]
    b = columns[column_indices]
    jaccard = intersection[is_match] / union[is_match]
    if spanning:
        labels = label_components(len(nodes), a, b)
        b = np.flatnonzero(labels != np.arange(len(nodes)))
        a = labels[b]
        jaccard = pa.nulls(len(b), pa.float64())
    return pa.table(
        {"a": nodes[np.minimum(a, b)], "b": nodes[np.maximum(a, b)], "jaccard": jaccard}
    )


def _count_intersections(
    shingles: np.ndarray, bounds: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices of the repeated shingles."""
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    set_indices = parent_indices(bounds)[order[is_repeated]]
    shingle_ids = np.cumsum(is_first[is_repeated]) - 1
    counts = np.zeros((len(rows), len(columns)), np.int64)
    chunk_starts = np.flatnonzero(
        changes(shingle_ids // _SHINGLES_PER_PRODUCT)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(shingle_ids)]):
        incidence = np.zeros(
            (len(bounds) - 1, shingle_ids[end - 1] - shingle_ids[start] + 1), np.float32
        )
        incidence[
            set_indices[start:end], shingle_ids[start:end] - shingle_ids[start]
        ] = 1
        counts += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return counts

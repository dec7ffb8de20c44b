"""Connected components for graphs of any diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.runtime import materialize

EDGES_PER_TASK = 250_000


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. count - 1`` with the smallest node in their component, given edges ``(src[i], dst[i])``."""
    labels = np.arange(count)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def with_component(
    nodes: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    ``nodes`` has a bigint ``node`` column, and ``links`` is an edge list with bigint endpoints ``a`` and ``b``.
    Each iteration contracts every node into its neighbour with the lowest hash, which shrinks any graph
    by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once at most ``links_per_task`` edges remain, a single task labels them. Each iteration is materialized to
    shared storage, so losing an executor costs at most the current iteration.
    """
    links = materialize(_deduplicate_edges(links))
    mappings: list[DataFrame] = []
    while links.count() > links_per_task:
        mapping = materialize(_choose_representatives(links, seed=len(mappings)))
        for endpoint in ("a", "b"):
            links = (
                links.join(mapping.toDF(endpoint, "_merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("_merged", endpoint)
            )
        links = materialize(_deduplicate_edges(links))
        mappings.append(mapping)

    components = links.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "_final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return nodes.join(materialize(components), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    normalized = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    Partial aggregation reduces the edges of high-degree nodes before the shuffle.
    """
    a_has_lower_hash = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    candidate = F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("component")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )

"""Mix sources to target weights with hash thresholds.

Each document draws a fixed pseudo-random number. A source is taken whole as often as its target allows, and once
more up to the draw at which the target is reached. That threshold comes from a histogram of words over the draws'
leading bits, of which only the boundary bucket is refined, so no document is ever sorted or shuffled. Thresholds
are nested: the mix for a budget holds the mix for every smaller one. All of it is built-in functions, and only
the table of targets, with one row per source, passes through a single task.

A document's size is its number of words, and 0 for a null text. A null source is a source like any other. Rows with
the same id and text draw the same number, and so are taken together. A source without words or without a positive
weight gets no target, and none of its rows is taken.

A document is taken whole or not at all, however long it is. Other columns play no part, and no rows give no rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.corpus import literal_table, text_or_empty
from hazeline.llm.words import WORD_PATTERN
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize

DRAW_BITS = 60
BUCKET_BITS = 12
MAX_EPOCHS = 3.0

# Adds the column ``weight`` to a table with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weigh the sources by name."""
    rows = [
        {"source": source, "weight": float(weight)}
        for source, weight in weights.items()
    ]
    fields = "source: string, weight: double"
    return lambda sources: lookup(
        sources, literal_table(sources.sparkSession, rows, fields), ["source"]
    )


def cyclic_weights(*weights: float) -> Weights:
    """Deal out the weights again and again to the sources, in order of code points and with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.withColumn(
            "weight",
            F.get(F.lit([float(weight) for weight in weights]), place % len(weights)),
        )

    return weigh


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    most_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row go into the mix, for each budget (a share of all the corpus's words).

    The sources share a budget by weight. No target exceeds ``most_epochs`` times its source's size, and the excess
    is shared among the rest. Returns ``doc_id``, ``source``, ``size``, ``budget``, ``source_size``, ``target`` and
    ``copies``.
    """
    sized = _compute_sizes_and_draws(docs, seed)
    decided = lookup(
        sized,
        _compute_thresholds(sized, weights, budgets, most_epochs),
        ["source"],
        "inner",
    )
    return decided.select(
        "doc_id",
        "source",
        "size",
        "budget",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as :func:`plan_mix` takes it."""
    thresholds = _compute_thresholds(
        _compute_sizes_and_draws(docs, seed), weights, [budget], most_epochs
    )
    decided = lookup(
        docs.select(F.struct("*").alias("row"), "source", _sampling_hash(seed)),
        thresholds,
        ["source"],
        "inner",
    )
    return decided.select(
        "row", F.explode(F.array_repeat(F.lit(True), _copy_count()))
    ).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return (F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_sizes_and_draws(docs: DataFrame, seed: int) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), _sampling_hash(seed))
    )


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], most_epochs: float
) -> DataFrame:
    """Share out each budget. Sources fill up in order of size per weight, and the others rise to a common level."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = most_epochs * F.col("source_size")
    everything = Window.partitionBy("budget")
    filling = everything.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    backwards = everything.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source")
    )
    taken_by_full = F.zeroifnull(
        F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1))
    )
    weight_of_rest = F.sum(weight).over(backwards)
    level = F.try_divide(
        F.col("budget") * F.sum("source_size").over(everything) - taken_by_full,
        weight_of_rest,
    )
    return (
        sources.withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least(cap, weight * F.zeroifnull(F.max("level").over(everything))),
        )
        .select("source", "budget", "source_size", "target")
    )


def _compute_thresholds(
    sized: DataFrame, weights: Weights, budgets: Sequence[float], most_epochs: float
) -> DataFrame:
    """Per source and budget: its target, the whole ``epochs`` in it, and the ``threshold`` for one more copy."""
    if min(budgets) < 0 or most_epochs < 0:
        raise ValueError("budgets and most_epochs cannot be negative")
    sources = weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    words = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    targets = _allocate_budgets(sources, budgets, most_epochs).withColumn(
        "wanted", words % size
    )
    targets = materialize(
        targets.withColumn(
            "epochs", F.round((words - F.col("wanted")) / size).cast("int")
        )
    )

    boundaries = targets.select(
        "source", "budget", "wanted", F.lit(0).cast("bigint").alias("prefix")
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(_refine_boundary_buckets(sized, boundaries, shift))
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    # One draw is left in each boundary bucket. It is taken if that comes nearer to the target.
    threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("words")).cast("bigint")
    found = boundaries.select("source", "budget", threshold.alias("threshold"))
    threshold = F.when(F.col("wanted") > 0, F.col("threshold")).otherwise(0)
    return materialize(
        lookup(targets, found, ["source", "budget"]).withColumn("threshold", threshold)
    )


def _refine_boundary_buckets(
    sized: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket by the next bits, and keep the part in which the ``wanted`` words run out."""
    drawn = sized.filter(F.col("size") > 0).withColumn(
        "prefix", F.shiftright("draw", shift + BUCKET_BITS)
    )
    inside = lookup(
        drawn,
        boundaries.select("source", "prefix", "budget", "wanted"),
        ["source", "prefix"],
        "inner",
    )
    histogram = inside.groupBy(
        "source", "budget", "wanted", F.shiftright("draw", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    before = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("prefix")
    ) - F.col("words")
    left = histogram.withColumn("wanted", F.col("wanted") - before)
    return left.filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))

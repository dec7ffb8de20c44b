"""Order-dependent operators that avoid sending all rows of a skewed key to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.operators.joins import lookup
from hazeline.runtime import get_fixed_partition_count, materialize

ROWS_PER_WINDOW = 5_000


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Keep the first row of each key.

    Spark plans this with a window group limit before the shuffle, so each task sends one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Keep the first row of each key, ordered by ``columns`` descending with nulls last."""
    return first_per_key(rows, keys, *[F.desc_nulls_last(name) for name in columns])


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable max, null for empty input. For a struct led by the sort key, it selects the latest row."""
    return MergeableAggregate(value, F.max, F.greatest)


def total(value: Column) -> MergeableAggregate:
    """Build a mergeable sum, 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_window: int = ROWS_PER_WINDOW,
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate in ``folds``, computed over the preceding rows with the same non-null key.

    Uses a plain window if no key has more than ``rows_per_window`` rows. Otherwise the rows are evenly
    range-partitioned and aggregated in parallel, and only one partial aggregate per key and range is merged
    across ranges. ``rows`` is read twice.
    """

    def preceding_window(partition_cols: Sequence[str], *order_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def add_running_aggregates(
        source: DataFrame,
        partition_cols: Sequence[str],
        get_prefix: Callable[[str], Column],
    ) -> DataFrame:
        window = preceding_window(partition_cols, *order)
        results = [
            agg.combine(agg.aggregate(agg.value).over(window), get_prefix(name)).alias(
                name
            )
            for name, agg in folds.items()
        ]
        return source.select(*rows.columns, *results)

    if rows.groupBy(*keys).count().filter(F.col("count") > rows_per_window).isEmpty():
        return add_running_aggregates(rows, keys, get_prefix=lambda _: F.lit(None))

    partitioned = _partition_by_range(rows, *keys, *order)
    range_keys = [*keys, "_range"]
    partials = partitioned.groupBy(range_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in folds.items()]
    )
    prefixes = {
        name: agg.aggregate(F.col(name)).over(preceding_window(keys, "_range"))
        for name, agg in folds.items()
    }
    return add_running_aggregates(
        partitioned.join(partials.withColumns(prefixes), range_keys),
        range_keys,
        get_prefix=F.col,
    )


def _partition_by_range(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``, which increases with ``order``.

    The result is materialized so that a retried task cannot see different range boundaries.
    """
    partitioned = rows.repartitionByRange(
        get_fixed_partition_count(rows.sparkSession), *order
    )
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def find_time_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    minutes: Column | int,
    end: Column,
) -> DataFrame:
    """Find gaps longer than ``minutes`` between a key's consecutive rows, or between its last row and ``end``.

    ``minutes`` must be at least 60. Rows are pre-aggregated by key and clock hour, so the time span bounds
    the size of each key's window.

    Returns:
        The keys, ``last_seen``, ``next_seen`` (null if the gap is still open) and ``gap_mins``.
    """
    hourly = rows.groupBy(*keys, times.hour_number(time_col).alias("hour")).agg(
        F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")
    )
    return (
        hourly.withColumn(
            "next_seen",
            F.lead("first_seen").over(Window.partitionBy(*keys).orderBy("hour")),
        )
        .withColumn("until", F.coalesce("next_seen", end))
        .filter(F.col("until") > times.plus_minutes("last_seen", minutes))
        .select(
            *keys,
            "last_seen",
            "next_seen",
            times.minutes_between("last_seen", "until").alias("gap_mins"),
        )
    )


def with_global_row_number(
    rows: DataFrame, output_col: str, *order: Column | str
) -> DataFrame:
    """Add a global 1-based row number in a total order, without a single-partition sort.

    The rows are range-partitioned, and the row count of each partition is collected to compute the offsets.
    """
    partitioned = _partition_by_range(rows, *order)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))),
            initial=0,
        )
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned.withColumn(
        output_col, F.lit(offsets).cast("array<bigint>")[F.col("_range")] + row_number
    ).drop("_range")


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, distinct_col: str
) -> DataFrame:
    """Count the ``rows`` per key and ``value``, and the ``distinct`` values of ``distinct_col`` per key, in one pass.

    ``value`` must never be null, because the distinct count is stored in an extra row per key with a null value.
    """
    counts = rows.groupingSets(
        [[*keys, value], [*keys, distinct_col]], *keys, value, distinct_col
    ).count()
    frequency = F.sum(F.when(F.isnotnull(value), F.col("count")))
    return materialize(
        counts.groupBy(*keys, value).agg(
            frequency.alias("rows"), F.count(distinct_col).alias("distinct")
        )
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key from a :func:`histogram`.

    Each is the value at rank ``ceil(n * percentile / 100)`` among the key's ``n`` values in ascending order.
    Unlike Spark's ``percentile``, this never holds all of a group's distinct values in memory.
    """
    counts = counts.filter(F.isnotnull(value))
    cumulative = with_preceding(counts, keys, [value], _below=total(F.col("rows")))
    with_totals = lookup(
        cumulative, counts.groupBy(*keys).agg(F.sum("rows").alias("_size")), keys
    )
    return with_totals.groupBy(*keys).agg(
        *[
            F.max(
                F.when(
                    F.col("_below") * 100 < F.col("_size") * percentile, F.col(value)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )

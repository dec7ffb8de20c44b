"""Column helpers for numbers, nulls and arrays."""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce, wraps
from operator import or_
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_P = ParamSpec("_P")

_DECIMAL_NUMBER = r"^[+-]?+\d*+\.?+\d*+(?:[eE][+-]?\d+)?+\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def reused(build: Callable[_P, Column]) -> Callable[_P, Column]:
    """Memoize an expression builder per Spark application when all arguments are column names or constants.

    Each operator requires several JVM calls, which adds up to seconds for larger expressions.
    Columns are immutable, so they are safe to share between plans.
    """
    cached_build = lru_cache(maxsize=256)(
        lambda _context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: _P.args, **kwargs: _P.kwargs) -> Column:
        if all(
            isinstance(value, str | int | float | tuple)
            for value in (*args, *kwargs.values())
        ):
            return cached_build(SparkContext._active_spark_context, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it.

    This aggregates over an empty array, which, unlike ``transform``, doesn't copy the result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. This relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


@reused
def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0.

    A value modulo infinity is the value itself if finite, and NaN otherwise. Unlike a CASE expression,
    this evaluates the value only once.
    """
    return F.nanvl(column(value) % math.inf, F.lit(None)) + 0.0


@reused
def number(text: Column | str) -> Column:
    """Parse a decimal string as a double; return null for anything else, such as 'NA' or '1d'."""
    return finite(F.regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double"))


@reused
def not_negative(value: Column | str) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places, scaling in double-precision arithmetic."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


@reused
def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a double with the same result as Spark's ``round``.

    ``round`` converts through a decimal string, so it is only used for values near a tie or of very large magnitude.
    """
    scale = float(10**decimals)
    scaled = column(value) * scale
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e11)
    return F.when(use_fast_path, F.rint(scaled) / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def last_per_key(
    items: Column, key: Sequence[str], also: Callable[[Column], Column] | None = None
) -> Column:
    """Deduplicate an array of structs, keeping the greatest per key. The ``key`` fields must come first in each struct.

    This removes duplicates within a single fetched file without a shuffle. Structs that match the
    ``also`` predicate are always kept.
    """

    def deduplicate(sorted_items: Column) -> Column:
        def should_keep(item: Column, index: Column) -> Column:
            next_item = F.get(sorted_items, index + 1)
            is_last = reduce(
                or_,
                (~item[name].eqNullSafe(next_item[name]) for name in key),
                next_item.isNull(),
            )
            return is_last | also(item) if also else is_last

        return F.filter(sorted_items, should_keep)

    return let(F.sort_array(items), deduplicate)


@reused
def value_counts(values: Column | str, always: tuple[str, ...] = ()) -> Column:
    """Map each non-null string in an array to its count. Keys in ``always`` are included even if their count is 0."""

    def build_count_map(non_null: Column) -> Column:
        labels = F.array_union(F.lit(list(always)).cast("array<string>"), non_null)
        counts = F.transform(
            labels,
            lambda label: F.size(non_null) - F.size(F.array_remove(non_null, label)),
        )
        return F.map_from_arrays(labels, counts.cast("array<bigint>"))

    return let(F.array_compact(values), build_count_map)

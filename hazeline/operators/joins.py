"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.runtime import repartition_fixed

ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 1_024
MAX_HOT_KEYS = 4_096
SIEVE_WORDS = 1 << 20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key. The join is null-safe.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a table that was
    just grouped by the same keys. Joining on a struct of the keys forces that shuffle.
    """
    join_key = F.struct(*keys)
    return rows.join(
        table.withColumn("_key", join_key).drop(*keys), join_key == F.col("_key"), how
    ).drop("_key")


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the ``rows`` whose key is in ``table``, plus a few false positives. Null keys match.

    Use this before an exact join with a much smaller table to avoid shuffling rows that cannot match. The keys are
    broadcast as a Bloom filter of at most ``SIEVE_WORDS`` words regardless of cardinality, so ``rows`` is not
    shuffled. 'left_anti' returns the remaining rows, which are guaranteed to have no match.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), F.hash(key_hash, F.lit(seed)))
        for seed in (1, 2)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        [word_index == F.col("_word"), bitmask.bitwiseAND(F.col("_bits")) == bitmask],
        how,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    *,
    left_rows_whole: bool = False,
) -> DataFrame:
    """Inner join with hot keys salted on both sides, so that each pair of salt buckets is joined independently.

    AQE detects skew by partition size in bytes, so it misses keys with a small input but a large join output,
    such as a dense grid cell. Only the ``MAX_HOT_KEYS`` keys with the most matches are salted, which bounds
    the broadcast size. All other keys are joined unsalted, so no rows are lost. Both sides are read twice.

    The result is partitioned by the keys and the added salt column ``_slice``. With ``left_rows_whole``, all matches
    of a left row share one salt value: the left side is split into more buckets and the right is only replicated.
    """
    left, right = _salt_join_inputs(left, right, keys, rows_per_slice, left_rows_whole)
    return left.join(right, [*keys, "_slice"])


def salted_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left semi join on ``keys`` and ``condition``, stopping at the first match for each left row.

    The left rows of hot keys are salted as in :func:`salted_join`. Both sides are read twice.
    """
    left, right = _salt_join_inputs(
        left, right, keys, rows_per_slice, left_rows_whole=True
    )
    right_aliases = {key: f"_right_{key}" for key in (*keys, "_slice")}
    key_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases),
        [*key_conditions, condition],
        "left_semi",
    ).drop("_slice")


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int,
    left_rows_whole: bool,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides and repartition by the keys and ``_slice``. Each matching pair shares exactly one salt value."""
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.col("_lefts")
    right_count = F.col("_rights")
    left_buckets, right_buckets = (
        F.least(F.ceil(count / rows_per_slice), F.lit(MAX_SALT_BUCKETS))
        for count in (left_count, right_count)
    )
    if left_rows_whole:
        left_buckets = F.least(
            left_count, left_buckets * right_buckets, F.lit(MAX_SALT_BUCKETS)
        )
        right_buckets = F.lit(1)
    hot_keys = F.broadcast(
        tagged_keys.groupBy(*keys)
        .agg(
            F.count_if("_left").alias("_lefts"),
            F.count_if(~F.col("_left")).alias("_rights"),
        )
        .filter(left_buckets * right_buckets > 1)
        .orderBy(F.desc(left_count.cast("double") * right_count), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, left_buckets.alias("_down"), right_buckets.alias("_across"))
    )

    def add_salt(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_bucket_counts = rows.join(hot_keys, keys, "left").fillna(
            1, [salt_col, replica_col]
        )
        bucketed = with_bucket_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), salt_col)
        )
        bucketed = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        salted = bucketed.withColumn(
            "_slice", F.col("_down") * MAX_SALT_BUCKETS + F.col("_across")
        )
        return repartition_fixed(salted.drop(salt_col, replica_col), *keys, "_slice")

    # Force a sort-merge join: a broadcast join would produce all matches in the few tasks that read the streamed side.
    return add_salt(left, "_down", "_across").hint("merge"), add_salt(
        right, "_across", "_down"
    )

"""Upsert any number of snapshots into a keyed table in one pass, as if they were merged sequentially.

A stored row is updated only when a tracked column differs. After each snapshot the stored tracked
values therefore equal that snapshot's, whether or not it caused a write. Comparing each snapshot with
the previous one thus determines every write, so a single window replaces a loop over snapshots.

A key has at most one row per snapshot, so its window partition doesn't grow with the rows that a unit sends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STORED = "stored"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def with_merge_outcomes(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Add each row's merge ``outcome`` and ``old``, the previous tracked values for its key.

    Args:
        df: The union of stored and incoming rows; at most one per key and snapshot.
        keys: The table's key columns.
        order_cols: The columns that order the snapshots; the first is null if and only if the row is a stored row.
        tracked_cols: The columns that trigger an update when they change; the comparison is null-safe.
    """
    tracked_values = F.struct(*tracked_cols)
    return df.withColumn(
        "old",
        F.lag(tracked_values).over(Window.partitionBy(*keys).orderBy(*order_cols)),
    ).withColumn(
        "outcome",
        F.when(F.isnull(order_cols[0]), STORED)
        .when(F.isnull("old"), INSERTED)
        .when(F.col("old").eqNullSafe(tracked_values), UNCHANGED)
        .otherwise(UPDATED),
    )


def versions(
    outcomes: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return every row version the table held, reusing the shuffle and sort of :func:`with_merge_outcomes`.

    ``changes`` is the running count of updates to the key. ``is_final`` marks the key's latest version.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return outcomes.filter(F.col("outcome") != UNCHANGED).withColumns(
        {
            "changes": F.count_if(F.col("outcome") == UPDATED).over(running_window),
            "is_final": F.lead("outcome").over(key_window).isNull(),
        }
    )


def in_force(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return the rows of an append-only table whose key has no tombstone with a higher ``merge_no``."""
    key_conditions = [
        df[name] == tombstones[name]
        for name in tombstones.columns
        if name != "merge_no"
    ]
    return df.join(
        tombstones,
        [*key_conditions, df["merge_no"] < tombstones["merge_no"]],
        "left_anti",
    )

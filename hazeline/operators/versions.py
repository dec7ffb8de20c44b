"""Diff consecutive versions of a list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.ordered import max_aggregate, total, with_preceding
from hazeline.sources.schemas import SNAPSHOT_ORDER


def membership_changes(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each unit that a file adds to or removes from its list.

    Args:
        versions: One row per file: the ``keys`` that identify its list, ``file_id``, ``fetched_at`` and
            the array ``members``, in which nulls and duplicates are ignored. This DataFrame is read twice.
        keys: The columns that identify a list.

    Returns:
        The keys, ``file_id``, ``fetched_at``, ``version_no`` (zero-based), ``previous_file_id``, ``unit_id``
        and ``change_type``. A list's first file has no previous file and adds all its members.
    """
    members = F.array_distinct(F.array_compact("members")).alias("members")
    versions_with_previous = with_preceding(
        versions.select(*keys, *SNAPSHOT_ORDER, members),
        keys,
        SNAPSHOT_ORDER,
        version_no=total(F.lit(1)),
        previous=max_aggregate(F.struct(*SNAPSHOT_ORDER, "members")),
    )
    new_members = F.col("members")
    old_members = F.coalesce("previous.members", F.array())

    def tag_changes(change_type: str, units: Column) -> Column:
        return F.transform(
            units,
            lambda unit: F.struct(
                unit.alias("unit_id"), F.lit(change_type).alias("change_type")
            ),
        )

    changes = F.concat(
        tag_changes("added", F.array_except(new_members, old_members)),
        tag_changes("removed", F.array_except(old_members, new_members)),
    )
    previous_file_id = F.col("previous.file_id").alias("previous_file_id")
    return versions_with_previous.select(
        *keys, *SNAPSHOT_ORDER, "version_no", previous_file_id, F.inline(changes)
    )

"""Shared helpers for file-based snapshot feeds.

Each feed's ``parse`` returns one row per file, with its ``elements`` count, validation ``verdict`` and
``accepted`` flag. An accepted file is a full snapshot of its sector and supersedes earlier ones.

Each feed's ``records`` returns one row per element, or one row with a null ``pos`` for a file with no
elements. Rejected records have a ``reason`` and their ``content``. A single pass over the records can
therefore populate the feed's table, the quarantine table and the file log.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import air, times
from hazeline.operators.ordered import greatest_per_key
from hazeline.runtime import materialize
from hazeline.sources.schemas import FILE_COLUMNS, SNAPSHOT_ORDER

QUARANTINE_COLUMNS = (*FILE_COLUMNS, "pos", "reason", "content")

# Initial number of latest files to parse per sector, and its growth factor when too few are accepted.
FIRST_TRIES, MORE_TRIES = 4, 8


def explode_items(parsed: DataFrame, array_column: str) -> DataFrame:
    """Explode an array into ``pos`` and ``item``. Every file keeps at least one row; ``opens_file`` flags its first."""
    rows = parsed.withColumn("body", F.when(~F.col("accepted"), F.col("body")))
    items = rows.select(
        "*", F.posexplode_outer(array_column).alias("pos", "item")
    ).drop(array_column)
    return items.withColumn("opens_file", F.expr("coalesce(pos, 0) = 0"))


def with_rejection_reason(
    items: DataFrame, reason: Column | None = None, content: Column | None = None
) -> DataFrame:
    """Mark :func:`explode_items` rows as rejected if their file isn't accepted or ``reason`` is non-null."""
    accepted = F.col("accepted")
    rows = items.withColumn(
        "reason", F.when(accepted, reason).otherwise(F.col("verdict"))
    )
    return rows.withColumn(
        "content", F.when(~accepted, F.col("body")).when(F.isnotnull("reason"), content)
    )


def is_accepted() -> Column:
    """True for records to load into the feed's table."""
    return F.expr("pos IS NOT NULL AND reason IS NULL")


def is_rejected() -> Column:
    """True for records to quarantine."""
    return F.isnotnull("reason")


def newest(files: DataFrame, keys: Sequence[str] = ("sector_id",)) -> DataFrame:
    """Return the latest accepted file per sector; a late-arriving file never supersedes a newer one."""
    return greatest_per_key(files.filter("accepted"), keys, *SNAPSHOT_ORDER)


def filter_by_files(rows: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter ``rows`` to those from ``selected_files``, which should be materialized so that its size is known.

    Selected files are usually recent, so filtering on their earliest fetch time prunes the scan of a large archive.
    """
    min_fetched_at = F.lit(
        selected_files.agg(F.min("fetched_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    return (
        rows.filter(F.col("fetched_at") >= min_fetched_at)
        .join(selected_files, "file_id", "left_semi")
        .select(rows.columns)
    )


def in_force(
    files: DataFrame,
    check: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = ("sector_id",),
    count: int = 1,
) -> DataFrame:
    """Return each sector's latest ``count`` files that ``check`` marks ``accepted``, without checking the whole archive.

    Files are ranked by ID and timestamp only, and just the latest batch is validated. The search continues
    through progressively larger batches of older files only for sectors with too few accepted files.
    """
    keys = list(keys)
    sort_key = F.struct(*SNAPSHOT_ORDER)
    recency_rank = F.row_number().over(
        Window.partitionBy(keys).orderBy(*map(F.desc, SNAPSHOT_ORDER))
    )
    pending = files.select(*keys, *SNAPSHOT_ORDER)
    validated = None
    total_limit = 0
    batch_size = FIRST_TRIES
    while True:
        batch = materialize(
            pending.withColumn("place", recency_rank).filter(
                F.col("place") <= batch_size
            )
        )
        validated_batch = materialize(
            check(filter_by_files(files, batch)).select(*files.columns, "accepted")
        )
        validated = (
            validated_batch if validated is None else validated.union(validated_batch)
        )
        total_limit += batch_size
        needs_more_files = (F.count_if("accepted") < count) & (
            F.count("*") == total_limit
        )
        incomplete_groups = validated.groupBy(keys).agg(
            F.min(sort_key).alias("earliest"), needs_more_files.alias("is_lacking")
        )
        incomplete_groups = incomplete_groups.filter("is_lacking")
        if incomplete_groups.isEmpty():
            ranked = validated.filter("accepted").withColumn("place", recency_rank)
            return ranked.filter(F.col("place") <= count).select(files.columns)
        pending = (
            files.select(*keys, *SNAPSHOT_ORDER)
            .join(incomplete_groups, keys)
            .filter(sort_key < F.col("earliest"))
        )
        batch_size *= MORE_TRIES


def with_aqi_and_status(
    readings: DataFrame, as_of: Column | str = "fetched_at"
) -> DataFrame:
    """Add ``aqi`` from the NowCast, and ``latency_mins`` and ``status`` relative to ``as_of``."""
    enriched = readings.withColumns(
        {
            "aqi": air.aqi("nowcast"),
            "latency_mins": times.minutes_between("utc_ts", as_of),
        }
    )
    return enriched.withColumn("status", air.latency_status("latency_mins"))

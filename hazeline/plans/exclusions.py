"""The two per-sector lists of sensors excluded from the map: plain ids and quality-check records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import lookup
from hazeline.operators.ordered import max_aggregate, with_preceding
from hazeline.operators.versions import membership_changes
from hazeline.plans import snapshots
from hazeline.runtime import materialize, with_columns_evaluated_once
from hazeline.sources import documents
from hazeline.sources.schemas import FILE_COLUMNS

ID_LIST, RECORD_LIST = "purple_air", "qc"
LISTS = (ID_LIST, RECORD_LIST)

RECORD_SCHEMA = "struct<unit_id: string, unit_type: string>"
TABLE_COLUMNS = (
    "file_id",
    "pos",
    "list_name",
    "sector_id",
    "fetched_at",
    "unit_id",
    "unit_type",
)


def parse(files: DataFrame) -> DataFrame:
    """Parse the files of both lists, adding ``entries``, ``elements``, ``verdict`` and ``accepted``.

    An empty id list clears all exclusions, whereas an empty record list is treated as a failed export.
    """
    is_id_list = F.col("list_name") == ID_LIST
    entries = F.transform(
        documents.array_elements("body"),
        lambda element: F.when(
            is_id_list,
            F.struct(
                element.alias("unit_id"), F.lit(None).cast("string").alias("unit_type")
            ),
        ).otherwise(F.from_json(element, RECORD_SCHEMA)),
    )
    return with_columns_evaluated_once(
        files.filter(F.col("list_name").isin(*LISTS)), entries=entries
    ).withColumns(
        {
            "elements": F.array_size("entries"),
            "verdict": documents.verdict("body", "entries"),
            "accepted": F.isnotnull("entries") & (is_id_list | (F.size("entries") > 0)),
        }
    )


def records(parsed: DataFrame) -> DataFrame:
    """Return one row per list element. Ids remain strings to preserve leading zeros."""
    return snapshots.with_rejection_reason(
        snapshots.explode_items(parsed, "entries").select("*", "item.*")
    )


def build_exclusion_periods(parsed: DataFrame) -> DataFrame:
    """Return each run of consecutive accepted versions that list a unit; ``listed_until`` is null while ongoing."""
    list_keys = ["list_name", "sector_id"]
    members = F.col("entries.unit_id").alias("members")
    versions = materialize(
        parsed.filter("accepted").select("list_name", *FILE_COLUMNS, members)
    )
    is_added = F.col("change_type") == "added"
    period_start = F.when(is_added, F.struct("version_no", "file_id", "fetched_at"))
    changes = materialize(membership_changes(versions, list_keys))
    changes = with_preceding(
        changes,
        [*list_keys, "unit_id"],
        ["version_no"],
        earlier_start=max_aggregate(period_start),
    )
    periods = changes.groupBy(
        *list_keys, "unit_id", F.coalesce(period_start, "earlier_start").alias("start")
    ).agg(F.max(F.when(~is_added, F.struct("version_no", "fetched_at"))).alias("end"))
    return lookup(periods, versions.groupBy(*list_keys).count(), list_keys).select(
        *list_keys,
        "unit_id",
        F.col("start.file_id").alias("first_file_id"),
        F.col("start.fetched_at").alias("listed_from"),
        F.col("end.fetched_at").alias("listed_until"),
        (F.coalesce("end.version_no", "count") - F.col("start.version_no")).alias(
            "versions"
        ),
    )

"""Upsert reading snapshots into five history tables and audit the resulting changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.functions.geometry import point
from hazeline.functions.values import round_half_up
from hazeline.operators import upsert
from hazeline.operators.joins import lookup, prefilter_by_keys
from hazeline.plans import monitors, sensors
from hazeline.runtime import (
    repartition_by_row_count,
    materialize,
    with_columns_evaluated_once,
)
from hazeline.sources.schemas import SNAPSHOT_ORDER

KEY = ("unit_id", "utc_ts", "source")
TRACKED = ("raw_pm25", "nowcast", "status")

REJECTED = "refused"
OUTCOMES = (upsert.STORED, upsert.INSERTED, upsert.UPDATED, upsert.UNCHANGED, REJECTED)

# Maximum number of tasks that merge and write one day's rows, which caps the file count per day.
SLICES_PER_DAY = 4_096
# Up to this row count, an extra full shuffle is faster than finding the duplicate keys first.
FEW_ROWS = 1_000_000

_MEASUREMENT_COLUMNS = ("latitude", "longitude", "timezone", "raw_pm25", "nowcast")
_AGENCY_COLUMNS = (
    "deployment_type",
    "device_type",
    "instrument",
    "aqsid",
    "full_aqsid",
)
_VERSION_KEY = (*KEY, *SNAPSHOT_ORDER)

# Including the reason gives rejected rows separate merge keys, so they affect no other rows. The key hash comes
# first so that sorting rarely has to compare the remaining columns.
_MERGE_KEY = ("key_hash", "slice", *KEY, "reason")

CHANGE_LOG_COLUMNS = (
    *("source", "unit_id", "utc_ts", "change_no", "changed_at"),
    *(f"{side}_{name}" for name in TRACKED for side in ("old", "new")),
)
REJECTION_COLUMNS = (*_VERSION_KEY, "reason")


@dataclass(frozen=True)
class Source:
    """Definition of a history table: its input feeds, row filter and source-specific columns."""

    name: str
    feeds: tuple[str, ...]
    details: tuple[str, ...]
    condition: str = "true"
    takes_outlier_codes: bool = False

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns written by a merge."""
        return (*_MEASUREMENT_COLUMNS, "site_name", *self.details, "status")

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns exposed to readers of the history table."""
        return (
            "unit_id",
            "utc_ts",
            *_MEASUREMENT_COLUMNS,
            "aqi",
            "site_name",
            *self.details,
            "status",
            "created_at",
        )


PURPLE_AIR = Source(
    "purple_air",
    (sensors.FEED,),
    ("corrected_pm25", "latency_mins"),
    takes_outlier_codes=True,
)
PERMANENT = Source(
    "permanent_monitors",
    ("airnow",),
    (*_AGENCY_COLUMNS, "latency_mins"),
    "deployment_type != 'Temporary' AND device_type != 'Sensor'",
)
AIRNOW_SENSORS = Source(
    "airnow_sensors",
    ("airnow",),
    (*_AGENCY_COLUMNS, "provider", "latency_mins"),
    "deployment_type != 'Temporary' AND device_type = 'Sensor'",
    takes_outlier_codes=True,
)
CLARITY = Source(
    "clarity_sensors", ("clarity",), ("latency_mins",), takes_outlier_codes=True
)
MOBILE = Source(
    "mobile_monitors",
    monitors.MOBILE_FEEDS,
    ("deployment_type", "aqsid", "full_aqsid", "provider"),
)
SOURCES = (PURPLE_AIR, PERMANENT, AIRNOW_SENSORS, CLARITY, MOBILE)
MONITOR_SOURCES = SOURCES[1:]


def stage_sensor_readings(
    readings: DataFrame, outliers: DataFrame, names: DataFrame
) -> DataFrame:
    """Stage low-cost sensor readings for the merge, looking up site names in the display name list."""
    site_names = _group_by_unit(names).agg(
        F.min("location_name").alias("site_name"),
        F.count_distinct(F.struct("location_name")).alias("variants"),
    )
    rows = readings.withColumns(
        {
            "feed": F.lit(sensors.FEED),
            "file_id": F.lit(None).cast("bigint"),
            "unit_id": F.col("unit_id").cast("string"),
        }
    )
    return _stage_readings(
        lookup(rows, site_names, ["unit_id"]).fillna(1, "variants"),
        [PURPLE_AIR],
        outliers,
    )


def stage_monitor_readings(
    readings: DataFrame,
    outliers: DataFrame | None,
    sources: Sequence[Source] = MONITOR_SOURCES,
) -> DataFrame:
    """Stage the monitor readings that match one of ``sources``. ``readings`` must have a ``feed`` column."""
    provider = F.when(F.col("feed") == "airnow", "AirNow").otherwise(F.upper("feed"))
    rows = readings.withColumns(
        {"provider": provider, "variants": F.lit(1).cast("bigint")}
    )
    return _stage_readings(rows, sources, outliers)


def _group_by_unit(overrides: DataFrame) -> GroupedData:
    return overrides.filter(F.isnotnull("unit_id")).groupBy("unit_id")


def _stage_readings(
    rows: DataFrame, sources: Sequence[Source], outliers: DataFrame | None
) -> DataFrame:
    """Tag each row with its source and select the columns that source stores.

    If the override lists give a unit several names or statuses, each of its rows has several variants.
    These are only counted here, in ``variants``, to limit fan-out to rows passed to :func:`expand_override_variants`.
    """
    source_name = F.coalesce(
        *[
            F.when(F.col("feed").isin(*s.feeds) & F.expr(s.condition), s.name)
            for s in sources
        ]
    )
    rows = rows.withColumn("source", source_name).filter(F.isnotnull("source"))
    if outlier_sources := [
        source.name for source in sources if source.takes_outlier_codes
    ]:
        rows = _with_outlier_codes(
            rows, outliers, F.col("source").isin(outlier_sources)
        )
    rows = rows.withColumns(
        {name: round_half_up(name, 5) for name in ("latitude", "longitude")}
    )

    def null_unless_stored(name: str) -> Column | str:
        excluded_sources = [
            source.name for source in sources if name not in source.values
        ]
        return (
            F.when(~F.col("source").isin(excluded_sources), F.col(name)).alias(name)
            if excluded_sources
            else name
        )

    value_columns = dict.fromkeys(name for source in sources for name in source.values)
    return rows.select(
        *_VERSION_KEY, "variants", *map(null_unless_stored, value_columns)
    )


def _with_outlier_codes(
    rows: DataFrame, outliers: DataFrame, condition: Column
) -> DataFrame:
    """Override each unit's status with its fault code where ``condition`` holds, ignoring codes of 0 or null."""
    fault_code = F.nullif("unit_status", F.lit(0))
    codes_by_unit = _group_by_unit(outliers).agg(
        F.max(fault_code).alias("code"),
        F.count_distinct(fault_code).alias("codes"),
        F.bool_or(fault_code.isNull()).alias("also_fine"),
        F.collect_set(F.when(air.is_trusted(fault_code), fault_code)).alias(
            "codes_like_a_status"
        ),
    )
    is_flagged = condition & (F.col("codes") > 0)
    has_original_variant = F.col("also_fine") & ~F.array_contains(
        "codes_like_a_status", F.col("status")
    )
    return lookup(rows, codes_by_unit, ["unit_id"]).withColumns(
        {
            "status": F.when(is_flagged, F.col("code")).otherwise(F.col("status")),
            "variants": F.col("variants")
            * F.when(
                is_flagged, F.col("codes") + has_original_variant.cast("int")
            ).otherwise(1),
        }
    )


def _rejection_reason(has_conflict: Column) -> Column:
    return F.when(F.isnull("unit_id"), "no_unit").when(has_conflict, "conflict")


def _slice(key_hash: Column) -> Column:
    return F.unix_date(times.day("utc_ts")).cast("bigint") * SLICES_PER_DAY + F.pmod(
        key_hash, F.lit(SLICES_PER_DAY)
    )


def _value_columns(incoming: DataFrame) -> list[str]:
    return [
        name for name in incoming.columns if name not in (*_VERSION_KEY, "variants")
    ]


def _spread(values: Column | str | None = None) -> Column:
    """Return a partitioning hash shared by a unit's readings that are a whole number of hours apart.

    Each hash covers at most 24 keys per day, which avoids skew from a unit that reports very frequently.
    """
    unit = (
        F.col("unit_id") if values is None else F.coalesce("unit_id", F.to_json(values))
    )
    return F.xxhash64(unit, F.minute("utc_ts"), F.extract(F.lit("SECOND"), "utc_ts"))


def _key_hash() -> Column:
    """Return a hash that sorts keys by unit, so a file stores each name and location once at any unit cardinality."""
    return F.shiftleft(F.xxhash64("unit_id"), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("utc_ts"), 32)
    )


def offers(incoming: DataFrame) -> DataFrame:
    """Deduplicate to one merge candidate per key and snapshot, using map-side aggregation to handle hot keys.

    Keys that the merge must reject get a ``reason``. Rows with a null unit ID are hashed by their values
    to avoid skew on the null key. ``slice`` distributes each day's keys across buckets.
    """
    grouped = (
        with_columns_evaluated_once(incoming, values=F.struct(_value_columns(incoming)))
        .groupBy(_spread("values").alias("spread"), *_VERSION_KEY)
        .agg(
            F.min("values").alias("lowest"),
            F.max("values").alias("highest"),
            F.max("variants").alias("variants"),
        )
    )
    reason = _rejection_reason(F.expr("lowest != highest OR variants > 1"))
    return grouped.select(
        _slice(F.col("spread")).alias("slice"),
        *_VERSION_KEY,
        "lowest.*",
        reason.alias("reason"),
    )


def find_rejected_rows(incoming: DataFrame) -> DataFrame:
    """Return the distinct rows for keys that a merge must reject, with their ``reason``. Scans ``incoming`` twice.

    Only key columns are shuffled to find duplicate keys; full rows are then compared for those keys only.
    """

    def find_rejected_keys(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*_VERSION_KEY)
            .agg(_rejection_reason(F.sum("variants") > 1).alias("reason"))
            .filter(F.isnotnull("reason"))
        )

    candidates = materialize(
        lookup(
            incoming,
            materialize(find_rejected_keys(incoming)),
            _VERSION_KEY,
            "left_semi",
        ).distinct()
    )
    return lookup(candidates, find_rejected_keys(candidates), _VERSION_KEY, "inner")


def get_rows_for_rejected_keys(
    incoming: DataFrame, rejected_keys: DataFrame
) -> DataFrame:
    """Return rejected rows like :func:`find_rejected_rows`, using keys that a merge has already rejected."""
    rejected_rows = lookup(
        prefilter_by_keys(incoming, rejected_keys, _VERSION_KEY),
        rejected_keys.select(*_VERSION_KEY),
        _VERSION_KEY,
        "left_semi",
    )
    return rejected_rows.withColumn("reason", _rejection_reason(F.lit(True)))


def expand_override_variants(
    rejected_rows: DataFrame, outliers: DataFrame | None, names: DataFrame | None
) -> DataFrame:
    """Expand each rejected row to one row per name and status assigned by the override lists."""
    rows = rejected_rows.drop("variants").distinct()
    if names is not None:
        name_overrides = (
            names.dropna(subset="unit_id")
            .distinct()
            .withColumn("source", F.lit(PURPLE_AIR.name))
        )
        site_name = F.when(
            F.col("source") == PURPLE_AIR.name, F.col("location_name")
        ).otherwise(F.col("site_name"))
        rows = lookup(rows, name_overrides, ["source", "unit_id"]).withColumn(
            "site_name", site_name
        )
    if outliers is not None:
        uses_outlier_codes = F.col("source").isin(
            [source.name for source in SOURCES if source.takes_outlier_codes]
        )
        status = F.coalesce(
            F.nullif("unit_status", F.lit(0)), air.latency_status("latency_mins")
        )
        rows = lookup(rows, outliers.dropna(subset="unit_id").distinct(), ["unit_id"])
        rows = rows.withColumn(
            "status", F.when(uses_outlier_codes, status).otherwise(F.col("status"))
        )
    return rows.drop("location_name", "unit_status").distinct()


def to_quarantine_records(variants: DataFrame) -> DataFrame:
    """Serialize :func:`expand_override_variants` values to JSON in ``content``, so all sources share one schema."""
    value_columns = [
        name
        for name in variants.columns
        if name not in (*REJECTION_COLUMNS, "created_at")
    ]
    return variants.select(
        *REJECTION_COLUMNS, F.to_json(F.struct(value_columns)).alias("content")
    )


def summarize_rejected_keys(variants: DataFrame) -> DataFrame:
    """Count the variants from :func:`expand_override_variants` per key and snapshot."""
    grouped = variants.groupBy("source", *SNAPSHOT_ORDER, "unit_id", "utc_ts", "reason")
    return grouped.agg(F.count("*").alias("variants"))


def replay_merges(inputs: DataFrame) -> DataFrame:
    """Run :func:`compute_merge_outcomes` on all incoming and stored (null ``fetched_at``) rows for a set of keys.

    Most rows are unique per key and snapshot and need no deduplication. Only hashes are shuffled to find the
    duplicates. ``inputs`` is scanned several times, so it should be a persisted table.
    """
    is_stored = F.isnull("fetched_at")
    row_count = inputs.count()
    incoming = inputs.filter(~is_stored).drop("created_at")
    if row_count <= FEW_ROWS:
        return compute_merge_outcomes(inputs.filter(is_stored), offers(incoming))
    hashed = incoming.withColumn("offer", F.xxhash64(*_VERSION_KEY))
    duplicate_hashes = materialize(
        repartition_by_row_count(hashed, row_count, "offer")
        .groupBy("offer")
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_rows, unique_rows = (
        prefilter_by_keys(hashed, duplicate_hashes, ["offer"], how).drop("offer")
        for how in ("left_semi", "left_anti")
    )
    merge_columns = {
        "slice": _slice(_spread(F.struct(_value_columns(incoming)))),
        "reason": _rejection_reason(F.col("variants") > 1),
    }
    candidates = offers(duplicate_rows).unionByName(
        unique_rows.withColumns(merge_columns).drop("variants")
    )
    return compute_merge_outcomes(inputs.filter(is_stored), candidates, row_count)


def compute_merge_outcomes(
    stored: DataFrame, candidates: DataFrame, count: int = 0
) -> DataFrame:
    """Label stored rows and :func:`offers` rows with one of :data:`OUTCOMES`. The row ``count`` sizes partitions."""
    stored = stored.withColumn("slice", _slice(_spread()))
    shared_columns = [
        name
        for name in dict.fromkeys([*candidates.columns, "created_at"])
        if name in stored.columns
    ]
    rows = repartition_by_row_count(
        stored.select(*shared_columns).unionByName(
            candidates, allowMissingColumns=True
        ),
        count,
        "slice",
    )
    rows = rows.withColumns(
        {"key_hash": _key_hash(), "created_at": F.coalesce("fetched_at", "created_at")}
    )
    merged = upsert.with_merge_outcomes(rows, _MERGE_KEY, SNAPSHOT_ORDER, TRACKED)
    return merged.withColumn(
        "outcome", F.when(F.isnull("reason"), F.col("outcome")).otherwise(REJECTED)
    )


def versions(outcomes: DataFrame) -> DataFrame:
    """Drop 'unchanged' rows from :func:`compute_merge_outcomes` and add the history and change log columns."""
    return upsert.versions(outcomes, _MERGE_KEY, SNAPSHOT_ORDER).withColumns(
        {
            "is_final": F.col("is_final") & F.isnull("reason"),
            "aqi": air.aqi("nowcast"),
            "change_no": F.col("changes").cast("int"),
            "changed_at": F.col("fetched_at"),
            **{f"old_{name}": F.col(f"old.{name}") for name in TRACKED},
            **{f"new_{name}": F.col(name) for name in TRACKED},
        }
    )


def is_update() -> Column:
    """Return a predicate matching the :func:`versions` that updated an existing row."""
    return F.col("outcome") == upsert.UPDATED


def summarize_merge_counts(merges: DataFrame) -> DataFrame:
    """Sum the per-merge :data:`OUTCOMES` counts by source."""
    run_order = F.array_position(
        F.lit([source.name for source in SOURCES]), F.col("source")
    ).cast("int")
    stored, inserted, updated, unchanged = (F.sum(outcome) for outcome in OUTCOMES[:4])
    return merges.groupBy("source", run_order.alias("run_order")).agg(
        stored.alias("stored_rows"),
        inserted.alias("inserted"),
        updated.alias("updated"),
        unchanged.alias("unchanged"),
        (inserted + updated).alias("rows_affected"),
        (stored + inserted).alias("final_rows"),
    )


def classify_repairs(keys: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each key's row before and after a merge and classify it as 'inserted', 'corrected' or 'unchanged'."""
    compared_columns, keys = (*TRACKED, "created_at", "changes"), materialize(keys)
    before, after = (prefilter_by_keys(rows, keys, KEY) for rows in (before, after))
    old, new = (
        rows.select(*KEY, F.struct(*compared_columns).alias(side))
        for rows, side in ((before, "old"), (after, "new"))
    )
    is_unchanged = F.col("old").eqNullSafe(F.col("new"))
    outcome = (
        F.when(F.isnull("old"), upsert.INSERTED)
        .when(is_unchanged, upsert.UNCHANGED)
        .otherwise("corrected")
    )
    diff_columns = [
        column
        for name in compared_columns
        for column in (F.col(f"old.{name}").alias(f"old_{name}"), f"new.{name}")
    ]
    joined = keys.join(new, list(KEY)).join(old, list(KEY), "left")
    return joined.select(
        "source", "unit_id", "utc_ts", outcome.alias("outcome"), *diff_columns
    )


def get_state_as_of(outcomes: DataFrame, clock: datetime) -> DataFrame:
    """Return each key's state as of ``clock`` and its number of subsequent changes."""
    is_later = F.coalesce(
        F.col("fetched_at") > times.timestamp_literal(clock), F.lit(False)
    )
    version_window = Window.partitionBy(*_MERGE_KEY).orderBy(*SNAPSHOT_ORDER)
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        outcomes.filter(~F.col("outcome").isin(upsert.UNCHANGED, REJECTED))
        .withColumns(
            {
                "in_force": ~is_later
                & F.lead(is_later, default=True).over(version_window),
                "later_changes": F.count_if(is_later).over(unbounded_window),
            }
        )
        .filter("in_force")
        .select("source", "unit_id", "utc_ts", *TRACKED, "created_at", "later_changes")
    )


def summarize_revisions(outcomes: DataFrame) -> DataFrame:
    """Summarize revisions per unit: counts by changed column, largest raw PM2.5 change and longest delay."""
    raw_changed, nowcast_changed, status_changed = (
        ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in TRACKED
    )
    changes = versions(outcomes.filter(is_update()))
    return changes.groupBy("source", "unit_id").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("change_no") == 1).alias("readings_changed"),
        F.count_if(raw_changed).alias("raw_changes"),
        F.count_if(nowcast_changed).alias("nowcast_changes"),
        F.count_if(status_changed).alias("status_changes"),
        F.count_if(~raw_changed & ~nowcast_changed).alias("status_only"),
        F.max(F.abs(F.col("new_raw_pm25") - F.col("old_raw_pm25"))).alias(
            "max_raw_shift"
        ),
        F.max(times.minutes_between("utc_ts", "changed_at")).alias("max_delay_mins"),
    )


def with_local_time(history: DataFrame) -> DataFrame:
    """Add ``local_ts``, its UTC offset ``offset_mins``, and the ``point`` geometry used by the map tables."""
    return history.withColumn(
        "local_ts", times.local_time(history.sparkSession, "utc_ts", "timezone")
    ).withColumns(
        {
            "offset_mins": times.minutes_between("utc_ts", "local_ts").cast("int"),
            "point": F.when(sphere.is_located(), point("longitude", "latitude")),
        }
    )

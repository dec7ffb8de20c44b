"""Parsing and retention policy for smoke plumes derived from satellite imagery.

Satellites can't detect smoke at night, so an empty file doesn't mean clear skies. A sector's plumes are
retained until a file with new plumes replaces them, or until the retention period expires.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import geometry, times
from hazeline.functions.text import DENSITY_CLASSES, density_class
from hazeline.functions.values import last_per_key, reused, value_counts
from hazeline.operators.ordered import max_aggregate, with_preceding
from hazeline.plans import snapshots
from hazeline.runtime import materialize, run_concurrently, with_columns_evaluated_once
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources import documents
from hazeline.sources.schemas import FILE_COLUMNS, SNAPSHOT_ORDER

FEATURE_SCHEMA = "struct<geometry: struct<type: string, coordinates: string>, properties: map<string, string>>"

ACTIONS = REPLACED, RETAINED, CLEARED, EMPTY, FAILED = (
    "replaced",
    "retained",
    "cleared",
    "empty",
    "failed",
)

_TIME_RANGE_COLUMNS = ("start_utc_min", "start_utc_max", "end_utc_min", "end_utc_max")
_COUNT_COLUMNS = ("counts_by_density", "counts_by_satellite")
_AUDIT_COLUMNS = (
    "sha256_hash",
    "content_length",
    "source_last_modified",
    "archived_geojson_key",
)
_EXTENT_COLUMNS = ("start_utc", "end_utc", "geom")

PLUME_COLUMNS = (
    "file_id",
    "pos",
    "sector_id",
    "fetched_at",
    "satellite",
    "density",
    "density_class",
    *_EXTENT_COLUMNS,
)
DISPLAY_COLUMNS = (
    "sector_id",
    "file_id",
    "pos",
    "satellite",
    "density",
    *_EXTENT_COLUMNS,
)
SUMMARY_COLUMNS = (
    *FILE_COLUMNS,
    "verdict",
    "accepted",
    "plume_count",
    *_TIME_RANGE_COLUMNS,
    *_COUNT_COLUMNS,
    *_AUDIT_COLUMNS,
)


def parse(files: DataFrame) -> DataFrame:
    """Parse each file, adding its deduplicated ``plumes``, validation ``verdict`` and ``accepted`` flag.

    A single feature with an unparseable timestamp or unusable geometry marks the whole file 'faulty',
    because a partial smoke map is more misleading than a stale one.
    """
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(files, listed=_parse_plumes()),
        plumes=_deduplicate_if_all_valid(),
    )
    is_faulty = F.isnotnull("listed") & F.isnull("plumes")
    verdict = F.when(is_faulty, "faulty").otherwise(documents.verdict("body", "listed"))
    return parsed.withColumns(
        {"verdict": verdict, "accepted": F.isnotnull("plumes")}
    ).drop("listed")


@reused
def _parse_plumes() -> Column:
    def parse_feature(feature: Column, pos: Column) -> Column:
        properties = feature["properties"]
        raw_geom = feature["geometry"]
        geom = geometry.from_geojson(raw_geom["type"], raw_geom["coordinates"])
        density = properties["Density"]
        return F.struct(
            raw_geom["type"].alias("kind"),
            geom.alias("geom"),
            (-pos).alias("precedence"),
            pos.alias("pos"),
            properties["Satellite"].alias("satellite"),
            density.alias("density"),
            density_class(
                density, documents.get_double_property(properties, "Density")
            ).alias("density_class"),
            times.parse_plume_time(properties["Start"]).alias("start_utc"),
            times.parse_plume_time(properties["End"]).alias("end_utc"),
        )

    return F.transform(
        documents.features(
            "body", FEATURE_SCHEMA, ("Density", "Satellite"), optional=True
        ),
        parse_feature,
    )


@reused
def _deduplicate_if_all_valid() -> Column:
    def is_valid(plume: Column) -> Column:
        return (
            plume["start_utc"].isNotNull()
            & plume["end_utc"].isNotNull()
            & geometry.is_usable(plume["geom"])
        )

    return F.when(
        F.forall("listed", is_valid), last_per_key(F.col("listed"), ["kind", "geom"])
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode each accepted file into one row per distinct geometry, taken from its first occurrence."""
    item_fields = [
        f"item.{name}"
        for name in ("pos", "satellite", "density", "density_class", *_EXTENT_COLUMNS)
    ]
    return snapshots.with_rejection_reason(
        snapshots.explode_items(parsed, "plumes").drop("pos").select("*", *item_fields)
    )


def plumes(files: DataFrame) -> DataFrame:
    """Parse ``files`` and return one row per plume."""
    return records(parse(files)).filter(F.isnotnull("pos")).select(*PLUME_COLUMNS)


def _with_audit(files: DataFrame, settings: Settings) -> DataFrame:
    return files.withColumns(
        {
            "sha256_hash": F.sha2("body", 256),
            "content_length": F.octet_length("body").cast("bigint"),
            "source_last_modified": times.iso_text("last_modified"),
            "archived_geojson_key": times.dated_key(
                "fetched_at", settings.payload_prefix, "smoke", "geojson"
            ),
        }
    )


def extract_payloads(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return well-formed payloads with their checksum, size and dated archive key, even if features are invalid."""
    is_well_formed = documents.features(
        "body", documents.MINIMAL_FEATURE_SCHEMA, optional=True
    ).isNotNull()
    well_formed = with_columns_evaluated_once(files, is_unbroken=is_well_formed).filter(
        "is_unbroken"
    )
    return _with_audit(well_formed, settings).select(
        *FILE_COLUMNS, *_AUDIT_COLUMNS, "body"
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """List archived :func:`extract_payloads` rows, flagging those identical to the sector's previous payload."""
    with_previous = with_preceding(
        payloads.drop("body"),
        ["sector_id"],
        SNAPSHOT_ORDER,
        before=max_aggregate(F.struct(*SNAPSHOT_ORDER, "sha256_hash")),
    )
    is_unchanged = F.col("sha256_hash").eqNullSafe(F.col("before.sha256_hash"))
    return with_previous.withColumn("unchanged", is_unchanged).drop(
        "fetched_at", "before"
    )


def _plume_count_exprs() -> dict[str, Column]:
    return {
        "density": value_counts("plumes.density_class", tuple(DENSITY_CLASSES)),
        "satellite": value_counts("plumes.satellite"),
    }


def with_summary(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add :data:`SUMMARY_COLUMNS`, the only per-file inputs to retention decisions, status documents and metrics."""
    time_bounds = [
        agg_fn(f"plumes.{name}")
        for name in ("start_utc", "end_utc")
        for agg_fn in (F.array_min, F.array_max)
    ]
    return _with_audit(parsed, settings).withColumns(
        {
            "plume_count": F.array_size("plumes").cast("bigint"),
            **dict(zip(_TIME_RANGE_COLUMNS, time_bounds)),
            **dict(zip(_COUNT_COLUMNS, _plume_count_exprs().values())),
        }
    )


def plume_counts(files: DataFrame) -> DataFrame:
    """Count each accepted file's plumes by dimension and label; the three density classes appear even when zero."""
    counts = F.create_map(
        *[
            arg
            for dimension, count in _plume_count_exprs().items()
            for arg in (F.lit(dimension), count)
        ]
    )
    dimensions = parse(files).select(
        "file_id", F.explode(counts).alias("dimension", "counts")
    )
    return dimensions.select(
        "file_id", "dimension", F.explode("counts").alias("label", "plumes")
    )


def replay_archive(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply :func:`compute_runs` to a whole archive, starting from empty tables."""
    summaries = materialize(
        with_summary(parse(files), settings).select(*SUMMARY_COLUMNS)
    )
    return compute_runs(summaries, settings.smoke_retention_hours)


def compute_runs(
    files: DataFrame, retention_hours: float = DEFAULTS.smoke_retention_hours
) -> DataFrame:
    """Add each run's action and the resulting state of its sector's table to the file summaries.

    No sequential replay is needed. Plume age increases monotonically, so the table is non-empty before a run
    if and only if the sector's latest plumes had not expired as of its latest empty file.
    """
    has_plumes = F.col("plume_count") > 0
    with_history = with_preceding(
        files,
        ["sector_id"],
        SNAPSHOT_ORDER,
        last_filled=max_aggregate(
            F.when(has_plumes, F.struct(*SNAPSHOT_ORDER, "plume_count", "end_utc_max"))
        ),
        last_empty=max_aggregate(F.when(~has_plumes, F.struct(*SNAPSHOT_ORDER))),
    )

    def age_hours(as_of: str) -> Column:
        seconds = times.seconds_between("last_filled.end_utc_max", as_of).cast("double")
        return F.greatest(F.rint(seconds / 36), F.lit(0.0)) / 100 + 0.0

    has_newer_empty_file = F.col("last_empty") > F.struct(
        "last_filled.fetched_at", "last_filled.file_id"
    )
    table_was_empty = F.isnull("last_filled") | (
        has_newer_empty_file & (age_hours("last_empty.fetched_at") > retention_hours)
    )
    runs = with_history.withColumn("age", age_hours("fetched_at")).withColumn(
        "action",
        F.when(~F.col("accepted"), FAILED)
        .when(has_plumes, REPLACED)
        .when(table_was_empty, EMPTY)
        .when(F.col("age") <= retention_hours, RETAINED)
        .otherwise(CLEARED),
    )
    action = F.col("action")

    def value_after_run(name: str) -> Column:
        return (
            F.when(action == REPLACED, F.col(name))
            .when((action == CLEARED) | table_was_empty, None)
            .otherwise(F.col("last_filled")[name])
        )

    return runs.select(
        *files.columns,
        "action",
        F.when(action == REPLACED, 0.0)
        .when(action.isin(RETAINED, CLEARED), F.col("age"))
        .alias("staleness_hours"),
        value_after_run("file_id").alias("table_file_id"),
        F.coalesce(value_after_run("plume_count"), F.lit(0)).alias("table_rows"),
        value_after_run("end_utc_max").alias("last_scan"),
    )


def get_lookback_files(
    new_files: DataFrame, recent_runs: DataFrame, all_runs: DataFrame
) -> DataFrame:
    """Return the earlier file summaries that :func:`compute_runs` needs to process ``new_files``.

    A sector's latest two non-empty and latest two empty files are enough, and also reproduce its last
    action. Its full history is needed only when a late-arriving file predates one of those.
    """
    latest_first = Window.partitionBy("sector_id", F.col("plume_count") > 0).orderBy(
        *map(F.desc, SNAPSHOT_ORDER)
    )
    latest_runs = (
        recent_runs.filter("accepted")
        .withColumn("place", F.row_number().over(latest_first))
        .filter("place <= 2")
    )
    sort_key = F.struct(*SNAPSHOT_ORDER)
    late_sectors = (
        new_files.groupBy("sector_id")
        .agg(F.min(sort_key).alias("first_new"))
        .join(
            latest_runs.groupBy("sector_id").agg(F.max(sort_key).alias("last_known")),
            "sector_id",
        )
        .filter("first_new < last_known")
    )
    lookback_dfs = latest_runs.join(
        late_sectors, "sector_id", "left_anti"
    ), all_runs.join(late_sectors, "sector_id", "left_semi")
    return DataFrame.union(*[df.select(*SUMMARY_COLUMNS) for df in lookback_dfs])


def get_sector_states(all_runs: DataFrame) -> DataFrame:
    """Return each sector's latest state and run counts per action from :func:`compute_runs` output."""
    latest_run = F.max(
        F.struct(*SNAPSHOT_ORDER, "action", "table_file_id", "table_rows", "last_scan")
    )
    return all_runs.groupBy("sector_id").agg(
        latest_run["file_id"].alias("last_file_id"),
        latest_run["action"].alias("last_action"),
        *[
            latest_run[name].alias(name)
            for name in ("table_file_id", "table_rows", "last_scan")
        ],
        *[
            F.count_if(F.col("action") == action).alias(f"{action}_runs")
            for action in ACTIONS
        ],
    )


def filter_to_active_files(rows: DataFrame, all_runs: DataFrame) -> DataFrame:
    """Filter ``rows`` to the file that is active after each sector's latest run, adding an ``is_fallback`` flag."""
    active_files = snapshots.newest(all_runs).select(
        "table_file_id", (F.col("action") != REPLACED).alias("is_fallback")
    )
    return rows.join(active_files, F.col("file_id") == F.col("table_file_id")).drop(
        "table_file_id"
    )


def get_latest_successful_runs(
    files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sector's latest successful run without parsing the whole archive."""
    return snapshots.newest(_replay_recent_runs(files, settings)[1])


def get_current_plumes(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the plumes displayed after each sector's latest file without parsing the whole archive."""
    parsed, runs = _replay_recent_runs(files, settings)
    return filter_to_active_files(
        records(parsed).filter(snapshots.is_accepted()).select(*PLUME_COLUMNS), runs
    )


def _replay_recent_runs(
    files: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Parse and replay each sector's latest non-empty and latest two accepted files, which determine its last run."""

    def parse_requiring_plumes(candidates: DataFrame) -> DataFrame:
        return parse(candidates).withColumn("accepted", F.col("verdict") == "ok")

    searches = partial(snapshots.in_force, files, parse, count=2), partial(
        snapshots.in_force, files, parse_requiring_plumes
    )
    replay_files = DataFrame.union(
        *run_concurrently(files.sparkSession, *searches)
    ).distinct()
    parsed = materialize(with_summary(parse(replay_files), settings))
    return parsed, compute_runs(
        parsed.select(*SUMMARY_COLUMNS), settings.smoke_retention_hours
    )


def build_status_documents(
    all_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one status document per successful run, reporting the layer's freshness to map users."""
    return all_runs.filter("accepted").select(
        "file_id",
        "sector_id",
        times.iso_text("fetched_at").alias("last_checked"),
        times.iso_text("last_scan").alias("last_scan"),
        times.day("last_scan").cast("string").alias("display_date"),
        (F.col("action") == RETAINED).alias("is_fallback"),
        F.col("table_rows").alias("features"),
        "staleness_hours",
        "sha256_hash",
        "source_last_modified",
        "archived_geojson_key",
        *_COUNT_COLUMNS,
        *[times.iso_text(name).alias(name) for name in _TIME_RANGE_COLUMNS],
        times.dated_key(
            "fetched_at", settings.status_prefix, "hms_status", "json"
        ).alias("status_key"),
    )


def build_run_metrics(all_runs: DataFrame) -> DataFrame:
    """Build one monitoring record per successful run. Density class counts come from the run's own input file."""
    epoch_ms = F.floor(
        times.seconds_between(times.timestamp_literal(times.EPOCH), "fetched_at") * 1000
    )
    return all_runs.filter("accepted").select(
        "file_id",
        "sector_id",
        epoch_ms.cast("bigint").alias("timestamp_ms"),
        F.col("table_rows").alias("feature_count"),
        *[
            F.col("counts_by_density")[name].alias(f"{name.lower()}_count")
            for name in DENSITY_CLASSES
        ],
        F.coalesce("staleness_hours", F.lit(0.0)).alias("age_hours"),
        (F.col("action") == CLEARED).cast("int").alias("table_truncated"),
    )


def in_lull(timestamp: Column | str, start_hour: int, end_hour: int) -> Column:
    """True if the hour is in ``[start_hour, end_hour)``; the range wraps past midnight if the start is after the end."""
    after_start = F.hour(timestamp) >= start_hour
    before_end = F.hour(timestamp) < end_hour
    return (
        after_start & before_end if start_hour <= end_hour else after_start | before_end
    )


def empty_file_report(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count empty files per sector, inside and outside the nightly imagery gap; those outside suggest an outage."""
    is_in_lull = in_lull("fetched_at", settings.lull_start_hour, settings.lull_end_hour)
    return (
        parse(files)
        .groupBy("sector_id", is_in_lull.alias("in_lull"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(~F.col("accepted")).alias("failed_files"),
            F.count_if(F.col("verdict") == "empty").alias("empty_files"),
        )
        .withColumn(
            "empty_share",
            F.try_divide("empty_files", F.col("files") - F.col("failed_files")),
        )
    )

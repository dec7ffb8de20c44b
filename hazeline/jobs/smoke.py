"""Load smoke plumes, apply the retention rule, and publish the archive, status documents and metrics.

Each output commits independently and tracks which files it has processed. A failed output therefore
does not block the others, and it catches up on the next run.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.functions.geometry import with_srid
from hazeline.jobs.context import Run
from hazeline.plans import smoke, snapshots
from hazeline.runtime import materialize, run_concurrently
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks import documents
from hazeline.sinks.warehouse import Commit, Output, Warehouse

log = logging.getLogger(__name__)

RECORDS = "smoke_plume_records"
FILE_LOG = "smoke_file_log"
QUARANTINE = "smoke_quarantine"
PLUMES = "smoke_plumes"
RUNS = "smoke_runs"
RECENT_RUNS = "smoke_recent_runs"
STATUS = "smoke_status"
STATUS_ARCHIVE = "smoke_status_archive"
PAYLOADS = "smoke_payloads"
METRICS = "smoke_metrics"


def smoke_plumes_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full smoke job and return the plumes that the map shows after each sector's latest file."""
    run = Run(spark, data_dir, settings)
    return load_files(run, run.inputs.read("smoke_files"))


def smoke_plume_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the plumes from every file as typed rows and quarantine invalid files."""
    run = Run(spark, data_dir, settings)
    return _record(run, run.inputs.read("smoke_files")).read(RECORDS)


def smoke_payload_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive the raw payload of every well-formed file and return the checksum, size and key of each."""
    run = Run(spark, data_dir, settings)
    return smoke.audit_payloads(_archive(run, run.inputs.read("smoke_files")))


def smoke_status_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a status document per run and the latest per sector, and return them without their count maps.

    Archived copies are never rewritten, whereas the returned rows account for late-arriving files.
    """
    run = Run(spark, data_dir, settings)
    runs = _recompute_all_runs(run)
    _publish_status(run, runs, runs)
    return smoke.build_status_documents(runs, settings).drop(
        "counts_by_density", "counts_by_satellite"
    )


def smoke_run_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one monitoring record per run as JSON Lines and return the metrics, corrected for late-arriving files."""
    run = Run(spark, data_dir, settings)
    runs = _recompute_all_runs(run)
    _publish_metrics(run, runs)
    return smoke.build_run_metrics(runs)


def status_path(settings: Settings, sector_id: Column) -> Column:
    return F.replace(
        F.lit(settings.status_path), F.lit("{sector}"), sector_id.cast("string")
    )


def publish_current_status(run: Run, latest_runs: DataFrame) -> DataFrame:
    """Write each sector's status to its fixed path and return the paths written. Failures are logged, not raised."""
    current_status = smoke.build_status_documents(latest_runs, run.settings)
    status_struct = F.struct(
        current_status.drop("file_id", "sector_id", "status_key").columns
    )
    path = status_path(run.settings, F.col("sector_id"))
    body = F.to_json(status_struct, {"ignoreNullFields": "false"})
    write_results = documents.write_documents(
        current_status.select(path.alias("path"), body.alias("body")), run.published
    )
    failure_count, sample_error = write_results.agg(
        F.count("error"), F.min("error")
    ).first()
    if failure_count:
        log.warning(
            "%d status documents could not be published: %s",
            failure_count,
            sample_error,
        )
    return write_results.filter(F.isnull("error"))


def archived_payload(warehouse: Warehouse, sector_id: int, key: str) -> str | None:
    """Return the latest archived body for a sector and key, reading only that key's day partition."""
    payloads = warehouse.table(PAYLOADS, [times.parse_key_date(key)])
    matches = payloads.filter(
        (F.col("sector_id") == sector_id) & (F.col("archived_geojson_key") == key)
    )
    return matches.agg(F.max_by("body", "file_id")).first()[0]


def load_files(run: Run, files: DataFrame) -> DataFrame:
    """Ingest unprocessed files, update every output, and return the active plumes."""
    records_commit, _ = run_concurrently(
        run.spark,
        partial(_record, run, files),
        partial(_best_effort, _archive, run, files),
    )
    plumes_commit = _resolve_pending_runs(
        run, records_commit.read(FILE_LOG), records_commit.read(RECORDS)
    )
    runs = plumes_commit.read(RUNS)
    run_concurrently(
        run.spark,
        partial(
            _best_effort, _publish_status, run, runs, plumes_commit.read(RECENT_RUNS)
        ),
        partial(_best_effort, _publish_metrics, run, runs),
    )
    return plumes_commit.read(PLUMES)


def _recompute_all_runs(run: Run) -> DataFrame:
    """Update the file log, parsing only new files, and recompute all runs from it."""
    file_log = _record(run, run.inputs.read("smoke_files")).read(FILE_LOG)
    return materialize(smoke.compute_runs(file_log, run.settings.smoke_retention_hours))


def _best_effort(step: Callable[..., object], run: Run, *inputs: DataFrame) -> None:
    try:
        step(run, *inputs)
    except Exception:
        log.warning(
            "a side output of the smoke job failed; the next run will catch up",
            exc_info=True,
        )


def _record(run: Run, files: DataFrame) -> Commit:
    with run.warehouse.commit(RECORDS) as commit:
        parsed = smoke.with_summary(
            smoke.parse(commit.unseen(FILE_LOG, files)), run.settings
        )
        commit.split(
            with_srid(smoke.records(parsed)),
            Output(RECORDS, snapshots.is_accepted(), smoke.PLUME_COLUMNS),
            Output(QUARANTINE, snapshots.is_rejected(), snapshots.QUARANTINE_COLUMNS),
            Output(FILE_LOG, F.col("opens_file"), smoke.SUMMARY_COLUMNS),
        )
    return commit


def _resolve_pending_runs(run: Run, file_log: DataFrame, records: DataFrame) -> Commit:
    """Apply the plume retention rule to the logged files that have no run yet.

    They are replayed after the few earlier files that affect them, which are tracked in ``smoke_recent_runs``.
    """
    with run.warehouse.commit(PLUMES) as commit:
        new_files = commit.unseen(RUNS, file_log)
        new_plumes = commit.unseen(RUNS, records)
        files = new_files.withColumn("is_new", F.lit(True))
        if commit.has(RECENT_RUNS):
            lookback_files = smoke.get_lookback_files(
                new_files, commit.read(RECENT_RUNS), commit.read(RUNS)
            )
            files = files.unionByName(lookback_files.withColumn("is_new", F.lit(False)))
        commit.replace(
            RECENT_RUNS, smoke.compute_runs(files, run.settings.smoke_retention_hours)
        )
        recent_runs = commit.read(RECENT_RUNS)
        active_plumes = smoke.filter_to_active_files(
            commit.with_stored(PLUMES, new_plumes.select(*smoke.DISPLAY_COLUMNS)),
            recent_runs,
        )
        run_concurrently(
            run.spark,
            lambda: commit.append(RUNS, recent_runs.filter("is_new").drop("is_new")),
            lambda: commit.replace(PLUMES, with_srid(active_plumes)),
        )
    return commit


def _archive(run: Run, files: DataFrame) -> DataFrame:
    with run.warehouse.commit(PAYLOADS) as commit:
        payloads = smoke.extract_payloads(commit.unseen(PAYLOADS, files), run.settings)
        commit.append(
            PAYLOADS, payloads, times.day("fetched_at"), sorted_by=["sector_id"]
        )
    return commit.read(PAYLOADS)


def _publish_status(run: Run, runs: DataFrame, recent_runs: DataFrame) -> None:
    with run.warehouse.commit(STATUS) as commit:
        status_to_archive = smoke.build_status_documents(
            commit.unseen(STATUS_ARCHIVE, runs), run.settings
        )
        current_status = smoke.build_status_documents(
            snapshots.newest(recent_runs), run.settings
        )
        run_concurrently(
            run.spark,
            lambda: commit.append(
                STATUS_ARCHIVE,
                status_to_archive,
                times.day("last_checked"),
                "json",
                sorted_by=["sector_id"],
            ),
            lambda: commit.replace(STATUS, current_status, "json"),
            lambda: publish_current_status(run, snapshots.newest(recent_runs)),
        )


def _publish_metrics(run: Run, runs: DataFrame) -> None:
    labels = {
        "environment": F.lit(run.settings.environment),
        "job": F.lit(smoke_plumes_load.__name__),
    }
    with run.warehouse.commit(METRICS) as commit:
        commit.append(
            METRICS,
            smoke.build_run_metrics(commit.unseen(METRICS, runs)).withColumns(labels),
            file_format="json",
        )

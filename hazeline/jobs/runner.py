"""Run the twelve jobs that produce the map's data, selected by name."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs import fires, history, outlooks, readings, smoke
from hazeline.jobs.context import Run
from hazeline.runtime import run_concurrently
from hazeline.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

READING_LOADS = {
    "airnow_load": readings.airnow_load,
    "clarity_load": readings.clarity_load,
    "mobile_monitors_load": readings.mobile_monitors_load,
    "purple_air_load": readings.purple_air_load,
}
OTHER_LOADS = {
    "fire_points_load": fires.fire_points_load,
    "fire_perimeters_load": fires.fire_perimeters_load,
    "fire_detects_load": fires.fire_detects_load,
    "detect_grid_load": fires.detect_grid_load,
    "smoke_plumes_load": smoke.smoke_plumes_load,
    "outlooks_load": outlooks.outlooks_load,
    "exclusion_lists_load": readings.exclusion_lists_load,
}
HISTORY_SYNC = "history_sync_all"
JOBS = {**READING_LOADS, **OTHER_LOADS, HISTORY_SYNC: history.history_sync_all}


def run_named_jobs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    names: Sequence[str] = tuple(JOBS),
) -> DataFrame:
    """Run some or all of :data:`JOBS` against one warehouse and return each job's ``outcome`` and ``row_count``.

    Load jobs run concurrently, and the history merges run after the reading loads. A failed job keeps its
    previous output and does not stop other jobs. Its error is logged and its outcome is 'failed'.
    """
    if not names or not set(names) <= JOBS.keys():
        raise ValueError(
            f"unknown jobs in {list(names)}; choose from {', '.join(JOBS)}"
        )
    run = Run(spark, data_dir, settings)
    results: dict[str, DataFrame] = {}

    def try_run_job(name: str, job: Callable[[], DataFrame] | None = None) -> None:
        if name not in names:
            return
        try:
            results[name] = job() if job else JOBS[name](spark, data_dir, run.settings)
            log.info("%s finished", name)
        except Exception:
            log.exception("%s failed; its earlier output stays in force", name)

    def load_readings_and_sync_history() -> None:
        run_concurrently(spark, *[partial(try_run_job, name) for name in READING_LOADS])
        all_loaded = all(name in results for name in READING_LOADS)
        try_run_job(
            HISTORY_SYNC,
            (
                partial(history.sync_all, run, history.merge_loaded)
                if all_loaded
                else None
            ),
        )

    run_concurrently(
        spark,
        load_readings_and_sync_history,
        *[partial(try_run_job, name) for name in OTHER_LOADS],
    )

    def summarize_job(name: str) -> DataFrame:
        if name not in results:
            return spark.range(1, numPartitions=1).select(
                F.lit(name), F.lit("failed"), F.lit(None).cast("bigint")
            )
        row_count = F.sum("final_rows") if name == HISTORY_SYNC else F.count("*")
        return results[name].agg(F.lit(name), F.lit("ok"), row_count)

    summaries = [summarize_job(name) for name in JOBS if name in names]
    return reduce(DataFrame.union, summaries).toDF("job", "outcome", "row_count")

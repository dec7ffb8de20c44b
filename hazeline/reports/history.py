"""Reports on the reading history and its revisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.history import read_all_incoming
from hazeline.plans import history
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.schemas import SNAPSHOT_ORDER
from hazeline.sources.tables import Tables

DEFAULT_AUDIT_TIME = datetime(2025, 11, 4, 12)


def history_local_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the local time and point geometry of each stored reading."""
    readings = history.with_local_time(
        Tables(spark, data_dir, settings.sources).read("reading_history")
    )
    return readings.select(
        "source", "unit_id", "utc_ts", "local_ts", "offset_mins", "point"
    )


def history_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the history as of ``settings.clock``, for auditing what the map showed."""
    inputs = Tables(spark, data_dir, settings.sources)
    return history.get_state_as_of(
        _replay_history_merges(inputs), settings.clock or DEFAULT_AUDIT_TIME
    )


def history_revision_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the frequency, magnitude and delay of reading revisions per unit."""
    return history.summarize_revisions(
        _replay_history_merges(Tables(spark, data_dir, settings.sources))
    )


def _replay_history_merges(inputs: Tables) -> DataFrame:
    """Replay all five history merges and return their outcomes, carrying only the tracked columns."""
    columns = ["slice", *history.KEY, *SNAPSHOT_ORDER, *history.TRACKED, "reason"]
    sensor_updates, monitor_updates = (
        history.offers(incoming).select(columns)
        for incoming in read_all_incoming(inputs)
    )
    return history.compute_merge_outcomes(
        inputs.read("reading_history"), sensor_updates.union(monitor_updates)
    )

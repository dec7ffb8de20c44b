"""Append-only tables for the reading histories. Each source has these tables, partitioned by day:

- ``history_<source>_inputs``: all ingested rows, plus the initial seed rows
- ``history_<source>_versions``: the rows written by merges, each with its ``merge_no``
- ``history_<source>_versions_withdrawn``: tombstones for keys whose earlier rows a merge has superseded

All sources also append to ``history_change_log`` and its ``_withdrawn`` table, ``history_refusals``,
``history_quarantine`` and ``history_merges``, which holds outcome counts per merge. Read through
:func:`read_history` and :func:`read_change_log`, which filter out tombstoned rows.

A merge replays only the incoming keys, with and without their new rows, and writes the difference. The result is
therefore independent of how snapshots are ordered or batched, and write volume scales with the input. Each source
writes in one atomic commit: after an interruption, a snapshot is either fully applied or not applied at all.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.jobs.context import Run
from hazeline.operators import upsert
from hazeline.operators.joins import lookup, prefilter_by_keys
from hazeline.plans import history, snapshots
from hazeline.plans.history import Source
from hazeline.runtime import default_option, materialize, run_concurrently
from hazeline.sinks.warehouse import Commit, Days, Output, Warehouse

log = logging.getLogger(__name__)

CHANGE_LOG = "history_change_log"
MERGES = "history_merges"
REFUSALS = "history_refusals"
QUARANTINE = "history_quarantine"

# A day partition is compacted once its tombstoned rows exceed this fraction of its rows.
MAX_WITHDRAWN_FRACTION = 0.25


def get_writer_name(source: Source) -> str:
    return f"history_{source.name}"


def read_history(
    warehouse: Warehouse, source: Source, days: Days | None = None
) -> DataFrame:
    """Return one row per unit and timestamp, with its ``source`` and its number of ``changes``."""
    return _read_active_rows(
        warehouse.view(get_writer_name(source)),
        f"{get_writer_name(source)}_versions",
        days,
    ).drop("merge_no")


def read_change_log(warehouse: Warehouse) -> DataFrame:
    """Return every update to a stored reading, as if all snapshots had been merged in fetch order."""
    views = [warehouse.view(get_writer_name(source)) for source in history.SOURCES]
    return reduce(
        DataFrame.union,
        [_read_active_rows(v, CHANGE_LOG) for v in views if v.has(CHANGE_LOG)],
    ).drop("merge_no")


class HistoryTables:
    """Reads and writes one source's history tables within a commit."""

    def __init__(self, run: Run, commit: Commit, source: Source) -> None:
        self.merges = commit.state.get("merges", 0)
        self._run = run
        self._commit = commit
        self._source = source
        self._applied = f"{get_writer_name(source)}_snapshots"
        self._inputs = f"{get_writer_name(source)}_inputs"
        self._is_sensors = source is history.PURPLE_AIR
        self._names = run.inputs.read("sensor_names") if self._is_sensors else None
        self._outliers = (
            run.inputs.read("unit_outliers") if source.takes_outlier_codes else None
        )
        self._day = times.day("utc_ts")
        columns = ["source", *source.columns, "changes", "merge_no"]
        self._versions = Output(
            f"{get_writer_name(source)}_versions", F.col("is_final"), columns, self._day
        )
        self._changes = Output(
            CHANGE_LOG, history.is_update(), [*history.CHANGE_LOG_COLUMNS, "merge_no"]
        )
        self._refusals = Output(
            REFUSALS, snapshots.is_rejected(), history.REJECTION_COLUMNS
        )

    def unapplied(self, feed: DataFrame) -> DataFrame:
        """Return the unmerged files or, for sensors, all rows of the snapshots that are new or have new rows."""
        return (self._commit.grown if self._is_sensors else self._commit.unseen)(
            self._applied, feed
        )

    def apply(
        self, feed: DataFrame, to_readings: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge all of ``feed``. The first merge is seeded with the source's rows in ``reading_history``."""
        commit, spark = self._commit, self._run.spark
        if self._is_sensors:
            incoming = history.stage_sensor_readings(
                to_readings(feed), self._outliers, self._names
            )
            mark_applied = partial(commit.log_snapshots, self._applied, feed)
        else:
            incoming = history.stage_monitor_readings(
                to_readings(feed), self._outliers, [self._source]
            )
            mark_applied = partial(
                commit.append, self._applied, feed.select("file_id").distinct()
            )
        merge_fn = self._merge_again if self.merges else self._merge_first
        commit.state["merges"] = self.merges = self.merges + 1
        incoming = incoming.withColumn("created_at", F.col("fetched_at"))
        # High-cardinality unit names and locations overflow Parquet's dictionaries and compress poorly with Snappy.
        with default_option(spark, "spark.sql.parquet.compression.codec", "zstd"):
            counts, _ = run_concurrently(
                spark, partial(merge_fn, incoming), mark_applied
            )
            count_columns = [
                F.lit(counts[outcome]).cast("bigint").alias(outcome)
                for outcome in history.OUTCOMES
            ]
            source = F.lit(self._source.name).alias("source")
            commit.append(
                MERGES, spark.range(1, numPartitions=1).select(source, *count_columns)
            )
        log.info(
            "%s: %s",
            self._source.name,
            ", ".join(f"{counts[name]} {name}" for name in history.OUTCOMES[1:]),
        )

    def _merge_first(self, incoming: DataFrame) -> Counter:
        commit = self._commit
        outputs = (self._versions, self._changes, self._refusals)
        seed_rows = self._run.inputs.read("reading_history").filter(
            F.col("source") == self._source.name
        )
        seed_rows = seed_rows.select(*history.KEY, *self._source.values, "created_at")
        inputs = incoming.unionByName(seed_rows, allowMissingColumns=True)
        commit.split(
            inputs, Output(self._inputs, F.lit(True), inputs.columns, self._day)
        )
        versions, observation = self._replayed(commit.added(self._inputs))
        commit.split(versions, *outputs)
        commit.append(
            QUARANTINE,
            self._quarantined(commit.added(self._inputs), commit.added(REFUSALS)),
        )
        # Spark optimizes the observation out of a plan that it knows to be empty.
        return Counter(observation.get if commit.written[self._inputs] else {})

    def _merge_again(self, incoming: DataFrame) -> Counter:
        commit = self._commit
        spark = self._run.spark
        incoming = materialize(incoming)
        days = commit.days_to_read(self._inputs, incoming, self._day)
        keys = incoming.select(*history.KEY).distinct()
        candidates = prefilter_by_keys(
            commit.read(self._inputs, days), incoming, history.KEY
        )
        prior_inputs = materialize(lookup(candidates, keys, history.KEY, "left_semi"))
        commit.append(self._inputs, incoming.subtract(prior_inputs), self._day)
        all_inputs = prior_inputs.union(commit.added(self._inputs))

        def replay(inputs: DataFrame) -> tuple[DataFrame, Counter]:
            versions, observation = self._replayed(inputs)
            return materialize(versions), Counter(
                {} if inputs.isEmpty() else observation.get
            )

        (before, prior_counts), (after, counts) = run_concurrently(
            spark, partial(replay, prior_inputs), partial(replay, all_inputs)
        )
        prior_rejected, rejected = (
            _select_output_rows(self._refusals, versions)
            for versions in (before, after)
        )
        newly_quarantined = self._quarantined(all_inputs, rejected).subtract(
            self._quarantined(prior_inputs, prior_rejected)
        )
        run_concurrently(
            spark,
            partial(self._revise, self._versions, history.KEY, before, after),
            partial(
                self._revise, self._changes, [*history.KEY, "change_no"], before, after
            ),
            partial(commit.append, REFUSALS, rejected.subtract(prior_rejected)),
            partial(commit.append, QUARANTINE, newly_quarantined),
        )
        if commit.written[_withdrawn(self._versions.table)]:
            self._compact(days)
        counts.subtract(prior_counts)
        return counts

    def _replayed(self, inputs: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        counts = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in history.OUTCOMES
        ]
        versions = history.versions(
            history.replay_merges(inputs).observe(observation, *counts)
        )
        return versions.withColumn("merge_no", F.lit(self.merges)), observation

    def _quarantined(self, inputs: DataFrame, rejections: DataFrame) -> DataFrame:
        rejected_rows = history.get_rows_for_rejected_keys(inputs, rejections)
        return history.to_quarantine_records(
            history.expand_override_variants(rejected_rows, self._outliers, self._names)
        )

    def _revise(
        self, output: Output, keys: Sequence[str], before: DataFrame, after: DataFrame
    ) -> None:
        old_rows = _select_output_rows(output, before)
        new_rows = _select_output_rows(output, after)
        self._commit.append(output.table, new_rows.subtract(old_rows), output.day)
        self._commit.append(
            _withdrawn(output.table),
            old_rows.subtract(new_rows).select(*keys, "merge_no"),
            output.day,
        )

    def _compact(self, days: Days) -> None:
        commit, table = self._commit, self._versions.table
        row_counts, tombstone_counts = (
            dict(
                commit.read(name, days)
                .groupBy(self._day.cast("string"))
                .count()
                .collect()
            )
            for name in (table, _withdrawn(table))
        )
        if days_to_compact := [
            day
            for day, count in tombstone_counts.items()
            if count > MAX_WITHDRAWN_FRACTION * row_counts[day]
        ]:
            active_rows = _read_active_rows(commit, table, days_to_compact)
            for name in (table, _withdrawn(table)):
                commit.drop_days(name, days_to_compact)
            commit.append(table, active_rows, self._day)


def _withdrawn(table: str) -> str:
    return f"{table}_withdrawn"


def _select_output_rows(output: Output, versions: DataFrame) -> DataFrame:
    return versions.filter(output.where).select(*output.columns)


def _read_active_rows(
    commit: Commit, table: str, days: Days | None = None
) -> DataFrame:
    rows = commit.read(table, days)
    return (
        upsert.in_force(rows, commit.read(_withdrawn(table), days))
        if commit.has(_withdrawn(table))
        else rows
    )

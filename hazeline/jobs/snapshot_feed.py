"""Load a feed whose files are full snapshots of a sector. A feed ``name`` has these tables:

- ``<name>_snapshots``: the rows from all files, partitioned by fetch date
- ``<name>_quarantine``: rejected files and features, with the rejection reason
- ``<name>_file_log``: one row per processed file, so later runs can skip it without parsing
- its current table: the rows from each sector's latest accepted file
- ``<name>_current_files``: each sector's latest accepted file, even if that file has no rows
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.plans import snapshots
from hazeline.sinks.warehouse import Commit, Output, Warehouse
from hazeline.sources.schemas import FILE_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotFeed:
    """A feed's tables and columns, plus the two transformations described in :mod:`hazeline.plans.snapshots`."""

    name: str
    current_table: str
    columns: Sequence[str]
    parse: Callable[[DataFrame], DataFrame]
    records: Callable[[DataFrame], DataFrame]

    @property
    def snapshots_table(self) -> str:
        return f"{self.name}_snapshots"

    @property
    def current_files_table(self) -> str:
        return f"{self.name}_current_files"

    def load(self, warehouse: Warehouse, files: DataFrame) -> Commit:
        """Parse each unprocessed file once and update all five tables in one commit."""
        file_log = f"{self.name}_file_log"
        quarantine = f"{self.name}_quarantine"
        observation = Observation()
        with warehouse.commit(self.name) as commit:
            parsed = self.parse(commit.unseen(file_log, files)).observe(
                observation,
                F.sum("elements").alias("rows"),
                F.count_if(F.col("verdict") == "recovered").alias("recovered"),
            )
            commit.split(
                self.records(parsed),
                Output(
                    self.snapshots_table,
                    snapshots.is_accepted(),
                    self.columns,
                    times.day("fetched_at"),
                ),
                Output(
                    quarantine, snapshots.is_rejected(), snapshots.QUARANTINE_COLUMNS
                ),
                Output(
                    file_log,
                    F.col("opens_file"),
                    [*FILE_COLUMNS, "verdict", "accepted", "elements"],
                ),
            )
            if commit.written[file_log] or not commit.has(self.current_table):
                promoted = self._promote(commit, commit.added(file_log))
                self._show(
                    commit,
                    promoted,
                    commit.added(self.snapshots_table).join(
                        promoted, "file_id", "left_semi"
                    ),
                )
        if commit.written[file_log]:
            log.info(
                "%s: read %d files with %d rows",
                self.name,
                commit.written[file_log],
                observation.get["rows"] or 0,
            )
            if recovered_count := observation.get["recovered"]:
                log.warning(
                    "%s: ignored text after the document in %d files; see %s",
                    self.name,
                    recovered_count,
                    file_log,
                )
        return commit

    def refresh_current(self, warehouse: Warehouse, files: DataFrame) -> DataFrame:
        """Refresh only the current table and return it. All ``files`` must already have passed validation."""
        with warehouse.commit(self.name) as commit:
            promoted = self._promote(commit, files.withColumn("accepted", F.lit(True)))
            records = self.records(
                self.parse(files.join(promoted, "file_id", "left_semi"))
            )
            self._show(
                commit,
                promoted,
                records.filter(snapshots.is_accepted()).select(*self.columns),
            )
        return commit.read(self.current_table)

    def _promote(self, commit: Commit, candidate_files: DataFrame) -> DataFrame:
        """Record each sector's latest accepted file and return the files that were not already current."""
        table = self.current_files_table
        previous_files = commit.read(table) if commit.has(table) else None
        commit.replace(
            table,
            snapshots.newest(
                commit.with_stored(
                    table, candidate_files.select(*FILE_COLUMNS, "accepted")
                )
            ),
        )
        return (
            commit.read(table)
            if previous_files is None
            else commit.read(table).join(previous_files, "file_id", "left_anti")
        )

    def _show(self, commit: Commit, promoted: DataFrame, rows: DataFrame) -> None:
        commit.replace(
            self.current_table,
            commit.upserted(self.current_table, rows, promoted.select("sector_id")),
        )

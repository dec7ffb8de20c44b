"""Output tables with atomic commits.

Spark's file sources can neither overwrite a table while it is being read nor update two tables atomically.
Jobs therefore write only to new folders, and finish by publishing one small manifest that lists the
folders making up each of their tables::

    <root>/<table>/<random id>/...           immutable data files
    <root>/_commits/<writer>/<number>.json   manifests; the highest number is the current version

Readers see all of a commit or none of it, and a job that fails midway leaves only unreferenced folders.
Each writer has its own manifests, so different jobs never conflict; a table that several writers
append to is the union of the folders they list. When appends leave a table or day partition with too
many folders, the small ones are compacted in the same commit. This module never deletes data.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.runtime import default_option, materialize
from hazeline.settings import validate_identifier
from hazeline.storage import Storage

log = logging.getLogger(__name__)

# Dates or ISO date strings.
Days = Collection[date | str]

MAX_FOLDERS = 24
MAX_OPEN_FILES = 32

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_TABLE, _DAY = "stored_table", "stored_day"


class Output(NamedTuple):
    """The rows and columns that :meth:`Commit.split` appends to one table, partitioned by ``day`` if given."""

    table: str
    where: Column
    columns: Sequence[str]
    day: Column | None = None


class Warehouse:
    """The output tables in ``folder/schema``. ``names`` maps logical table names to stored names."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = "map",
        names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = f"{str(folder).rstrip('/')}/{validate_identifier(schema)}"
        self.storage = Storage(spark, self.root)
        self._names = dict(names or {})

    def table(self, name: str, days: Days | None = None) -> DataFrame:
        """Read the latest committed version of a table, pruned to the ``days`` partitions if given."""
        return _read(self, self._published("tables", name), days)

    def file(self, name: str) -> str:
        """Return the path of the latest committed version of a document or model."""
        return f"{self.root}/{self._published('files', name)[0]}"

    def table_names(self) -> list[str]:
        return sorted(
            {name for manifest in self._manifests() for name in manifest["tables"]}
        )

    def unused_folders(self) -> list[str]:
        """List the folders that no current manifest references. They can be deleted while no job is running."""
        referenced = set()
        for manifest in self._manifests():
            paths = [
                path
                for entry in manifest["tables"].values()
                for path in entry["folders"]
            ]
            referenced.update(
                tuple(path.split("/")[:2])
                for path in [*paths, *manifest["files"].values()]
            )
        return [
            f"{self.root}/{name}/{write_id}"
            for name in self.storage.names(self.root)
            for write_id in self.storage.names(f"{self.root}/{name}")
            if (name, write_id) not in referenced
        ]

    def view(self, writer: str) -> "Commit":
        """Return a snapshot of one writer's tables, for consistent reads across several of them."""
        return Commit(self, self._manifest(validate_identifier(writer)))

    @contextmanager
    def commit(self, writer: str) -> Iterator["Commit"]:
        """Stage writes and publish them atomically if the block exits without an error."""
        manifest = self._manifest(validate_identifier(writer))
        original_json = json.dumps(manifest)
        commit = Commit(self, manifest)
        yield commit
        if json.dumps(manifest) != original_json:
            commit.merge_small_folders()
            self._publish(
                writer,
                {
                    **manifest,
                    "number": manifest["number"] + 1,
                    "rows_written": commit.written,
                },
            )
            log.info(
                "%s: wrote %s",
                writer,
                ", ".join(f"{n} rows to {t}" for t, n in commit.written.items()),
            )

    def stored_name(self, name: str) -> str:
        return validate_identifier(self._names.get(name, name))

    def _manifest_path(self, writer: str, version: int) -> str:
        return f"{self.root}/_commits/{writer}/{version:012d}.json"

    def _manifest(self, writer: str) -> dict[str, Any]:
        """Load the current manifest. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self.storage.exists(self._manifest_path(writer, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_version := bisect_left(range(1, upper_bound), True, key=is_missing):
            return json.loads(
                self.storage.read_text(self._manifest_path(writer, latest_version))
            )
        return {"number": 0, "tables": {}, "files": {}, "state": {}}

    def _manifests(self) -> list[dict[str, Any]]:
        return [
            self._manifest(writer)
            for writer in self.storage.names(f"{self.root}/_commits")
        ]

    def _published(self, section: str, name: str) -> list[Any]:
        name = self.stored_name(name)
        if entries := [
            manifest[section][name]
            for manifest in self._manifests()
            if name in manifest[section]
        ]:
            return entries
        raise LookupError(f"{name} has not been written to {self.root}")

    def _publish(self, writer: str, manifest: dict[str, Any]) -> None:
        """Publish a manifest. If two runs started from the same version, the second to commit fails here."""
        temp_path = f"{self.root}/_commits/{writer}/_{uuid.uuid4().hex}"
        with self.storage.create(temp_path) as stream:
            stream.write(json.dumps(manifest).encode())
        self.storage.move(temp_path, self._manifest_path(writer, manifest["number"]))


class Commit:
    """One writer's tables, including staged changes that have not been published yet.

    Attributes:
        state: Small JSON values persisted with the tables, such as a stream's last batch.
        written: Number of rows written in this commit, by table.
    """

    def __init__(self, warehouse: Warehouse, manifest: dict[str, Any]) -> None:
        self.state: dict[str, Any] = manifest["state"]
        self.written: dict[str, int] = {}
        self._warehouse = warehouse
        self._tables = manifest["tables"]
        self._files = manifest["files"]
        self._added: dict[str, dict[str, Any]] = {}

    def has(self, name: str) -> bool:
        return self._warehouse.stored_name(name) in self._tables

    def read(self, name: str, days: Days | None = None) -> DataFrame:
        """Read a snapshot of this writer's rows in a table; later writes don't affect the result."""
        return _read(
            self._warehouse, [self._tables[self._warehouse.stored_name(name)]], days
        )

    def added(self, name: str) -> DataFrame:
        """Return the rows from this commit's most recent write to a table."""
        return _read(self._warehouse, [self._added[name]], None)

    def days_to_read(
        self, name: str, df: DataFrame, day: Column, margin: int = 0
    ) -> Days:
        """Return the partition dates within ``margin`` days of the dates in ``df``.

        The result is bounded by the number of distinct dates, so it is safe to collect.
        """
        if not self.has(name):
            return []
        days_df = df.select(day.alias("day")).distinct()
        nearby_days_df = days_df.select(
            *[
                F.date_add("day", offset).cast("string")
                for offset in range(-margin, margin + 1)
            ]
        )
        return {iso_date for row in nearby_days_df.collect() for iso_date in row}

    def with_stored(
        self, name: str, df: DataFrame, days: Days | None = None
    ) -> DataFrame:
        """Union ``df`` with the table's rows, if the table exists."""
        return (
            df.union(self.read(name, days).select(df.columns)) if self.has(name) else df
        )

    def upserted(
        self, name: str, df: DataFrame, keys_df: DataFrame, days: Days | None = None
    ) -> DataFrame:
        """Union ``df`` with the table's rows that have no match in ``keys_df``."""
        if not self.has(name):
            return df
        return df.unionByName(
            self.read(name, days).join(keys_df, keys_df.columns, "left_anti")
        )

    def not_in(
        self, name: str, df: DataFrame, join_keys: Sequence[str], days: Days
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table's ``days`` partitions."""
        if not self.has(name):
            return df
        return df.join(self.read(name, days), list(join_keys), "left_anti").select(
            df.columns
        )

    def unseen(
        self,
        name: str,
        df: DataFrame,
        key_col: str = "file_id",
        time_col: str = "fetched_at",
    ) -> DataFrame:
        """Return the rows of ``df`` whose file is not yet recorded in the table.

        The earliest new timestamp is computed from ``key_col`` and ``time_col`` alone. As a pushed-down filter,
        it lets the scan skip older data in a large archive.
        """
        if not self.has(name):
            return df
        files_df = df.select(*dict.fromkeys((key_col, time_col))).distinct()
        return _filter_by_keys(
            df, files_df.join(self.read(name), key_col, "left_anti"), key_col, time_col
        )

    def grown(self, name: str, df: DataFrame) -> DataFrame:
        """Return all rows of snapshots that are new or whose row count has changed since :meth:`log_snapshots`."""
        if not self.has(name):
            return df
        changed_df = _count_rows_per_snapshot(df).join(
            self.read(name), ["fetched_at", "rows"], "left_anti"
        )
        return _filter_by_keys(df, changed_df, "fetched_at", "fetched_at")

    def log_snapshots(self, name: str, df: DataFrame) -> None:
        self.append(name, _count_rows_per_snapshot(df))

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        self._record(
            name, df.schema, file_format, [], self._write(name, df, None, file_format)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        day: Column | None = None,
        file_format: str = "parquet",
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Append rows. If ``day`` is given, partition by it and sort each file by ``sorted_by``."""
        new_folders = self._write(name, df, day, file_format, sorted_by)
        self._record(name, df.schema, file_format, self._folders(name), new_folders)

    def replace_days(self, name: str, df: DataFrame, day: Column) -> None:
        """Overwrite the day partitions present in ``df``, leaving all other partitions unchanged."""
        new_folders = self._write(name, df, day, "parquet")
        self._record(
            name,
            df.schema,
            "parquet",
            self._folders(name, but_days_of=new_folders),
            new_folders,
        )

    def drop_days(self, name: str, days: Days) -> None:
        """Drop day partitions from a table without deleting their folders."""
        dropped_partitions = [f"{_DAY}={day}" for day in days]
        self._tables[self._warehouse.stored_name(name)]["folders"] = self._folders(
            name, but_days_of=dropped_partitions
        )

    def merge_small_folders(self) -> None:
        """Compact each table or day partition that has more than :data:`MAX_FOLDERS` folders.

        The largest folders are skipped as long as each exceeds the combined size of the smaller ones, so a row
        is rewritten only a logarithmic number of times, however many appends follow it.
        """
        storage = self._warehouse.storage
        root = self._warehouse.root
        for name, entry in self._tables.items():
            folders_by_partition = defaultdict(list)
            for folder in entry["folders"]:
                folders_by_partition[
                    _basename(folder) if _basename(folder).startswith(_DAY) else ""
                ].append(folder)
            for partition, folders in folders_by_partition.items():
                if len(folders) <= MAX_FOLDERS:
                    continue
                sizes = {folder: storage.size(f"{root}/{folder}") for folder in folders}
                small_folders = sorted(folders, key=sizes.get)
                while len(small_folders) > 2 and 2 * sizes[small_folders[-1]] > sum(
                    map(sizes.get, small_folders)
                ):
                    small_folders.pop()
                compacted_folder = f"{name}/{uuid.uuid4().hex}/{partition}".rstrip("/")
                df = _read(
                    self._warehouse, [entry | {"folders": small_folders}], None
                ).hint("rebalance")
                df.write.save(
                    f"{root}/{compacted_folder}",
                    entry["format"],
                    ignoreNullFields=False,
                )
                entry["folders"] = [
                    *(
                        folder
                        for folder in entry["folders"]
                        if folder not in small_folders
                    ),
                    compacted_folder,
                ]

    def split(self, df: DataFrame, *outputs: Output) -> None:
        """Write several tables in one pass over ``df``, with no cache, no shuffle and usually no sort.

        Each row is routed to every output whose condition it matches. The files contain the columns of all outputs,
        with nulls in those that belong to another table, and each table is read with its own schema.
        """
        count_exprs = {
            output.table: F.count_if(F.col(_TABLE) == output.table)
            for output in outputs
        }
        routed_df = _route_to_outputs(df, outputs)
        with _enable_concurrent_writers(self._warehouse.spark):
            folder = self._save(
                routed_df,
                count_exprs,
                [name for name in (_TABLE, _DAY) if name in routed_df.columns],
                "parquet",
            )
        for table, _, columns, day in outputs:
            new_folders = self._filled(
                table, f"{folder}/{_TABLE}={table}", by_day=day is not None
            )
            schema = StructType([df.schema[name] for name in columns])
            self._record(table, schema, "parquet", self._folders(table), new_folders)

    def new_file(self, name: str, file_name: str) -> str:
        """Return a unique path to write to, which becomes the file ``name`` when the commit is published."""
        path = f"{self._new_folder(name)}/{file_name}"
        self._files[self._warehouse.stored_name(name)] = path
        return f"{self._warehouse.root}/{path}"

    def _new_folder(self, name: str) -> str:
        return f"{self._warehouse.stored_name(name)}/{uuid.uuid4().hex}"

    def _folders(self, name: str, but_days_of: Sequence[str] = ()) -> list[str]:
        folders = (
            self._tables[self._warehouse.stored_name(name)]["folders"]
            if self.has(name)
            else []
        )
        excluded_partitions = {_basename(folder) for folder in but_days_of}
        return [
            folder for folder in folders if _basename(folder) not in excluded_partitions
        ]

    def _record(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        retained_folders: list[str],
        new_folders: list[str],
    ) -> None:
        self._added[name] = {
            "format": file_format,
            "schema": schema.toNullable().jsonValue(),
            "folders": new_folders,
        }
        self._tables[self._warehouse.stored_name(name)] = {
            **self._added[name],
            "folders": retained_folders + new_folders,
        }

    def _write(
        self,
        name: str,
        df: DataFrame,
        day: Column | None,
        file_format: str,
        sorted_by: Sequence[str] = (),
    ) -> list[str]:
        if day is not None:
            # Rebalancing produces well-sized files: it splits large day partitions and coalesces small ones.
            df = (
                df.withColumn(_DAY, day)
                .hint("rebalance", _DAY)
                .sortWithinPartitions(_DAY, *sorted_by)
            )
        folder = self._save(
            df, {name: F.count("*")}, [] if day is None else [_DAY], file_format
        )
        return self._filled(name, folder, by_day=day is not None)

    def _save(
        self,
        df: DataFrame,
        count_exprs: dict[str, Column],
        partition_cols: list[str],
        file_format: str,
    ) -> str:
        """Write to a new folder named after the first table in ``count_exprs``, and record each table's row count."""
        folder = self._new_folder(next(iter(count_exprs)))
        observation = Observation()
        writer = df.observe(
            observation, *[expr.alias(name) for name, expr in count_exprs.items()]
        ).write
        writer.save(
            f"{self._warehouse.root}/{folder}",
            file_format,
            partitionBy=partition_cols,
            ignoreNullFields=False,
        )
        self.written.update(observation.get)
        return folder

    def _filled(self, name: str, folder: str, by_day: bool) -> list[str]:
        if by_day:
            return [
                f"{folder}/{partition}"
                for partition in self._warehouse.storage.names(
                    f"{self._warehouse.root}/{folder}"
                )
            ]
        return [folder] if self.written[name] else []


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per output partition, avoiding Spark's sort on the partition columns.

    A task falls back to sorting its remaining rows only once it reaches :data:`MAX_OPEN_FILES` partitions.
    """
    return default_option(spark, _MAX_WRITERS_CONF, MAX_OPEN_FILES)


def _count_rows_per_snapshot(df: DataFrame) -> DataFrame:
    return df.groupBy("fetched_at").agg(F.count("*").alias("rows"))


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    keys_df = materialize(keys_df)
    min_time = F.lit(keys_df.agg(F.min(time_col).cast("string")).first()[0]).cast(
        df.schema[time_col].dataType
    )
    return (
        df.filter(F.col(time_col) >= min_time)
        .join(keys_df, key_col, "left_semi")
        .select(df.columns)
    )


def _route_to_outputs(df: DataFrame, outputs: Sequence[Output]) -> DataFrame:
    """Explode each row into one row per matching output, and add the partition columns."""
    target_tables = F.array(*[F.when(output.where, output.table) for output in outputs])
    exploded_df = df.select("*", F.explode(target_tables).alias(_TABLE)).filter(
        F.isnotnull(_TABLE)
    )
    columns = [F.col(_TABLE)]
    if day_exprs := [
        F.when(F.col(_TABLE) == o.table, o.day) for o in outputs if o.day is not None
    ]:
        columns.append(F.coalesce(*day_exprs).alias(_DAY))
    for field in df.schema:
        if tables_with_field := ", ".join(
            f"'{output.table}'" for output in outputs if field.name in output.columns
        ):
            value = F.expr(f"if({_TABLE} IN ({tables_with_field}), {field.name}, NULL)")
            columns.append(value.alias(field.name, metadata=field.metadata or None))
    return exploded_df.select(columns)


def _read(
    warehouse: Warehouse, entries: Sequence[dict[str, Any]], days: Days | None
) -> DataFrame:
    folders = [folder for entry in entries for folder in entry["folders"]]
    if days is not None:
        selected_partitions = {f"{_DAY}={day}" for day in days}
        folders = [
            folder for folder in folders if _basename(folder) in selected_partitions
        ]
    reader = warehouse.spark.read.format(entries[0]["format"]).schema(
        StructType.fromJson(entries[0]["schema"])
    )
    return reader.option("recursiveFileLookup", True).load(
        [f"{warehouse.root}/{folder}" for folder in folders]
    )


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]

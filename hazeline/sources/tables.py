"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from hazeline.functions.values import finite
from hazeline.settings import DatabaseTable
from hazeline.sources import database, raw_files
from hazeline.sources.schemas import SCHEMAS
from hazeline.storage import Storage

# Tables that cost much more to parse than to read, mapped to repartition keys that distribute their rows evenly.
_CPU_INTENSIVE_TABLES = {
    "monitor_files": ["file_id"],
    "detect_files": ["file_id"],
    "smoke_files": ["file_id"],
    "sensor_readings": ["sensor_index", "fetched_at"],
}
_MIN_SPLIT_BYTES = 4 << 20
_CPU_INTENSIVE_BYTES_PER_TASK = 128 << 10


class Tables:
    """Reader for the input tables under ``data_dir``.

    A table is the Parquet file or directory ``<name>.parquet``. A feed may instead be a directory ``<name>``
    of raw files (see :mod:`hazeline.sources.raw_files`). ``sources`` overrides individual tables with
    another path or a database table. NaN and infinite doubles are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        sources: Mapping[str, str | DatabaseTable] | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._sources = dict(sources or {})
        if unknown_tables := sorted(self._sources.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        if self._is_in_database(name):
            return _replace_missing_with_null(
                database.read(self._spark, name, self._sources[name])
            )
        path = self._path(name)
        if self._is_raw(name, path):
            return _replace_missing_with_null(
                raw_files.to_feed_table(name, raw_files.listed(self._spark, path))
            )
        return _replace_missing_with_null(
            self._spread(
                self._spark.read.schema(SCHEMAS[name]).parquet(path), name, path
            )
        )

    def read_checked(self, name: str) -> DataFrame:
        """Like :meth:`read`, but raise if the source is missing a column instead of filling it with nulls."""
        if not self._is_in_database(name):
            source_columns = self._spark.read.parquet(self._path(name)).columns
            if missing_columns := [
                column
                for column in StructType.fromDDL(SCHEMAS[name]).names
                if column not in source_columns
            ]:
                raise ValueError(
                    f"{name} lacks the columns {', '.join(missing_columns)}"
                )
        return self.read(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        path = self._path(name)
        reader = self._spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores late-arriving files that are more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self._is_raw(name, path):
            return _replace_missing_with_null(
                raw_files.to_feed_table(name, raw_files.read(reader, path))
            )
        # A plain path must be a directory, whereas a glob can also match a single file.
        parent_dir, _, basename = path.rpartition("/")
        stream_df = reader.schema(SCHEMAS[name]).parquet(
            f"{parent_dir or '.'}/{{{basename}}}"
        )
        return _replace_missing_with_null(self._spread(stream_df, name, path))

    def fetched_files(self, name: str) -> DataFrame | None:
        """Return one row per file if the feed is a directory of raw files, otherwise None."""
        if self._is_in_database(name) or not self._is_raw(name, self._path(name)):
            return None
        return raw_files.listed(self._spark, self._path(name))

    def _is_in_database(self, name: str) -> bool:
        return isinstance(self._sources.get(name), DatabaseTable)

    def _path(self, name: str) -> str:
        if self._is_in_database(name):
            raise ValueError(
                f"{name} is in a database, and only files can be read as a stream"
            )
        if name in self._sources:
            return self._sources[name].rstrip("/")
        parquet_path = f"{self._data_dir}/{name}.parquet"
        raw_path = f"{self._data_dir}/{name}"
        storage = Storage(self._spark, parquet_path)
        return (
            raw_path
            if not storage.exists(parquet_path) and storage.exists(raw_path)
            else parquet_path
        )

    @staticmethod
    def _is_raw(name: str, path: str) -> bool:
        return name in raw_files.FEEDS and not path.endswith(".parquet")

    def _spread(self, df: DataFrame, name: str, path: str) -> DataFrame:
        """Repartition a CPU-intensive table whose splits would leave most cores idle; larger tables aren't shuffled."""
        if name not in _CPU_INTENSIVE_TABLES:
            return df
        num_cores = self._spark.sparkContext.defaultParallelism
        size_bytes = (
            Storage(self._spark, path).size_of_few(path, most_files=num_cores) or 0
        )
        num_tasks = min(num_cores, size_bytes // _CPU_INTENSIVE_BYTES_PER_TASK)
        num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
        if num_tasks <= 2 * num_splits:
            return df
        # Streams use all cores, since later micro-batches may be larger than the entire current input.
        return df.repartition(
            num_cores if df.isStreaming else num_tasks, *_CPU_INTENSIVE_TABLES[name]
        )


def _replace_missing_with_null(df: DataFrame) -> DataFrame:
    finite_columns = {
        field.name: finite(field.name)
        for field in df.schema
        if field.dataType == DoubleType()
    }
    return df.withColumns(finite_columns) if finite_columns else df

"""Read feeds directly from the raw fetched files, producing the same columns as their input tables.

Each file is one snapshot. The table's metadata columns are derived from the file path::

    sensor_readings/sensors_20251103_002000Z.csv
    monitor_files/feed=airnow/sector_id=7/latest_20251103_010500Z.geojson
    exclusion_files/list_name=qc/sector_id=7/list_20251103_000000Z.json

If neither the file name nor a ``fetched_at=`` folder contains a timestamp, the fetch time defaults to the
file's modification time. Without a ``sector_id=`` folder, the sector defaults to 0. The file ID is a hash
of the path and fetch time, so files with the same sector and timestamp are applied in an arbitrary but
deterministic order. A sensor snapshot may span several files.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hazeline.functions import times
from hazeline.sources import sensor_csv
from hazeline.sources.schemas import SCHEMAS
from hazeline.storage import Storage

FEEDS = (
    "sensor_readings",
    "monitor_files",
    "detect_files",
    "smoke_files",
    "exclusion_files",
)

_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)[_T](\d\d)(\d\d)(\d\d(?:\.\d+)?)Z"
_EMPTY_URI_AUTHORITY_PATTERN = r"^(\w+:)//(?=/)"


def read(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read one row per file under ``folder`` with a batch or streaming reader. Both skip zero-byte files."""
    return _extract_file_metadata(_read_file_contents(reader, folder))


def listed(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read`, but include zero-byte files by reusing Spark's existing file listing."""
    contents_df = _read_file_contents(spark.read, folder)
    paths = pa.array(
        [
            re.sub(_EMPTY_URI_AUTHORITY_PATTERN, r"\1", path)
            for path in contents_df.inputFiles()
        ],
        pa.string(),
    )
    skipped_paths = (
        spark.createDataFrame(pa.table({"path": paths}))
        .join(contents_df, "path", "left_anti")
        .collect()
    )
    if not skipped_paths:
        return _extract_file_metadata(contents_df)
    storage = Storage(spark, folder)
    empty_files = pa.Table.from_pylist(
        [
            {"path": path, "ms": storage.modified_millis(unquote(path))}
            for (path,) in skipped_paths
        ]
    )
    return _extract_file_metadata(
        contents_df.union(
            spark.createDataFrame(empty_files).select(
                "path", F.timestamp_millis("ms"), F.lit(b"")
            )
        )
    )


def to_feed_table(name: str, files_df: DataFrame) -> DataFrame:
    """Convert fetched files to the schema of the feed's input table."""
    df = (
        sensor_csv.rows(files_df).filter(F.isnotnull("pos"))
        if name == "sensor_readings"
        else files_df
    )
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _read_file_contents(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = (
        reader.option("recursiveFileLookup", True)
        .format("binaryFile")
        .schema(schema)
        .load(folder)
    )
    path = F.regexp_replace("_metadata.file_path", _EMPTY_URI_AUTHORITY_PATTERN, "$1")
    return files_df.select(path.alias("path"), "modificationTime", "content")


def _extract_file_metadata(contents_df: DataFrame) -> DataFrame:
    def extract_partition_value(name: str) -> Column:
        return F.nullif(F.regexp_extract("path", f"/{name}=([^/]+)/", 1), F.lit(""))

    def extract_timestamp(text: Column) -> Column:
        raw_timestamp = F.regexp_extract(text, f".*({_TIMESTAMP_PATTERN})", 1)
        return F.regexp_replace(
            raw_timestamp, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
        ).try_cast("timestamp_ntz")

    last_modified = times.to_naive_utc("modificationTime")
    fetched_at = F.coalesce(
        extract_timestamp(F.substring_index("path", "/", -1)),
        extract_timestamp(extract_partition_value("fetched_at")),
        last_modified,
    )
    return contents_df.select(
        F.xxhash64("path", fetched_at).alias("file_id"),
        "path",
        F.coalesce(extract_partition_value("sector_id"), F.lit("0")).alias("sector_id"),
        fetched_at.alias("fetched_at"),
        last_modified.alias("last_modified"),
        extract_partition_value("feed").alias("feed"),
        extract_partition_value("list_name").alias("list_name"),
        F.col("content").cast("string").alias("body"),
    )

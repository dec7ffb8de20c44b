"""Write features as a single GeoJSON document, with one feature per line so that the file is splittable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.runtime import unique_name
from hazeline.storage import Storage

_HEAD = '{"type":"FeatureCollection","features":['
_TAIL = "]}"


def write_collection(features_df: DataFrame, path: str) -> None:
    """Write the JSON strings in the ``feature`` column as a new UTF-8 FeatureCollection at ``path``.

    Tasks write comma-prefixed lines in parallel. The part files are then streamed into a single file,
    skipping the first comma, so the full document is never held in a row or in memory.
    """
    storage = Storage(features_df.sparkSession, path)
    parts_folder = storage.new_scratch_folder(
        path.rpartition("/")[0], unique_name("parts")
    )
    features_df.select(F.concat(F.lit(","), "feature")).write.mode("append").text(
        parts_folder, compression="none"
    )
    non_empty_parts = [
        f"{parts_folder}/{name}"
        for name in storage.names(parts_folder)
        if storage.size(f"{parts_folder}/{name}")
    ]
    with storage.create(path) as stream:
        stream.write(f"{_HEAD}\n".encode())
        for index, part in enumerate(non_empty_parts):
            storage.copy_into(stream, part, offset=1 if index == 0 else 0)
        stream.write(f"{_TAIL}\n".encode())


def read_collection(spark: SparkSession, path: str, feature_schema: str) -> DataFrame:
    """Read a document written by :func:`write_collection` in parallel, returning one row per feature."""
    lines_df = spark.read.text(path).filter(~F.col("value").isin(_HEAD, _TAIL))
    feature = F.from_json(
        F.regexp_replace("value", "^,", ""), feature_schema, {"mode": "FAILFAST"}
    )
    return lines_df.select(F.inline(F.array(feature)))

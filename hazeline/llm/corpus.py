"""Helpers for reading corpus tables and joining results to documents without column name collisions."""

import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.arrays import CHUNK_BYTES
from hazeline.operators.joins import lookup
from hazeline.runtime import default_option, materialize
from hazeline.storage import Storage

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]
MOST_BROADCAST_ROWS = 250_000
_BYTES_PER_TASK = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give each core an input split."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= num_cores:
        return docs
    size_bytes = Storage(spark, path).size(path)
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about ``CHUNK_BYTES`` for actions run inside the context.

    Spark's default batches hold up to 10,000 texts, and each is stored twice off-heap and again in the Python worker.
    """
    return default_option(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES
    )


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def document_key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if the row count is small; otherwise joins shuffle them."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MOST_BROADCAST_ROWS
        else materialized
    )


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on :data:`DOCUMENT_KEY`, nesting the original document columns in the ``row`` struct."""
    return lookup(
        docs.select(F.struct("*").alias("row"), *document_key()),
        results,
        DOCUMENT_KEY,
        how,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on :data:`DOCUMENT_KEY`, preserving all document columns."""
    return join_on_document_key(
        docs, broadcast_if_small(rejected.select(DOCUMENT_KEY).distinct()), "anti"
    ).select("row.*")


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Embed a small table in the query plan, so that reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )

"""Session-level helpers for shared scratch space, lineage truncation and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.storage import Storage

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 250_000

# These options don't affect results, so the jobs also run in a session started without them.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code, but generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_option_users = Counter()
_option_users_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with :data:`SESSION_OPTIONS`; the caller sets the master and resources."""
    return SparkSession.builder.appName("hazeline").config(map=SESSION_OPTIONS)


@contextmanager
def default_option(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Set a Spark option for the duration of the block, unless the user has already set it.

    Options are session-wide, so concurrent blocks are reference-counted and the last to exit unsets the option.
    """
    with _option_users_lock:
        if (
            is_managed := _option_users[spark, name] > 0
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _option_users[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _option_users_lock:
                _option_users[spark, name] -= 1
                if not _option_users[spark, name]:
                    del _option_users[spark, name]
                    spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return sc.getCheckpointDir()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def unique_name(label: str) -> str:
    return f"hazeline-{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory; it is removed when the application exits."""
    root = get_shared_dir(spark)
    return Storage(spark, root).new_scratch_folder(root, unique_name(label))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Unlike a cache, the data survives executor loss, and downstream joins are planned from its actual size.
    """
    spark = rows.sparkSession
    staging_dir = create_scratch_dir(spark, "stage")
    rows.write.parquet(staging_dir, mode="append")
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expression only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into each filter, which would parse
    a document several times. Filters on a generator's output are not pushed below the generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *(passthrough_cols if len(passthrough_cols) < len(rows.columns) else ["*"]),
        F.inline(F.array(values)),
    )


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution (AQE) won't resize.

    Uses ``spark.sql.shuffle.partitions``, capped at the core count in local mode, where extra tasks only add overhead.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if _is_local_mode(spark)
        else shuffle_partitions
    )


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into :func:`get_fixed_partition_count` partitions, for compute-intensive stages.

    AQE coalesces partitions by byte size and would leave such a stage with only a few tasks.
    """
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about ``count`` rows by ``keys``, for stages that hold a whole partition in memory.

    AQE only coalesces partitions, based on their compressed size. Here the partition count scales with the row count,
    so each task gets about :data:`ROWS_PER_TASK` rows regardless of table size. Smaller inputs are left to AQE.
    """
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(
        max(
            count // ROWS_PER_TASK + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently; wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

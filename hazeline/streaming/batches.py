"""Start streaming queries that write each micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.jobs.context import Run
from hazeline.runtime import SHUFFLE_PARTITIONS, get_fixed_partition_count
from hazeline.sinks.warehouse import Commit

BatchHandler = Callable[[DataFrame, int], None]

_start_lock = Lock()


def make_idempotent_handler(
    context: Run, writer_name: str, process_batch: Callable[[Commit, DataFrame], None]
) -> BatchHandler:
    """Return a handler that commits each micro-batch with its batch ID, so that replayed batches are skipped."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with context.warehouse.commit(writer_name) as commit:
            if batch_id > commit.state.get("batch", -1):
                process_batch(commit, batch_df)
                commit.state["batch"] = batch_id
            else:
                # Stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    return handle_batch


def start(
    context: Run,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query from its checkpoint, which is stored in the warehouse alongside its output tables."""
    trigger_interval = context.settings.trigger_interval
    conf = context.spark.conf
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{context.warehouse.root}/_checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    # A query copies the session config at startup and keeps one state store per shuffle partition.
    with _start_lock:
        original_partitions = conf.get(SHUFFLE_PARTITIONS)
        conf.set(SHUFFLE_PARTITIONS, get_fixed_partition_count(context.spark))
        try:
            return writer.start()
        finally:
            conf.set(SHUFFLE_PARTITIONS, original_partitions)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()

"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantlake.session import with_settings
from plantlake.tables.history import StreamBatch

BatchHandler = Callable[[DataFrame, StreamBatch], object]

# Always use the RocksDB state store, with changelog checkpointing, so that state can exceed executor memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: A directory on shared storage for progress and state. A job restarted with the
            same directory resumes where it stopped.
        interval: The trigger interval, such as ``"10 seconds"``. If unset, the job
            processes all available data and then stops.
        partitions: Shuffle partitions for this job, overriding the session's. This fixes the number of
            state stores on the first run, and each store writes one file per micro-batch.
        publish_at_once: Whether to run a no-data micro-batch to emit finalized windows immediately.
            Otherwise they are emitted with the next input, which halves the batch count on a busy feed.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None
    publish_at_once: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark configuration overrides for this job."""
        overrides = dict(_ROCKSDB_STATE_STORE_CONF)
        if self.partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
        if not self.publish_at_once:
            overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        return overrides


def _create_stream_writer(
    stream: DataFrame, options: StreamOptions
) -> DataStreamWriter:
    """Create a stream writer in a separate session, so that the job's settings don't affect other queries.

    The query is therefore not listed in the caller's session; use the handle returned when it starts.
    """
    writer = with_settings(stream, options.settings()).writeStream
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", options.checkpoint).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, with the batch identifier that tables record."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, StreamBatch(query_id, batch_id))

    return (
        _create_stream_writer(stream, options)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def append_to_folder(
    stream: DataFrame, output_dir: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends each row exactly once to a Parquet directory, which other streams can read."""
    return _create_stream_writer(stream, options).start(output_dir, "parquet")

"""Batch handlers that write a stream's output to a versioned table exactly once.

Spark retries a micro-batch that failed before its progress was checkpointed. Writes are idempotent:
the table skips any batch already recorded in its history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plantlake.operators.mutate import MergeRule
from plantlake.streaming.runner import BatchHandler
from plantlake.tables.changes import merge
from plantlake.tables.history import StreamBatch
from plantlake.tables.versioned import VersionedTable

# Partition expression for windowed tables, so that a batch rewrites only the days it affects.
BY_WINDOW_DAY = "date(window_start)"


def _make_stateful_handler(
    table: VersionedTable, handler: BatchHandler
) -> BatchHandler:
    """Wrap a handler to fully consume skipped batches, since a stateful query saves state as its rows are read."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if table.versions.made_by(batch):
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch)

    return process_batch


def make_overwrite_handler(table: VersionedTable) -> BatchHandler:
    """Create a complete-mode handler that overwrites the table with each batch's result."""
    return _make_stateful_handler(
        table, lambda batch_df, batch: table.overwrite(batch_df, batch=batch)
    )


def make_accumulate_handler(
    table: VersionedTable, rule: MergeRule, partition_by: str | None = None
) -> BatchHandler:
    """Create a handler that merges each batch's aggregates into those of the query's earlier batches.

    A query with a new checkpoint reprocesses its input from the start, so its first batch overwrites
    any rows left by another query.
    """

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if batch.is_first:
            table.overwrite(batch_df, partition_by=partition_by, batch=batch)
        else:
            merge(table, batch_df, rule, batch=batch)

    return write_batch


def make_upsert_handler(
    table: VersionedTable, keys: Sequence[str], partition_by: str | None = None
) -> BatchHandler:
    """Create an update-mode handler that upserts the groups changed by each batch."""
    return _make_stateful_handler(
        table,
        make_accumulate_handler(
            table, MergeRule(keys, null_keys_match=True), partition_by
        ),
    )

"""Streaming jobs that write row-level readings from the feed to tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantlake.operators.dedupe import get_first_per_key, get_last_per_key
from plantlake.operators.plants import join_plants
from plantlake.operators.quality import (
    READING_RULES,
    Rules,
    compute_quality_metrics,
    filter_valid_readings,
)
from plantlake.session import run_concurrently
from plantlake.streaming.runner import StreamOptions, for_each_batch
from plantlake.tables.changes import insert_new, merge
from plantlake.tables.history import StreamBatch
from plantlake.tables.readings import BY_DAY
from plantlake.tables.versioned import VersionedTable


def log_quality(
    log: VersionedTable,
    readings: DataFrame,
    batch: StreamBatch,
    rules: Rules = READING_RULES,
) -> None:
    """Append the :func:`compute_quality_metrics` result for one micro-batch to a log table."""
    log.append(
        compute_quality_metrics(readings, rules).selectExpr(
            f"{batch.number}L AS micro_batch", "*"
        ),
        batch=batch,
    )


def append_quality_gold(
    readings: DataFrame,
    plants: DataFrame,
    gold: VersionedTable,
    quality_log: VersionedTable,
    options: StreamOptions,
    rules: Rules = READING_RULES,
) -> StreamingQuery:
    """Append valid readings to gold, enriched with plant data, and log the validation failure counts."""

    def validate_and_enrich(df: DataFrame) -> DataFrame:
        return join_plants(filter_valid_readings(df, rules), plants, "left")

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: gold.append(validate_and_enrich(batch_df), batch=batch),
                lambda: log_quality(quality_log, batch_df, batch, rules),
            ],
        )

    gold.ensure(validate_and_enrich(readings).schema)
    return for_each_batch(readings, append_batch, options)


def append_first_deliveries(
    feed: DataFrame, table: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Append the feed deduplicated by id, keeping the lowest ``batch_no`` however late a duplicate arrives.

    Ids are checked against the target table, which avoids unbounded streaming state. Only files
    whose id range overlaps the batch's are scanned.
    """

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        insert_new(
            table, get_first_per_key(batch_df, ["id"], ["batch_no"]), batch=batch
        )

    table.ensure(feed.schema)
    return for_each_batch(feed, append_batch, options)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate readings by id, keeping the row with the highest ``batch_no``."""
    return get_last_per_key(feed, ["id"], ["batch_no"]).drop("batch_no")


def upsert_readings(
    feed: DataFrame, table: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert the feed into a readings table, keeping the latest delivery of each id."""

    def upsert_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        merge(table, get_latest_deliveries(batch_df), batch=batch)

    table.ensure(feed.drop("batch_no").schema, BY_DAY)
    return for_each_batch(feed, upsert_batch, options)

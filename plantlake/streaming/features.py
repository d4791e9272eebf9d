"""Incremental updates of lag features from new, late and corrected readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantlake.operators.features import FEATURE_INPUTS
from plantlake.plans.features import FEATURE_READINGS, FEATURES, update_features
from plantlake.schemas import FEATURE_SCHEMA
from plantlake.streaming.details import get_latest_deliveries
from plantlake.streaming.runner import StreamOptions, for_each_batch
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch
from plantlake.tables.readings import BY_DAY, ReadingTable


def maintain_features(
    feed: DataFrame, database: Database, options: StreamOptions
) -> StreamingQuery:
    """Update the feature table after each batch to match a full rebuild from the latest delivery of each id.

    A correction can remove a reading from an arbitrarily old window, so readings are stored in a table
    instead of streaming state. After ``start_feature_upkeep``, the feed extends the history it loaded.
    """

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        update_features(database, get_latest_deliveries(batch_df), batch)

    feature_inputs = feed.select(*FEATURE_INPUTS, "batch_no")
    ReadingTable(database, FEATURE_READINGS).ensure(
        feature_inputs.drop("batch_no").schema
    )
    database.table(FEATURES).ensure(FEATURE_SCHEMA, BY_DAY)
    return for_each_batch(feature_inputs, process_batch, options)

"""Streaming inference with a status model, and model quality monitoring."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from plantlake.ml.metrics import confusion_counts, weighted_f1
from plantlake.ml.model import StatusModel, with_predictions
from plantlake.ml.registry import ModelRegistry
from plantlake.operators.joins import UNIFORM_SALTS
from plantlake.sources.parquet import read_parquet
from plantlake.sources.scratch import staged
from plantlake.streaming.runner import StreamOptions, append_to_folder, for_each_batch
from plantlake.streaming.sinks import BY_WINDOW_DAY
from plantlake.tables.changes import replace_rows
from plantlake.tables.history import StreamBatch
from plantlake.tables.versioned import VersionedTable, partition_name_sql

QUALITY_WINDOW = "5 minutes"


def append_predictions(
    readings: DataFrame,
    model: StatusModel,
    output_dir: str,
    options: StreamOptions,
    num_salts: int = UNIFORM_SALTS,
) -> StreamingQuery:
    """Append each reading with its ``prediction`` to a directory. The model is fixed until the query restarts.

    If the model's encodings are too large to broadcast, each device's readings are salted across ``num_salts`` tasks.
    """
    return append_to_folder(
        model.predict(readings, stream_salts=num_salts), output_dir, options
    )


def read_predictions(
    spark: SparkSession, predictions_dir: str, reading_schema: StructType
) -> DataFrame:
    """Read the output of :func:`append_predictions` for readings with the given schema."""
    return read_parquet(
        spark,
        [predictions_dir],
        StructType([*reading_schema, StructField("prediction", StringType())]),
    )


def append_served_predictions(
    readings: DataFrame,
    registry: ModelRegistry,
    table: VersionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Score each micro-batch with the registry's current serving models and append it to a table.

    Promotions and rollbacks take effect without a restart. ``shadow_prediction`` comes from the
    candidate model, if any. Without a production model, ``model_version`` and ``prediction`` are null.
    """
    load_model = lru_cache(maxsize=2)(registry.load)

    def score_readings(
        df: DataFrame, production_version: int | None, candidate_version: int | None
    ) -> DataFrame:
        versions = {
            "prediction": production_version,
            "shadow_prediction": candidate_version,
        }
        models = {
            name: load_model(version)
            for name, version in versions.items()
            if version is not None
        }
        prediction_cols = [
            col(name) if name in models else lit(None).cast("string").alias(name)
            for name in versions
        ]
        version_col = lit(production_version).cast("bigint").alias("model_version")
        return with_predictions(df, models).select(
            *df.columns, version_col, *prediction_cols
        )

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        table.append(score_readings(batch_df, *registry.serving()), batch=batch)

    table.ensure(score_readings(readings, None, None).schema)
    return for_each_batch(readings, append_batch, options)


def maintain_model_quality(
    readings: DataFrame,
    model: StatusModel,
    confusion_table: VersionedTable,
    quality_table: VersionedTable,
    options: StreamOptions,
    window_duration: str = QUALITY_WINDOW,
    num_salts: int = UNIFORM_SALTS,
) -> StreamingQuery:
    """Maintain the model's confusion matrix and weighted F1 per time window. Late readings update their window.

    State is one count per window, label and prediction, regardless of input volume. Each batch
    emits only the changed counts, and F1 is recomputed only for their windows.
    """
    counts = confusion_counts(
        model.predict(readings, stream_salts=num_salts),
        [window("reading_time", window_duration)],
    )
    counts = counts.selectExpr(
        "window.start AS window_start", "label", "prediction", "count"
    )
    schemas = {
        confusion_table: counts.schema,
        quality_table: weighted_f1(counts, ["window_start"]).schema,
    }

    def update_metrics(batch_df: DataFrame, batch: StreamBatch) -> None:
        for table, schema in schemas.items():
            # A query with a new checkpoint recounts from the start, so clear any earlier query's results.
            if (
                batch.is_first
                and table.latest().row_count
                and not table.latest().contains(batch)
            ):
                table.create(schema, partition_by=BY_WINDOW_DAY)
        with staged(
            batch_df, days=f"collect_set({partition_name_sql(BY_WINDOW_DAY)})"
        ) as (changed_counts, metrics):
            days = metrics["days"]
            windows = changed_counts.select("window_start")
            replace_rows(
                confusion_table,
                changed_counts.drop("count"),
                changed_counts,
                days,
                batch,
            )
            window_counts = confusion_table.read(partitions=days).join(
                windows, "window_start", "left_semi"
            )
            replace_rows(
                quality_table,
                windows,
                weighted_f1(window_counts, ["window_start"]),
                days,
                batch,
            )

    for table, schema in schemas.items():
        table.ensure(schema, BY_WINDOW_DAY)
    return for_each_batch(counts, update_metrics, options, "update")

"""Sessionize a model's fault predictions on the live feed into one alert per device and incident."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plantlake.functions.readings import FAULT, IS_FAULTY, all_valid
from plantlake.ml.model import StatusModel
from plantlake.operators.dedupe import get_first_per_key
from plantlake.sources.scratch import staged
from plantlake.streaming.runner import StreamOptions, for_each_batch
from plantlake.tables.changes import read_appended_rows, insert_new, replace_rows
from plantlake.tables.history import StreamBatch
from plantlake.tables.versioned import VersionedTable, partition_name_sql

# Session gap: a predicted fault starts a new alert if it occurs more than this long after the device's previous one.
ALERT_GAP = "5 minutes"

_ALERT_SCHEMA = """
    device_id string, alert_start timestamp_ntz, alert_end timestamp_ntz,
    fault_readings bigint, confirmed_readings bigint
"""
_START_DATE_PARTITION = "date(alert_start)"
_COUNT_COLUMNS = ("fault_readings", "confirmed_readings")


def _score_fault_hits(readings: DataFrame, model: StatusModel) -> DataFrame:
    """Score readings and return each ``id`` with a ``hit`` struct, which is null unless the reading is a fault hit.

    The struct holds the device, the reading time and whether the reported status ``confirms`` the prediction.
    """
    is_hit = f"device_id IS NOT NULL AND reading_time IS NOT NULL AND {all_valid()} AND prediction = '{FAULT}'"
    hit_expr = f"IF({is_hit}, struct(device_id, reading_time, {IS_FAULTY} AS confirms), NULL) AS hit"
    return model.predict(readings).selectExpr("id", hit_expr)


def _aggregate_hit_intervals(hits: DataFrame, gap: str) -> DataFrame:
    """Pre-aggregate each device's hits into intervals using tumbling windows of length ``gap``.

    Hits in the same window always belong to the same alert. The number of rows to sort per device is
    therefore bounded by the time range, regardless of the number of hits.
    """
    return (
        hits.groupBy("device_id", window("reading_time", gap))
        .agg(
            F.min("reading_time").alias("alert_start"),
            F.max("reading_time").alias("alert_end"),
            count("*").alias("fault_readings"),
            count_if("confirms").alias("confirmed_readings"),
        )
        .drop("window")
    )


def _merge_intervals(intervals: DataFrame, gap: str) -> DataFrame:
    """Merge each device's intervals that overlap or are within ``gap`` of each other."""
    window_spec = "PARTITION BY device_id ORDER BY alert_start, alert_end"
    previous_max_end = f"max(alert_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*", f"alert_start > {previous_max_end} + INTERVAL {gap} AS starts_anew"
        )
        .selectExpr("*", f"count_if(starts_anew) OVER ({window_spec}) AS alert_no")
        .groupBy("device_id", "alert_no")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("alert_end").alias("alert_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def maintain_fault_alerts(
    feed: DataFrame,
    model: StatusModel,
    scored_table: VersionedTable,
    alerts_table: VersionedTable,
    options: StreamOptions,
    gap: str = ALERT_GAP,
) -> StreamingQuery:
    """Maintain a table of alerts: sessions of a device's hits, with their time range and status-confirmed count.

    A hit is the first record for an ID, if it has three valid readings and the model predicts a fault.
    ``scored_table`` tracks processed IDs for deduplication. There is no watermark, so a late hit can
    always extend an alert or merge two.
    """

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        scored_version = insert_new(
            scored_table,
            _score_fault_hits(get_first_per_key(batch_df, ["id"], ["batch_no"]), model),
            batch=batch,
        )
        new_intervals = _aggregate_hit_intervals(
            read_appended_rows(scored_table, scored_version)
            .filter("hit IS NOT NULL")
            .select("hit.*"),
            gap,
        )
        time_ranges = new_intervals.groupBy("device_id").agg(
            F.min("alert_start").alias("first"), F.max("alert_end").alias("last")
        )
        is_within_gap = f"alert_end + INTERVAL {gap} >= first AND alert_start <= last + INTERVAL {gap}"
        candidate_alerts = (
            alerts_table.read()
            .join(time_ranges, "device_id")
            .filter(is_within_gap)
            .drop("first", "last")
        )
        with staged(
            candidate_alerts,
            days=f"collect_set({partition_name_sql(_START_DATE_PARTITION)})",
        ) as (candidate_alerts, metrics):
            merged_alerts = _merge_intervals(
                candidate_alerts.unionByName(new_intervals), gap
            )
            replace_rows(
                alerts_table,
                candidate_alerts.select("device_id", "alert_start"),
                merged_alerts,
                metrics["days"],
                batch,
            )

    scored_table.ensure(_score_fault_hits(feed, model).schema)
    alerts_table.ensure(StructType.fromDDL(_ALERT_SCHEMA), _START_DATE_PARTITION)
    return for_each_batch(feed, process_batch, options)

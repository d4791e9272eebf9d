"""Streaming counts and averages over the feed.

Each function starts one query on a stream of readings and maintains its result in a table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plantlake.functions.times import from_event_time, to_event_time
from plantlake.operators.mutate import MergeRule
from plantlake.operators.plants import count_plant_mappings
from plantlake.operators.windows import (
    DISPLAY_ROWS,
    FLEET_GROUP_COLUMNS,
    PLANT_GROUP_COLUMNS,
    TOTAL_COLUMNS,
    WINDOW_COLUMNS,
    merge_totals,
    compute_average_voltage,
    select_window_metrics,
    aggregate_window_totals_from_mappings,
    get_latest_windows,
    aggregate_window_totals,
    with_average,
)
from plantlake.schemas import STATUS
from plantlake.sources.scratch import materialize
from plantlake.streaming.runner import StreamOptions, append_to_folder, for_each_batch
from plantlake.streaming.sinks import (
    BY_WINDOW_DAY,
    make_accumulate_handler,
    make_overwrite_handler,
    make_upsert_handler,
)
from plantlake.tables.history import StreamBatch
from plantlake.tables.versioned import VersionedTable

ALLOWED_LATENESS = "10 minutes"
DEVICE_STATUS_KEYS = ("device_id", STATUS)

_PLANT_TOTALS_MERGE_RULE = MergeRule(
    keys=("window_start", *PLANT_GROUP_COLUMNS),
    update={
        **{name: f"target.{name} + source.{name}" for name in TOTAL_COLUMNS},
        "average": "try_divide(target.voltage_sum + source.voltage_sum, target.voltages + source.voltages)",
    },
    null_keys_match=True,
)


def maintain_running_average(
    readings: DataFrame, table: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Overwrite the table after each batch with the all-time mean voltage per device type and status."""
    averages = compute_average_voltage(readings)
    table.ensure(averages.schema)
    return for_each_batch(averages, make_overwrite_handler(table), options, "complete")


def maintain_sliding_windows(
    readings: DataFrame, table: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert the fleet window metrics changed by each batch. Late readings are never dropped."""
    windows = select_window_metrics(aggregate_window_totals(readings))
    table.ensure(windows.schema)
    return for_each_batch(
        windows,
        make_upsert_handler(
            table, ("window_start", *FLEET_GROUP_COLUMNS), BY_WINDOW_DAY
        ),
        options,
        "update",
    )


def publish_final_windows(
    readings: DataFrame,
    output_dir: str,
    options: StreamOptions,
    watermark_delay: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each fleet window once, when event time has advanced ``watermark_delay`` past its end.

    The window's state is then evicted, and any further readings for it are dropped. The query's
    progress reports show the watermark as converted by :func:`to_event_time`.
    """
    events = readings.dropna(subset="reading_time").withColumn(
        "reading_time", expr(to_event_time("reading_time"))
    )
    windows = select_window_metrics(
        aggregate_window_totals(events.withWatermark("reading_time", watermark_delay))
    )
    ntz_windows = windows.withColumns(
        {bound: expr(from_event_time(bound)) for bound in WINDOW_COLUMNS}
    )
    return append_to_folder(ntz_windows, output_dir, options)


def maintain_device_activity(
    readings: DataFrame,
    table: VersionedTable,
    options: StreamOptions,
    after_write: Callable[[StreamBatch], None] | None = None,
) -> StreamingQuery:
    """Maintain the reading count and latest reading time per device and status.

    ``after_write`` is called after each batch is committed to the table. If it fails, the query fails
    too, and the batch is retried on restart without being counted twice.
    """
    activity = readings.groupBy(*DEVICE_STATUS_KEYS).agg(
        expr("count(1) AS count"), expr("max(reading_time) AS last_reading_time")
    )
    upsert = make_upsert_handler(table, DEVICE_STATUS_KEYS)

    def write_batch(rows: DataFrame, batch: StreamBatch) -> None:
        upsert(rows, batch)
        if after_write:
            after_write(batch)

    table.ensure(activity.schema)
    return for_each_batch(activity, write_batch, options, "update")


def _materialize_plant_listings(plants: DataFrame) -> DataFrame:
    """Materialize the device-to-plant mappings at query start to avoid recomputing them in every batch."""
    return materialize(count_plant_mappings(plants, "plant_id", "plant_type"))


def keep_plant_windows(
    readings: DataFrame,
    plants: DataFrame,
    table: VersionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain window metrics per plant. Late readings are never dropped.

    State per plant and window would grow without bound, so the query is stateless: each batch's
    totals are added to those in the table.
    """

    def compute_totals(rows: DataFrame) -> DataFrame:
        return with_average(aggregate_window_totals_from_mappings(rows, plant_mappings))

    plant_mappings = _materialize_plant_listings(plants)
    table.ensure(compute_totals(readings).schema)
    accumulate = make_accumulate_handler(table, _PLANT_TOTALS_MERGE_RULE, BY_WINDOW_DAY)
    return for_each_batch(
        readings, lambda rows, batch: accumulate(compute_totals(rows), batch), options
    )


def keep_display(
    readings: DataFrame,
    table: VersionedTable,
    options: StreamOptions,
    plants: DataFrame | None = None,
    rows: int = DISPLAY_ROWS,
) -> StreamingQuery:
    """Overwrite the table after each batch with the latest window metrics, per plant if ``plants`` is given.

    Rows are ranked by their grouping keys alone, and groups are never deleted. A group that leaves
    the top N therefore cannot re-enter it, so the displayed rows are the only state the job needs.
    """

    def compute_totals(df: DataFrame) -> DataFrame:
        return (
            aggregate_window_totals(df)
            if plant_mappings is None
            else aggregate_window_totals_from_mappings(df, plant_mappings)
        )

    def refresh_display(batch_df: DataFrame, batch: StreamBatch) -> None:
        latest_windows = get_latest_windows(compute_totals(batch_df), rows)
        if not batch.is_first:
            latest_windows = get_latest_windows(
                merge_totals(latest_windows, table.read().drop("average")), rows
            )
        table.overwrite(with_average(latest_windows), batch=batch)

    plant_mappings = None if plants is None else _materialize_plant_listings(plants)
    table.ensure(with_average(compute_totals(readings)).schema)
    return for_each_batch(readings, refresh_display, options)

"""Data profiling: row counts, value frequencies, reporting gaps, lateness and distribution drift."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, window

from plantlake.functions.readings import (
    all_valid,
    any_sentinel,
    any_valid,
    null_if_sentinel,
)
from plantlake.functions.sql import array_of
from plantlake.functions.times import epoch_micros
from plantlake.operators.joins import join_dimension
from plantlake.operators.tuning import coalesce_for_sketches
from plantlake.schemas import SENSOR_COLUMNS
from plantlake.sources.scratch import materialize

DRIFT_PERCENTILES = (5, 50, 95)
PERCENTILE_ACCURACY = 1000
GAP_RESOLUTION = "1 hour"
MIN_DAILY_VOLUME_RATIO = 0.1

_MICROS_PER_MINUTE = 60 * 10**6


def value_counts(rows: DataFrame, column: str, rarest_first: bool = False) -> DataFrame:
    """Count the occurrences of each value in a column, including null, ordered by count and then by value."""
    return (
        rows.groupBy(column)
        .count()
        .orderBy("count", column, ascending=[rarest_first, True])
    )


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Return one row with the device count, the time range, and row counts by reading validity."""
    conditions = {
        "total_rows": "true",
        "all_good_rows": all_valid(),
        "any_good_rows": any_valid(),
        "bad_rows": any_sentinel(),
    }
    count_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    ]
    time_range_exprs = (
        "min(reading_time) AS first_reading_time",
        "max(reading_time) AS last_reading_time",
    )
    return readings.selectExpr(
        "count(DISTINCT device_id) AS devices", *time_range_exprs, *count_exprs
    )


def detect_reporting_period(
    readings: DataFrame, min_volume_ratio: float = MIN_DAILY_VOLUME_RATIO
) -> tuple[date | None, date | None]:
    """Return the first and last day with at least ``min_volume_ratio`` of peak daily volume, to exclude clock resets."""
    daily_counts = (
        readings.dropna(subset="reading_time")
        .groupBy(expr("date(reading_time) AS day"))
        .count()
    )
    active_days = daily_counts.withColumn("most", expr("max(count) OVER ()")).filter(
        col("count") >= min_volume_ratio * col("most")
    )
    return tuple(active_days.selectExpr("min(day)", "max(day)").first())


def find_reporting_gaps(
    readings: DataFrame,
    group_cols: Sequence[str],
    period: tuple[date, date],
    resolution: str = GAP_RESOLUTION,
) -> DataFrame:
    """Find runs of empty time windows between each group's first and last reading within ``period``.

    Readings are first reduced to distinct windows, so the number of windows bounds the rows per group.
    """
    period_readings = readings.filter(
        expr("date(reading_time)").between(*map(lit, period))
    )
    windows = period_readings.select(
        *group_cols, window("reading_time", resolution)
    ).distinct()
    next_start = f"lead(window.start) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY window.start)"
    gaps = windows.selectExpr(
        *group_cols, "window.end AS silent_from", f"{next_start} AS silent_until"
    )
    return gaps.filter("silent_from < silent_until")


def count_readings_by_delay(feed: DataFrame) -> DataFrame:
    """Count readings by ``minutes_behind`` the maximum event time of all earlier batches, rounded up.

    This is lateness as a watermark measures it. A reading newer than that maximum has a delay of 0.
    """
    event_times = feed.dropna(subset="reading_time").selectExpr(
        "batch_no", f"{epoch_micros('reading_time')} AS micros"
    )
    prior_batches_window = (
        "OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    max_event_times = materialize(
        event_times.groupBy("batch_no").agg(
            expr(f"max(max(micros)) {prior_batches_window} AS newest")
        )
    )
    delay_minutes = f"greatest((newest - micros + {_MICROS_PER_MINUTE - 1}) DIV {_MICROS_PER_MINUTE}, 0)"
    return (
        join_dimension(event_times, max_event_times, ["batch_no"])
        .groupBy(expr(f"{delay_minutes} AS minutes_behind"))
        .count()
    )


def count_rows_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``reading_date``, with one column per named table. Days missing from a table count as 0."""
    date_dfs = [
        rows.selectExpr("date(reading_time) AS reading_date", f"{index} AS origin")
        for index, rows in enumerate(tables.values())
    ]
    count_exprs = [
        expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, date_dfs).groupBy("reading_date").agg(*count_exprs)


def compute_percentile_drift(
    history: DataFrame,
    current: DataFrame,
    percentiles: Sequence[int] = DRIFT_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of valid readings per device type for two periods, and their ``shift``.

    Each task emits a fixed-size sketch per device type, so the readings themselves aren't shuffled.
    """
    quantiles = array_of(f"{percentile / 100}D" for percentile in percentiles)

    def aggregate_percentiles(rows: DataFrame, output_col: str) -> DataFrame:
        percentiles_sql = ", ".join(
            f"percentile_approx({null_if_sentinel(column)}, {quantiles}, {PERCENTILE_ACCURACY}) AS {column}"
            for column in SENSOR_COLUMNS
        )
        per_type = (
            coalesce_for_sketches(rows)
            .groupBy("device_type")
            .agg(expr(f"struct({percentiles_sql}) AS {output_col}"))
        )
        return per_type.selectExpr("struct(device_type) AS type", output_col)

    comparisons = array_of(
        f"struct('{column}' AS reading_name, {percentile} AS percentile_no,"
        f" earlier.{column}[{index}] AS history_value, later.{column}[{index}] AS current_value)"
        for column in SENSOR_COLUMNS
        for index, percentile in enumerate(percentiles)
    )
    return (
        aggregate_percentiles(history, "earlier")
        .join(aggregate_percentiles(current, "later"), "type")
        .selectExpr("type.device_type", f"inline({comparisons})")
        .selectExpr("*", "current_value - history_value AS shift")
        .filter("shift IS NOT NULL")
    )

"""Lagged features: each reading gets its device's means over the last completed five-minute window.

Among a device's non-empty windows, the latest one ending at or before a reading immediately precedes
the reading's own window. The as-of join therefore reduces to a lag over windows followed by an
equi-join, which avoids a range join. The lag runs over aggregated rows, at most 288 per device per
day regardless of reading volume. The join is salted to handle skewed windows, which occur when a
device's clock is stuck.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from plantlake.operators.joins import join_salted
from plantlake.schemas import LAGGED_MEAN_COLUMNS, SENSOR_COLUMNS

FEATURE_WINDOW = "5 minutes"
FEATURE_INPUTS = ("id", "device_id", "reading_time", *SENSOR_COLUMNS)

_DEVICE_WINDOW_KEYS = ["device_id", "window_start"]
_OVER_DEVICE_WINDOWS = "OVER (PARTITION BY device_id ORDER BY window_start)"
_WINDOW_FEATURES = f"struct(window_end, {', '.join(LAGGED_MEAN_COLUMNS)})"


@dataclass(frozen=True)
class FeatureLookup:
    """Columns to look up in a feature table that has one row per key."""

    table: DataFrame
    columns: Sequence[str]
    keys: Sequence[str] = ("id",)


def _with_window_start(readings: DataFrame) -> DataFrame:
    """Add ``window_start``, dropping readings with a null time."""
    return readings.withColumn(
        "window_start", window("reading_time", FEATURE_WINDOW)["start"]
    )


def _assign_feature_windows(readings: DataFrame) -> DataFrame:
    """Add ``window_start``, dropping readings with a null device or time."""
    return _with_window_start(readings.filter("device_id IS NOT NULL"))


def _aggregate_means(windowed: DataFrame) -> DataFrame:
    mean_exprs = [
        f"avg({sensor_col}) AS {mean_col}"
        for sensor_col, mean_col in zip(SENSOR_COLUMNS, LAGGED_MEAN_COLUMNS)
    ]
    agg_exprs = [f"window_start + INTERVAL {FEATURE_WINDOW} AS window_end", *mean_exprs]
    return windowed.groupBy(*_DEVICE_WINDOW_KEYS).agg(*map(expr, agg_exprs))


def compute_window_means(readings: DataFrame) -> DataFrame:
    """Compute the means of the three sensor columns per device and five-minute window."""
    return _aggregate_means(_with_window_start(readings))


def with_lagged_means(
    readings: DataFrame, others: DataFrame | None = None
) -> DataFrame:
    """Add the end time and means of the device's previous non-empty window, dropping readings that have none.

    Rows in ``others``, such as the history before a live feed, contribute to the windows but aren't returned.
    """
    windowed = _assign_feature_windows(readings)
    all_windowed = (
        windowed
        if others is None
        else _assign_feature_windows(
            readings.unionByName(others, allowMissingColumns=True)
        )
    )
    lagged = (
        _aggregate_means(all_windowed)
        .selectExpr(
            *_DEVICE_WINDOW_KEYS,
            f"lag({_WINDOW_FEATURES}) {_OVER_DEVICE_WINDOWS} AS _lagged",
        )
        .filter("_lagged IS NOT NULL")
    )
    return join_salted(windowed, lagged, _DEVICE_WINDOW_KEYS).select(
        *readings.columns, "_lagged.*"
    )


def compute_lagged_features(
    readings: DataFrame, others: DataFrame | None = None
) -> DataFrame:
    """Return only the id and lagged mean columns from :func:`with_lagged_means`."""
    return with_lagged_means(readings, others).select("id", *LAGGED_MEAN_COLUMNS)


def with_features(rows: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
    """Left-join the feature columns of each lookup. Unmatched rows get nulls."""
    for lookup in lookups:
        features = lookup.table.select(*lookup.keys, *lookup.columns)
        rows = rows.join(features, list(lookup.keys), "left").select(
            *rows.columns, *lookup.columns
        )
    return rows

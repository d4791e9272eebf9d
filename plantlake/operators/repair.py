"""Imputation of sentinel values from other readings of the same device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from plantlake.functions.readings import (
    SENTINEL_VALUE,
    any_sentinel,
    null_if_sentinel,
    is_sentinel,
)
from plantlake.functions.sql import all_of, any_of
from plantlake.operators.mutate import delete_rows
from plantlake.operators.ordering import (
    plan_group_slicing,
    with_nearest_values,
    with_neighbours,
)
from plantlake.operators.slicing import Slicing
from plantlake.schemas import SENSOR_COLUMNS

DEVICE_KEY = ("device_id",)
DEVICE_ORDER_COLUMNS = ("reading_time", "id")
NEIGHBOUR_DIRECTIONS = ("previous", "next")


def device_slicing(readings: DataFrame, slices: int | None = None) -> Slicing:
    """Plan a ``slicing`` from ``readings`` for use with the functions in this module."""
    return plan_group_slicing(readings, DEVICE_KEY, DEVICE_ORDER_COLUMNS, slices)


def _value_or_zero(direction: str, column: str) -> str:
    return f"IF({direction} IS NULL, 0D, {direction}.{column})"


def with_adjacent_readings(
    readings: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` per device, using 0 where there is no adjacent row."""
    windowed = with_neighbours(
        readings, DEVICE_KEY, DEVICE_ORDER_COLUMNS, columns, slicing=slicing
    )
    neighbour_exprs = [
        f"{_value_or_zero(direction, column)} AS {direction}_{column}"
        for column in columns
        for direction in NEIGHBOUR_DIRECTIONS
    ]
    return windowed.selectExpr("* EXCEPT (previous, next)", *neighbour_exprs)


def compute_interpolations(
    readings: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    sentinel: float = SENTINEL_VALUE,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return the rows containing the sentinel, with all ``columns`` set to the mean of the two adjacent rows.

    A missing neighbour counts as 0, and a neighbour's value is used as is, even if it is null or the
    sentinel. :func:`count_interpolation_risks` reports how often that happens, and
    :func:`compute_nearest_good_repairs` avoids it.
    """
    bad_rows = with_neighbours(
        readings,
        DEVICE_KEY,
        DEVICE_ORDER_COLUMNS,
        columns,
        any_sentinel(columns, sentinel),
        slicing,
    )
    means = {
        column: expr(
            f"({_value_or_zero('previous', column)} + {_value_or_zero('next', column)}) / 2"
        )
        for column in columns
    }
    return bad_rows.withColumns(means).drop(*NEIGHBOUR_DIRECTIONS)


def apply_interpolations(
    readings: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    sentinel: float = SENTINEL_VALUE,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return all readings, replacing rows containing the sentinel with the output of :func:`compute_interpolations`."""
    unchanged = delete_rows(readings, any_sentinel(columns, sentinel))
    return unchanged.unionByName(
        compute_interpolations(readings, columns, sentinel, slicing)
    )


def count_interpolation_risks(
    readings: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    sentinel: float = SENTINEL_VALUE,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Count bad rows per device, and the cases where :func:`compute_interpolations` is unreliable."""
    neighbour_cols = [
        f"{direction}.{column}"
        for direction in NEIGHBOUR_DIRECTIONS
        for column in columns
    ]
    risk_conditions = {
        "bad_rows": "true",
        "at_edge": any_of(f"{direction} IS NULL" for direction in NEIGHBOUR_DIRECTIONS),
        "bad_neighbour": any_sentinel(neighbour_cols, sentinel),
        "null_neighbour": any_of(
            f"{direction} IS NOT NULL AND {direction}.{column} IS NULL"
            for direction in NEIGHBOUR_DIRECTIONS
            for column in columns
        ),
        "still_bad": any_of(
            all_of(
                is_sentinel(f"{direction}.{column}", sentinel)
                for direction in NEIGHBOUR_DIRECTIONS
            )
            for column in columns
        ),
    }
    bad_rows = with_neighbours(
        readings,
        DEVICE_KEY,
        DEVICE_ORDER_COLUMNS,
        columns,
        any_sentinel(columns, sentinel),
        slicing,
    )
    return bad_rows.groupBy(*DEVICE_KEY).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in risk_conditions.items()
        )
    )


def compute_nearest_good_repairs(
    readings: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    sentinel: float = SENTINEL_VALUE,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return the rows containing the sentinel, with only the sentinel values imputed.

    Each is replaced by the mean of the device's nearest earlier and later valid values in that column,
    falling back to whichever exists, then to null. Rows with a null device ID or timestamp are never
    used for imputation, and their own sentinel values become null.
    """
    has_device_and_time = "device_id IS NOT NULL AND reading_time IS NOT NULL"
    valid_value_exprs = {
        column: f"IF({has_device_and_time}, {null_if_sentinel(column, sentinel)}, NULL)"
        for column in columns
    }
    bad_rows = with_nearest_values(
        readings,
        DEVICE_KEY,
        DEVICE_ORDER_COLUMNS,
        valid_value_exprs,
        any_sentinel(columns, sentinel),
        slicing,
    )

    def impute_column(column: str) -> Column:
        estimate = f"coalesce((earlier_{column} + later_{column}) / 2, earlier_{column}, later_{column})"
        return expr(
            f"IF({is_sentinel(column, sentinel)}, IF({has_device_and_time}, {estimate}, NULL), {column})"
        )

    return bad_rows.withColumns(
        {column: impute_column(column) for column in columns}
    ).select(*readings.columns)

"""Sentinel values, status codes and SQL expressions for validating sensor readings."""

from collections.abc import Mapping, Sequence

from plantlake.functions.sql import all_of, any_of, double_literal, text_literal
from plantlake.schemas import SENSOR_COLUMNS, STATUS

# Values emitted by the devices: the sentinel for a failed measurement, the statuses for a corrupted row,
# a healthy device and a faulty device, and known mistyped device ids mapped to their corrections.
SENTINEL_VALUE = 999.99
CORRUPTED = "CORRUPTED"
NOMINAL = "NOMINAL"
FAULT = "FAULT"
DEVICE_ID_CORRECTIONS = {"7G007TTTTT": "7G007T"}

IS_CORRUPTED = f"{STATUS} = '{CORRUPTED}'"
HAS_USABLE_STATUS = f"{STATUS} != '{CORRUPTED}'"
IS_ABNORMAL = f"{STATUS} != '{NOMINAL}'"
IS_FAULTY = f"{STATUS} = '{FAULT}'"


def is_sentinel(column: str, sentinel: float = SENTINEL_VALUE) -> str:
    """Return a predicate matching the sentinel value. Nulls don't match."""
    return f"{column} = {double_literal(sentinel)}"


def is_valid_reading(column: str, sentinel: float = SENTINEL_VALUE) -> str:
    """Return a predicate matching values that are neither null nor the sentinel."""
    return f"{column} != {double_literal(sentinel)}"


def null_if_sentinel(column: str, sentinel: float = SENTINEL_VALUE) -> str:
    """Return an expression that replaces the sentinel with null."""
    return f"IF({is_valid_reading(column, sentinel)}, {column}, NULL)"


def any_sentinel(
    columns: Sequence[str] = SENSOR_COLUMNS, sentinel: float = SENTINEL_VALUE
) -> str:
    """Return a predicate matching rows with the sentinel in any of ``columns``."""
    return any_of(is_sentinel(column, sentinel) for column in columns)


def any_valid(
    columns: Sequence[str] = SENSOR_COLUMNS, sentinel: float = SENTINEL_VALUE
) -> str:
    """Return a predicate matching rows with a valid reading in any of ``columns``."""
    return any_of(is_valid_reading(column, sentinel) for column in columns)


def all_valid(
    columns: Sequence[str] = SENSOR_COLUMNS, sentinel: float = SENTINEL_VALUE
) -> str:
    """Return a predicate matching rows with a valid reading in all of ``columns``."""
    return all_of(is_valid_reading(column, sentinel) for column in columns)


def is_mistyped_device_id(
    corrections: Mapping[str, str] = DEVICE_ID_CORRECTIONS,
) -> str:
    """Return a predicate matching rows whose ``device_id`` is a known typo."""
    return any_of(f"device_id = {text_literal(typo)}" for typo in corrections)


def corrected_device(corrections: Mapping[str, str] = DEVICE_ID_CORRECTIONS) -> str:
    """Return an expression for ``device_id`` with known typos corrected."""
    branches = [
        f"WHEN {text_literal(typo)} THEN {text_literal(correct_id)}"
        for typo, correct_id in corrections.items()
    ]
    return (
        f"CASE device_id {' '.join(branches)} ELSE device_id END"
        if branches
        else "device_id"
    )

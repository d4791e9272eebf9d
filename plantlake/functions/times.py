"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Casting between ``timestamp`` and ``timestamp_ntz`` uses the session time zone and shifts values
that fall in a daylight-saving gap. These expressions use offsets from the epoch instead.
"""

from datetime import datetime, timezone

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_IN_2000_YEARS = 730_485 * 86_400 * 10**6


def epoch_micros(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` expression to microseconds since the epoch."""
    return f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"


def to_event_time(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` expression to a ``timestamp`` exactly 2000 years later, for watermarking.

    The initial watermark is 1970, so without the shift older readings (e.g. after a clock reset) would be dropped.
    """
    return f"timestamp_micros({epoch_micros(timestamp)} + {_MICROS_IN_2000_YEARS})"


def from_event_time(event_time: str) -> str:
    """Convert an event time back to ``timestamp_ntz``. Inverse of :func:`to_event_time`."""
    return f"{_EPOCH} + (unix_micros({event_time}) - {_MICROS_IN_2000_YEARS}) * INTERVAL '0.000001' SECOND"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))

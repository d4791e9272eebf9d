"""Helpers for estimating DataFrame sizes and avoiding expensive query plans."""

from pyspark.sql import DataFrame

MAX_SKETCHES = 20_000

# Target minimum number of files per write, subject to the rows-per-file limits.
TARGET_FILE_COUNT = 24
MIN_FILE_ROWS = 40_000
MAX_FILE_ROWS = 8_000_000

_MIN_VALUE_BYTES = 8
_TYPICAL_STORED_ROW_BYTES = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_small(rows: DataFrame) -> bool:
    """Whether a DataFrame's estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated or measured size is within the broadcast threshold.

    A filtered table is estimated at its full size, so the data is measured if :func:`is_estimated_small` is false.
    """
    if is_estimated_small(rows):
        return True
    threshold = _get_broadcast_threshold(rows)
    if threshold < 0 or rows.count() * len(rows.columns) * _MIN_VALUE_BYTES > threshold:
        return False
    return (
        rows.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").collect()[0][0]
        <= threshold
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if :func:`is_estimated_small` is true, so aggregations avoid a shuffle."""
    return rows.coalesce(1) if is_estimated_small(rows) else rows


def compute_max_rows_per_file(rows: DataFrame) -> int:
    """Compute the row limit per file. Each file is read or rewritten by one task, so even small tables need several."""
    return min(
        max(
            estimate_size_bytes(rows) // _TYPICAL_STORED_ROW_BYTES // TARGET_FILE_COUNT,
            MIN_FILE_ROWS,
        ),
        MAX_FILE_ROWS,
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since a single task merges the per-partition sketches."""
    return rows.coalesce(MAX_SKETCHES)


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    The optimizer would inline their expressions into a regular filter and evaluate them several
    times per row. Using a generator prevents this.
    """
    return rows.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")

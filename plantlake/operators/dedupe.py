"""Deduplication and duplicate detection.

These functions use aggregations rather than window functions, so duplicates are partially aggregated
before the shuffle and a hot key does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from plantlake.functions.sql import quoted
from plantlake.sources.scratch import materialize


def _values(rows: DataFrame, keys: Sequence[str]) -> str:
    return f"struct({', '.join(quoted(name) for name in rows.columns if name not in keys)})"


def deduplicate_and_flag_conflicts(
    rows: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep one row per key, flagging keys with conflicting rows as ``ambiguous``."""
    value_struct = _values(rows, keys)
    min_max = rows.groupBy(*keys).agg(
        expr(f"min({value_struct}) AS least"), expr(f"max({value_struct}) AS greatest")
    )
    return min_max.selectExpr(
        *keys, "least.*", "least != greatest AS ambiguous"
    ).select(*rows.columns, "ambiguous")


def deduplicate_and_drop_conflicts(
    rows: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Deduplicate identical rows and drop all rows of any key with conflicting values."""
    return (
        deduplicate_and_flag_conflicts(rows, keys)
        .filter("NOT ambiguous")
        .drop("ambiguous")
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, "min_by")


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, "max_by")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    selected = rows.groupBy(*keys).agg(
        expr(
            f"{agg_func}({_values(rows, keys)}, struct({', '.join(order_by)})) AS chosen"
        )
    )
    return selected.select(
        *(name if name in keys else f"chosen.{quoted(name)}" for name in rows.columns)
    )


def find_duplicate_source_keys(
    target: DataFrame, source: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the duplicate keys in ``source``, flagging those that would make a merge into ``target`` fail."""
    row_counts = source.groupBy(*source.columns).agg(expr("count(1) AS _copies"))
    duplicate_keys = materialize(
        row_counts.groupBy(key)
        .agg(expr("sum(_copies) AS source_rows"), expr("count(1) AS distinct_rows"))
        .filter("source_rows > 1")
    )
    matched_keys = (
        target.select(key)
        .join(duplicate_keys, key, "left_semi")
        .distinct()
        .withColumn("_blocked", lit(True))
    )
    return duplicate_keys.join(matched_keys, key, "left").selectExpr(
        "* EXCEPT (_blocked)", "_blocked IS TRUE AS blocks_merge"
    )


def find_duplicates_ignoring_key(rows: DataFrame, key: str = "id") -> DataFrame:
    """Return groups of rows that differ only in the unique ``key``, with their smallest key and count (``copies``)."""
    value_cols = [name for name in rows.columns if name != key]
    groups = rows.groupBy(*value_cols).agg(
        F.min(key).alias(f"first_{key}"), expr("count(1) AS copies")
    )
    return groups.filter("copies > 1").select(f"first_{key}", "copies", *value_cols)

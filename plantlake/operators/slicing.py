"""Range partitioning and rank selection without a global sort.

Both start from a bounded sample of the keys. The sample only affects load balancing;
any sample gives the same result. Keys are SQL expressions, sorted ascending with nulls first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from plantlake.sources.scratch import materialize

# Slices are hash-partitioned across tasks, so several per core are needed to balance the load.
SLICES_PER_CORE = 8
MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 2**16
SAMPLED_KEYS_PER_SLICE = 8
SAMPLED_KEYS_FOR_RANK = 10_000
DIRECTLY_RANKED_KEYS = 400_000

_KEY_JSON = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _sort_key(keys: Sequence[str]) -> Column:
    """Combine the key expressions into a single comparable struct."""
    return expr(
        "struct("
        + ", ".join(f"{key} AS key_{index}" for index, key in enumerate(keys))
        + ")"
    )


def _sample_sorted_keys(keys: DataFrame, sample_size: int, total: int) -> list[str]:
    """Return about ``sample_size`` sorted ``key`` values as JSON, or all of them if ``total`` is no larger."""
    sample = keys.sample(sample_size / total, seed=0) if total > sample_size else keys
    return [
        row[0]
        for row in sample.orderBy("key")
        .limit(2 * sample_size)
        .select(to_json("key", _KEY_JSON))
        .collect()
    ]


def _json_literal(json_text: str, data_type: DataType) -> Column:
    """Embed a value of any size as a single plan node, which the optimizer constant-folds into a literal."""
    return from_json(lit(json_text), data_type, _KEY_JSON)


@dataclass(frozen=True)
class Slicing:
    """Range boundaries over ``keys``. They apply to any table with those keys, and slice ids preserve key order."""

    keys: Sequence[str]
    cuts: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        num_slices: int | None = None,
        total: int | None = None,
    ) -> "Slicing":
        """Compute boundaries that split ``rows`` into slices of roughly equal size.

        ``num_slices`` is rounded up to a power of two. It defaults to a few per core, subject to the
        slice size limits. Pass the row count as ``total``, if known, to avoid counting.
        """
        total = rows.count() if total is None else total
        if num_slices is None:
            rows_per_slice = total // (
                SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
            )
            num_slices = min(
                total // min(max(rows_per_slice, MIN_SLICE_ROWS), MAX_SLICE_ROWS),
                MAX_SLICES,
            )
        if num_slices <= 1:
            return cls(keys)
        num_slices = 2 ** (num_slices - 1).bit_length()
        sample = _sample_sorted_keys(
            rows.select(_sort_key(keys).alias("key")),
            SAMPLED_KEYS_PER_SLICE * num_slices,
            total,
        )
        return cls(
            keys,
            (
                [
                    sample[len(sample) * index // num_slices]
                    for index in range(1, num_slices)
                ]
                if sample
                else ()
            ),
        )

    def numbered(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add each row's zero-based slice id as ``output_column``.

        Uses a binary search with one projection per step, which stays within whole-stage codegen.
        """
        rows = rows.withColumns({output_column: lit(0), "_key": _sort_key(self.keys)})
        boundaries_type = ArrayType(rows.schema["_key"].dataType)
        stride = len(self.cuts) + 1
        while stride > 1:
            midpoints = _json_literal(
                f"[{','.join(self.cuts[stride // 2 - 1 :: stride])}]", boundaries_type
            )
            upper_half = when(
                col("_key") >= get(midpoints, output_column), 1
            ).otherwise(0)
            rows = rows.withColumn(
                output_column, shiftleft(output_column, 1) + upper_half
            )
            stride //= 2
        return rows.drop("_key")


def is_in_top_n(
    rows: DataFrame,
    order_by: Sequence[str],
    n: int,
    total: int | None = None,
    top_k_threshold: int = DIRECTLY_RANKED_KEYS,
) -> Column:
    """Return a predicate matching the first ``n`` rows ordered by ``order_by``, including ties.

    Avoids sorting or shuffling the table by using counts to narrow the search to at most ``top_k_threshold`` keys.
    """
    total = rows.count() if total is None else total
    if n <= 0 or n >= total:
        return lit(n > 0)
    return _sort_key(order_by) <= _select_key_at_rank(
        rows.select(_sort_key(order_by).alias("key")), n, total, top_k_threshold
    )


def split_at_rank(
    rows: DataFrame, order_by: Sequence[str], n: int, total: int
) -> tuple[DataFrame, DataFrame]:
    """Split into exactly the first ``n`` rows by ``order_by`` and the rest. Tied rows must be exact duplicates."""
    if n <= 0 or n >= total:
        return rows.filter(lit(n > 0)), rows.filter(lit(n <= 0))
    key = _sort_key(order_by)
    boundary = _select_key_at_rank(
        rows.select(key.alias("key")), n, total, DIRECTLY_RANKED_KEYS
    )
    count_lt, count_le = rows.select(
        count_if(key < boundary), count_if(key <= boundary)
    ).first()
    if count_le == n:
        return rows.filter(key <= boundary), rows.filter(key > boundary)
    tied_rows = rows.filter(key == boundary)
    return (
        rows.filter(key < boundary).union(tied_rows.limit(n - count_lt)),
        rows.filter(key > boundary).union(tied_rows.limit(count_le - n)),
    )


def _select_key_at_rank(
    keys: DataFrame, rank: int, total: int, top_k_threshold: int
) -> Column:
    """Return the key at the one-based ``rank`` using Floyd-Rivest selection.

    Picks two sampled pivots expected to bracket the target and verifies them by counting. Recurses
    between the pivots, or outside them in the rare case of an unrepresentative sample.
    """
    if total <= top_k_threshold:
        return _select_key_by_top_k(keys, rank, total)
    key = col("key")
    key_type = keys.schema["key"].dataType
    sample = _sample_sorted_keys(
        keys, min(SAMPLED_KEYS_FOR_RANK, top_k_threshold), total
    ) or _sample_sorted_keys(keys.limit(1), 1, 1)
    estimated_index = len(sample) * rank // total
    margin = 2 * math.isqrt(len(sample))
    low = _json_literal(sample[max(estimated_index - margin, 0)], key_type)
    high = _json_literal(
        sample[min(estimated_index + margin, len(sample) - 1)], key_type
    )
    counts = keys.select(
        *map(count_if, (key < low, key <= low, key < high, key <= high))
    )
    count_lt_low, count_le_low, count_lt_high, count_le_high = counts.collect()[0]
    if count_lt_low < rank <= count_le_low:
        return low
    if count_lt_high < rank <= count_le_high:
        return high
    if rank <= count_lt_low:
        candidates = keys.filter(key < low)
        offset = 0
        num_candidates = count_lt_low
    elif rank <= count_lt_high:
        candidates = keys.filter((key > low) & (key < high))
        offset = count_le_low
        num_candidates = count_lt_high - count_le_low
    else:
        candidates = keys.filter(key > high)
        offset = count_le_high
        num_candidates = total - count_le_high
    return _select_key_at_rank(
        materialize(candidates) if num_candidates > top_k_threshold else candidates,
        rank - offset,
        num_candidates,
        top_k_threshold,
    )


def _select_key_by_top_k(keys: DataFrame, rank: int, total: int) -> Column:
    """Return the key at ``rank`` using a top-k query from the nearer end of the sort order."""
    if 2 * rank <= total:
        top_k = keys.orderBy("key").limit(rank)
        target_key = F.max("key")
    else:
        top_k = keys.orderBy(desc("key")).limit(total - rank + 1)
        target_key = F.min("key")
    return _json_literal(
        top_k.select(to_json(target_key, _KEY_JSON)).collect()[0][0],
        keys.schema["key"].dataType,
    )

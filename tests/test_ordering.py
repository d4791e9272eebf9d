"""Tests for group slicing. Windows and ranks must match a full sort of the group for any slice boundaries."""

import pytest

from plantlake.operators.ordering import plan_group_slicing
from tests.support import START


def sort_by_time(rows):
    return sorted(
        rows,
        key=lambda row: (row.reading_time is None, row.reading_time or START, row.id),
    )


def test_skewed_group_is_distributed_across_slices(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS device")
    sliced_df = plan_group_slicing(skewed_df, ["device"], ["id"], slices=16).numbered(
        skewed_df, "slice"
    )
    rows_per_slice = dict(sliced_df.groupBy("slice").count().collect())
    assert sum(rows_per_slice.values()) == 20_000
    assert max(rows_per_slice.values()) < 3 * 20_000 / 16

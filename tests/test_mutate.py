"""Tests for merge, update, delete and deduplication operators."""

import pytest

from plantlake.operators.dedupe import (
    get_first_per_key,
    get_last_per_key,
    find_duplicate_source_keys,
    deduplicate_and_drop_conflicts,
)
from plantlake.operators.mutate import (
    MergeRule,
    delete_rows,
    merge_rows,
    diff_rows,
    update_rows,
)
from plantlake.sources.literal import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "id bigint, name string, value double"
    )


def test_merge_upserts_rows_including_null_values(frame):
    merged_df = merge_rows(
        frame((1, "a", 1.0), (2, "b", 2.0)), frame((2, None, None), (3, "c", 3.0))
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "a", 1.0),
        (2, None, None),
        (3, "c", 3.0),
    ]


def test_merge_matches_null_keys_only_when_enabled(frame):
    target_df = frame((None, "old", 1.0))
    source_df = frame((None, "new", 2.0))
    assert collect_sorted_rows(merge_rows(target_df, source_df)) == [
        (None, "new", 2.0),
        (None, "old", 1.0),
    ]
    assert collect_sorted_rows(
        merge_rows(target_df, source_df, MergeRule(["id"], null_keys_match=True))
    ) == [(None, "new", 2.0)]


def test_merge_updates_only_listed_columns_and_inserts_full_rows(frame):
    merged_df = merge_rows(
        frame((1, "a", 1.0)),
        frame((1, "x", 5.0), (2, "y", 6.0)),
        MergeRule(["id"], ["value"]),
    )
    assert collect_sorted_rows(merged_df) == [(1, "a", 5.0), (2, "y", 6.0)]


def test_merge_supports_update_expressions_and_delete_condition(frame):
    rule = MergeRule(
        ["id"], {"value": "target.value + source.value"}, delete_when="name = 'gone'"
    )
    source_df = frame((1, None, 5.0), (2, "gone", 0.0), (3, "gone", 0.0))
    assert collect_sorted_rows(
        merge_rows(frame((1, "a", 1.0), (2, "b", 2.0)), source_df, rule)
    ) == [(1, "a", 6.0)]


def test_merge_preserves_target_column_types(spark, frame):
    source_df = create_local_dataframe(
        spark, [(7, 2, "b")], "value int, id int, name string"
    )
    merged_df = merge_rows(frame((1, "a", 1.0)), source_df)
    assert merged_df.dtypes == frame().dtypes
    assert collect_sorted_rows(merged_df) == [(1, "a", 1.0), (2, "b", 7.0)]


def test_delete_and_update_skip_rows_where_condition_is_null(frame):
    df = frame((1, "a", 1.0), (2, None, 2.0))
    assert collect_sorted_rows(delete_rows(df, "name = 'a'")) == [(2, None, 2.0)]
    assert collect_sorted_rows(update_rows(df, {"value": "0"}, "name = 'a'")) == [
        (1, "a", 0.0),
        (2, None, 2.0),
    ]


def test_update_evaluates_assignments_against_original_row(frame):
    assert collect_sorted_rows(
        update_rows(frame((1, "a", 5.0)), {"id": "value", "value": "id"})
    ) == [(5, "a", 1.0)]


def test_update_rejects_unknown_column(frame):
    with pytest.raises(ValueError, match="colour"):
        update_rows(frame(), {"colour": "'red'"})


def test_deduplication_collapses_exact_duplicates_and_drops_conflicts(frame):
    source_df = frame(
        (1, None, 1.0), (1, None, 1.0), (2, "b", None), (2, "b", 0.0), (3, "c", 3.0)
    )
    assert collect_sorted_rows(deduplicate_and_drop_conflicts(source_df)) == [
        (1, None, 1.0),
        (3, "c", 3.0),
    ]
    assert collect_sorted_rows(
        find_duplicate_source_keys(frame((1, "a", 0.0)), source_df)
    ) == [(1, 2, 1, True), (2, 2, 2, False)]


def test_first_and_last_per_key_return_whole_rows(frame):
    df = frame((1, None, 1.0), (1, "middle", 2.0), (1, "last", 3.0))
    assert collect_sorted_rows(get_first_per_key(df, ["id"], ["value"])) == [
        (1, None, 1.0)
    ]
    assert collect_sorted_rows(get_last_per_key(df, ["id"], ["value"])) == [
        (1, "last", 3.0)
    ]


def test_diff_reports_change_type_and_changed_columns(frame):
    old_df = frame((1, None, 1.0), (2, "b", None), (3, "c", 3.0))
    new_df = frame((1, None, 1.0), (2, None, 2.0), (4, None, None))
    assert collect_sorted_rows(diff_rows(old_df, new_df)) == [
        (2, "update", "name,value"),
        (3, "delete", None),
        (4, "insert", None),
    ]

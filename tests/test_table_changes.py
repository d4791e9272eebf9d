"""Tests for DELETE, UPDATE and MERGE on versioned tables, which rewrite only affected partitions."""

import pytest

from plantlake.operators.mutate import MergeRule
from plantlake.schemas import SENSOR_COLUMNS
from plantlake.session import temporary_settings
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.literal import create_local_dataframe
from plantlake.tables import changes
from plantlake.tables.changes import (
    AmbiguousMergeError,
    read_change_log,
    delete,
    insert_new,
    merge,
    move_rows,
    replace_rows,
    update,
)
from plantlake.tables.maintenance import compact
from plantlake.tables.versioned import ConstraintViolationError, VersionedTable
from tests.support import (
    BAD_VALUE,
    Reading,
    assert_same_rows,
    list_data_files,
    generate_messy_readings,
    make_readings_df,
    collect_sorted_rows,
)

ROWS = sorted(generate_messy_readings(40, seed=1))


@pytest.fixture
def four_files(spark, table):
    """Return a table with IDs 0 to 39 in four partitions of one file each."""
    table.overwrite(make_readings_df(spark, ROWS), partition_by="id DIV 10")
    return table


def count_retained_files(table):
    return len(list_data_files(table, 0) & list_data_files(table))


def counts(version):
    return (
        version.rows_inserted,
        version.rows_updated,
        version.rows_deleted,
        version.row_count,
    )


def test_delete_rewrites_only_affected_partitions(four_files):
    assert counts(delete(four_files, "id IN (3, 4)")) == (0, 0, 2, 38)
    assert count_retained_files(four_files) == 3
    assert_same_rows(four_files.read(), ROWS[:3] + ROWS[5:])
    assert counts(delete(four_files, "id IN (3, 4)")) == (0, 0, 0, 38)
    assert_same_rows(four_files.read(0), ROWS)


def test_update_rewrites_only_affected_partitions(four_files):
    assert counts(update(four_files, {"device_id": "'new'"}, "id = 39")) == (
        0,
        1,
        0,
        40,
    )
    assert count_retained_files(four_files) == 3
    assert_same_rows(
        four_files.read(), [*ROWS[:-1], ROWS[-1]._replace(device_id="new")]
    )


def test_history_records_operation_details(spark, four_files):
    delete(four_files, "id = 1")
    update(four_files, {"reading_1": "0"}, "id = 2")
    four_files.append(make_readings_df(spark, []))
    details = dict(four_files.history().select("table_version", "detail").collect())
    assert details == {
        0: None,
        1: "WHERE id = 1",
        2: "SET reading_1 = 0 WHERE id = 2",
        3: None,
    }


def test_table_supports_dml_after_all_rows_are_deleted(spark, four_files):
    assert counts(delete(four_files, "true")) == (0, 0, 40, 0)
    assert (
        counts(delete(four_files, "id = 1"))
        == counts(update(four_files, {"id": "2"}, "id = 1"))
        == (0, 0, 0, 0)
    )
    assert counts(merge(four_files, make_readings_df(spark, [Reading(1)]))) == (
        1,
        0,
        0,
        1,
    )


def test_delete_handles_special_characters_in_table_path(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "Werk Süd 100%"))
    table.overwrite(make_readings_df(spark, ROWS), rows_per_file=10)
    delete(table, "id > 0")
    assert_same_rows(table.read(), ROWS[:1])


def test_update_enforces_constraints(four_files):
    four_files.add_constraint("counted", "id >= 0")
    with pytest.raises(ConstraintViolationError):
        update(four_files, {"id": "id - 1"})
    assert_same_rows(four_files.read(), ROWS)


def test_merge_upserts_rows_idempotently(spark, four_files):
    source_rows = generate_messy_readings(8, seed=2, first_id=35)
    assert counts(merge(four_files, make_readings_df(spark, source_rows))) == (
        3,
        5,
        0,
        43,
    )
    assert counts(merge(four_files, make_readings_df(spark, source_rows))) == (
        0,
        8,
        0,
        43,
    )
    assert_same_rows(four_files.read(), ROWS[:35] + source_rows)


def test_merge_rewrites_only_affected_partitions(spark, four_files):
    merge(four_files, make_readings_df(spark, [Reading(0), Reading(39), Reading(99)]))
    assert count_retained_files(four_files) == 2


def test_merge_supports_partial_update_and_conditional_delete(spark, four_files):
    rule = MergeRule(["id"], update=SENSOR_COLUMNS, delete_when="device_id = 'gone'")
    source_rows = [
        Reading(0),
        Reading(1, device_id="gone"),
        Reading(98, device_id="gone"),
        Reading(99),
    ]
    assert counts(merge(four_files, make_readings_df(spark, source_rows), rule)) == (
        1,
        1,
        1,
        40,
    )
    assert_same_rows(
        four_files.read(), [(*ROWS[0][:5], 1.0, 2.0, 3.0), *ROWS[2:], Reading(99)]
    )


def test_merge_supports_null_safe_key_matching(spark, table):
    schema = "name string, count bigint"
    table.overwrite(create_local_dataframe(spark, [("a", 1), (None, 2)], schema))
    rule = MergeRule(["name"], null_keys_match=True)
    merge(table, create_local_dataframe(spark, [("it's", 3), (None, 4)], schema), rule)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("it's", 3), (None, 4)]


def test_merge_rejects_multiple_source_rows_matching_one_target_row(spark, four_files):
    with pytest.raises(AmbiguousMergeError):
        merge(
            four_files, make_readings_df(spark, [Reading(1), Reading(1), Reading(99)])
        )
    assert four_files.latest().number == 0


def test_merge_rejects_duplicate_matches_when_another_row_is_deleted(spark, four_files):
    source_df = make_readings_df(
        spark, [Reading(1), Reading(1), Reading(2, device_id="gone")]
    )
    with pytest.raises(AmbiguousMergeError):
        merge(
            four_files, source_df, MergeRule(["id"], delete_when="device_id = 'gone'")
        )
    assert_same_rows(four_files.read(), ROWS)


def test_merge_updates_or_deletes_all_target_rows_with_duplicate_keys(spark, table):
    table.overwrite(
        make_readings_df(spark, [Reading(1), Reading(1), Reading(2), Reading(2)])
    )
    source_rows = [Reading(1, device_id="new"), Reading(2, device_id="gone")]
    version = merge(
        table,
        make_readings_df(spark, source_rows),
        MergeRule(["id"], delete_when="device_id = 'gone'"),
    )
    assert counts(version) == (0, 2, 2, 2)
    assert collect_sorted_rows(table.read()) == [source_rows[0]] * 2


def test_version_metadata_size_and_file_system_calls_are_independent_of_file_count(
    spark, database, monkeypatch
):
    locate_calls = []
    original_locate = HadoopFileSystem.locate
    costs = []
    monkeypatch.setattr(
        HadoopFileSystem,
        "locate",
        lambda fs, path: locate_calls.append(path) or original_locate(fs, path),
    )
    for table_name, rows_per_file in [("some", 5), ("many", 1)]:
        table = database.table(table_name)
        table.overwrite(
            make_readings_df(spark, ROWS),
            partition_by="id DIV 10",
            rows_per_file=rows_per_file,
        )
        assert len(list_data_files(table)) == 40 // rows_per_file
        locate_calls.clear()
        versions = [
            delete(table, "id = 3"),
            merge(table, make_readings_df(spark, [Reading(15)])),
        ]
        compact(table)
        costs.append(
            (len(locate_calls), [len(version.to_json()) for version in versions])
        )
    assert costs[0] == costs[1]


def test_replace_rows_matches_by_key_within_given_partitions(spark, four_files):
    keys_df = create_local_dataframe(spark, [(1,), (2,)], "id bigint")
    assert counts(
        replace_rows(
            four_files,
            keys_df,
            make_readings_df(spark, [Reading(1), Reading(77)]),
            ["0"],
        )
    ) == (2, 0, 2, 40)
    assert count_retained_files(four_files) == 3
    assert collect_sorted_rows(four_files.read(partitions=["7"])) == [Reading(77)]
    assert_same_rows(four_files.read(), [ROWS[0], Reading(1), *ROWS[3:], Reading(77)])


def test_move_rows_retry_quarantines_rows_unchanged_and_exactly_once(
    database, four_files, monkeypatch
):
    quarantine_table = database.table("quarantine")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes, "delete", lambda *_: 1 / 0)
        move_rows(four_files, quarantine_table, "id < 5")
    move_rows(four_files, quarantine_table, "id < 5")
    assert_same_rows(quarantine_table.read(), ROWS[:5])
    assert_same_rows(four_files.read(), ROWS[5:])


def test_merge_inserts_all_unmatched_duplicate_source_rows(spark, four_files):
    assert counts(
        merge(four_files, make_readings_df(spark, [Reading(99), Reading(99)]))
    ) == (2, 0, 0, 42)


def test_insert_new_preserves_existing_rows_and_files(spark, four_files):
    assert counts(
        insert_new(four_files, make_readings_df(spark, [Reading(39), Reading(40)]))
    ) == (1, 0, 0, 41)
    assert count_retained_files(four_files) == 4
    assert_same_rows(four_files.read(), [*ROWS, Reading(40)])


def test_deleting_entire_partition_does_not_rewrite_other_partitions(spark, table):
    table.overwrite(
        make_readings_df(spark, ROWS), partition_by=f"reading_1 <=> {BAD_VALUE}"
    )
    delete(table, f"reading_1 = {BAD_VALUE}")
    assert count_retained_files(table) == len(list_data_files(table)) == 1
    assert_same_rows(table.read(), [row for row in ROWS if row.reading_1 != BAD_VALUE])


def test_change_log_lists_row_changes_per_version(spark, four_files):
    merge(
        four_files,
        make_readings_df(
            spark, [ROWS[0], ROWS[1]._replace(device_id="new"), Reading(99)]
        ),
    )
    delete(four_files, "id = 20")
    expected = [
        (1, 1, "update", "device_id"),
        (1, 99, "insert", None),
        (2, 20, "delete", None),
    ]
    assert collect_sorted_rows(read_change_log(four_files)) == expected
    assert collect_sorted_rows(read_change_log(four_files, since=2)) == []


@pytest.mark.parametrize("broadcast_limit", ["4k", "-1"])
def test_merge_into_large_table_joins_only_candidate_rows(
    spark, table, monkeypatch, broadcast_limit
):
    table.overwrite(
        spark.range(5000).selectExpr("id", "id AS value"), partition_by="id DIV 2500"
    )
    target_row_counts = []
    original_traced_merge = changes.traced_merge

    def traced_merge_spy(target, source, rule):
        target_row_counts.append(target.count())
        return original_traced_merge(target, source, rule)

    monkeypatch.setattr(changes, "traced_merge", traced_merge_spy)
    source_df = create_local_dataframe(
        spark, [(4998, -1), (4999, None), (5000, 7)], "id bigint, value bigint"
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert counts(
            merge(table, source_df, MergeRule(["id"], delete_when="value < 0"))
        ) == (1, 1, 1, 5000)
    assert target_row_counts == [2]
    assert collect_sorted_rows(table.read()) == [
        *((row_id, row_id) for row_id in range(4998)),
        (4999, None),
        (5000, 7),
    ]

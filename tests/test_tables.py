"""Tests for versioned table writes, schema enforcement, constraints and version history."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from plantlake.schemas import READING_SCHEMA
from plantlake.tables.versioned import (
    ConstraintViolationError,
    UnknownColumnsError,
    VersionedTable,
)
from tests.support import BAD_VALUE, Reading, make_readings_df, collect_sorted_rows


def test_finds_latest_version_for_any_history_length(spark, table):
    for version_number in range(20):
        table.create(READING_SCHEMA)
        assert VersionedTable(spark, table.location).latest().number == version_number


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException, match="sensor on fire"):
        table.overwrite(
            spark.range(0, 8, 1, 2).selectExpr(
                "IF(id = 7, raise_error('sensor on fire'), id) AS id"
            )
        )
    assert table.latest().number == 0
    assert table.read().count() == 3


def test_commit_from_stale_version_is_rejected(spark, table):
    stale_version = table.create(READING_SCHEMA)
    VersionedTable(spark, table.location).append(make_readings_df(spark, [Reading(1)]))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, "DELETE", [])
    assert collect_sorted_rows(table.read()) == [Reading(1)]


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, table):
    table.create(READING_SCHEMA)
    table.append(make_readings_df(spark, [Reading(1)]).select("reading_3", "id"))
    assert collect_sorted_rows(table.read()) == [(1, *[None] * 6, 3.0)]


def test_append_rejects_new_columns_unless_schema_evolution_is_enabled(spark, table):
    table.overwrite(make_readings_df(spark, [Reading(1)]))
    evolved_df = make_readings_df(spark, [Reading(2)]).withColumn("reading_4", lit(0.1))
    with pytest.raises(UnknownColumnsError, match="reading_4"):
        table.append(evolved_df)
    assert table.append(evolved_df, evolve_schema=True).number == 1
    assert collect_sorted_rows(table.read()) == [
        (*Reading(1), None),
        (*Reading(2), 0.1),
    ]
    assert table.read(0).schema == READING_SCHEMA


def test_constraint_violation_rejects_entire_append(spark, table):
    table.create(
        READING_SCHEMA,
        {"voltage": f"reading_1 != {BAD_VALUE}", "named": "device_id IS NOT NULL"},
    )
    input_df = make_readings_df(
        spark, [Reading(1), Reading(2, reading_1=BAD_VALUE), Reading(3, reading_1=None)]
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        VersionedTable(spark, table.location).append(input_df)
    assert (exc_info.value.checked_rows, exc_info.value.failures) == (
        3,
        {"voltage": 2, "named": 0},
    )
    assert table.latest().number == 0
    assert not table.files.exists(table.data_folder)


def test_add_constraint_validates_existing_rows(spark, table):
    table.overwrite(make_readings_df(spark, [Reading(1)]))
    with pytest.raises(ConstraintViolationError):
        table.add_constraint("large", "id > 1")
    assert table.add_constraint("positive", "id > 0") == table.add_constraint(
        "positive", "id > 0"
    )
    with pytest.raises(ConstraintViolationError, match="positive"):
        table.append(make_readings_df(spark, [Reading(0)]))


def test_database_lists_tables_and_exposes_them_to_spark_sql(spark, database):
    for reading_id in (1, 2):
        database.store("bronze", make_readings_df(spark, [Reading(reading_id)]))
    database.table("never_written")
    assert database.table_names() == ["bronze"]
    assert collect_sorted_rows(
        spark.sql(f"SELECT id FROM {database.publish('bronze')}")
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT id FROM {database.publish('bronze', as_of=0)}")
    ) == [(1,)]

"""Tests for reading and validating CSV exports. The malformed lines here are synthetic."""

from datetime import datetime

import pytest

from plantlake.operators.csv_checks import (
    infer_column_types,
    find_malformed_sensor_lines,
)
from plantlake.plans.unfamiliar_csv import (
    profile_columns,
    load_csv_with_inferred_schema,
)
from plantlake.schemas import CSV_LINE_SCHEMA, READING_COLUMNS, READING_SCHEMA
from plantlake.session import temporary_settings
from plantlake.sources.csv import read_csv, read_csv_inferred, restore_csv_files
from plantlake.sources.literal import create_local_dataframe
from tests.support import collect_sorted_rows

HEADER = ",".join(READING_COLUMNS)


@pytest.fixture
def lines_of(spark):
    def make_lines_df(*lines, file_name="a.csv"):
        return create_local_dataframe(
            spark,
            [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)],
            CSV_LINE_SCHEMA,
        )

    return make_lines_df


def test_unparseable_field_becomes_null_without_dropping_row(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    lines = [
        HEADER,
        '1,2025-03-15 01:02:03.5,"a, ""b""", Ü ,OK,1e2,.5,-7',
        "x,2025-02-30 00:00:00,t,d,OK,NaN,12d,3,extra",
        "",
        "2,2025-03-15",
    ]
    csv_path.write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted_rows(read_csv(spark, str(csv_path), READING_SCHEMA)) == [
        (
            1,
            datetime(2025, 3, 15, 1, 2, 3, 500_000),
            'a, "b"',
            " Ü ",
            "OK",
            100.0,
            0.5,
            -7.0,
        ),
        (2, *[None] * 7),
        (None, None, "t", "d", "OK", None, None, 3.0),
    ]


@pytest.mark.parametrize(
    "split_bytes",
    ["128m", "16"],
    ids=["files that share a task", "files in several splits"],
)
def test_skips_only_first_physical_line_of_each_file(spark, tmp_path, split_bytes):
    file_contents = [
        "\n6\n7\n",
        f"  \r\n{HEADER}\r\n8\r\n",
        "9\n10",
        "",
        "id\n" + "\n".join(map(str, range(100, 140))),
    ]
    for i, content in enumerate(file_contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with temporary_settings(spark, settings):
        ids = collect_sorted_rows(
            read_csv(spark, str(tmp_path), READING_SCHEMA).select("id")
        )
    assert ids == list(zip([6, 7, 8, 10, *range(100, 140), None]))


def test_restores_lines_verbatim(tmp_path, lines_of):
    restore_csv_files(
        lines_of("", "6,x", "  ", None, HEADER), str(tmp_path / "restored")
    )
    assert [file.read_text() for file in tmp_path.rglob("part-*")] == [
        f"\n6,x\n  \n\n{HEADER}\n"
    ]


def test_files_share_table_only_when_inferred_schemas_match(spark, database, tmp_path):
    file_contents = {
        "a": "unit,load\n1,0.5\n01,\n\n2,5e-1,extra",
        "b": "unit,load\n7,1.5",
        "c": "unit,load\n7,2",
        "d": "File_Name,,at,at\nx,,2025-03-15 01:02:03",
        "e": "only a header",
        "f": "\n1,2",
    }
    (tmp_path / "in").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "in" / name).write_text(content)
    load_result = load_csv_with_inferred_schema(database, str(tmp_path / "in"), "odd")

    tables = {
        "".join(sorted({row[0] for row in df.collect()})): df
        for df in map(spark.table, load_result.views)
    }
    assert set(tables) == {"ab", "c", "d", ""}
    assert collect_sorted_rows(tables["ab"]) == [
        ("a", 1, 0.5),
        ("a", 1, None),
        ("a", 2, 0.5),
        ("b", 7, 1.5),
    ]
    assert tables["d"].columns == ["file_name", "File_Name_1", "_2", "at", "at_4"]
    profiles = {
        row[:2]: row[2:] for row in collect_sorted_rows(profile_columns(load_result))
    }
    timestamp = datetime(2025, 3, 15, 1, 2, 3)
    assert len(profiles) == 11
    assert profiles["a", 1] == ("unit", "integer", 3, 0, 2, 1.0, 2.0, None, None)
    assert profiles["a", 2] == ("load", "double", 3, 1, 1, 0.5, 0.5, None, None)
    assert profiles["d", 3] == (
        "at",
        "timestamp",
        1,
        0,
        1,
        None,
        None,
        timestamp,
        timestamp,
    )
    assert profiles["e", 1] == (
        "only a header",
        "string",
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    )


def test_reads_csv_with_inferred_schema(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("unit,load,note\n1,0.5,fine\n2,3,\n")
    df = read_csv_inferred(spark, str(csv_path))
    assert df.dtypes == [("unit", "int"), ("load", "double"), ("note", "string")]
    assert collect_sorted_rows(df) == [(1, 0.5, "fine"), (2, 3.0, None)]


def test_restore_splits_large_file_and_preserves_name_and_lines(
    spark, tmp_path, lines_of
):
    file_name = "_März/50% +1=.csv"
    output_dir = tmp_path / "restored"
    lines_df = lines_of(HEADER, *map(str, range(25)), HEADER, file_name=file_name)
    assert len(restore_csv_files(lines_df, str(output_dir), lines_per_piece=10)) == 1
    assert len(list(output_dir.rglob("part-*"))) == 3
    restored_df = read_csv(spark, str(output_dir), READING_SCHEMA, with_file_name=True)
    assert collect_sorted_rows(restored_df.select("file_name", "id")) == [
        (file_name, reading_id) for reading_id in [*range(25), None]
    ]


def test_malformed_line_reports_first_failing_check(lines_of):
    lines_df = lines_of(
        HEADER,
        "x,y",
        HEADER,
        "1,noon,t,d,s,x,2,3",
        '1,,t,d,s,"1,5",2,3',
        ",,,,,,,",
        " ",
        None,
    )
    reasons = dict(
        find_malformed_sensor_lines(lines_df).select("line_no", "reason").collect()
    )
    assert reasons == {2: "field_count", 3: "bad_id", 4: "bad_time", 5: "bad_reading"}


def test_infers_narrowest_compatible_type_per_column(lines_of):
    lines_df = lines_of(
        "a,b,c,d,e",
        "1,1,2025-03-15 01:02:03,1,,extra",
        "-2,9223372036854775808,,2025-03-15 01:02:03",
    )
    assert collect_sorted_rows(
        infer_column_types(lines_df.selectExpr("*", "line_no = 1 AS is_header")).drop(
            "file_name"
        )
    ) == [
        (1, "a", "integer", 2),
        (2, "b", "double", 2),
        (3, "c", "timestamp", 1),
        (4, "d", "string", 2),
        (5, "e", "string", 0),
    ]

"""Tests for CLI commands, run sequentially against the same database as a scheduler would run them."""

import json
import os
import time

import pytest

from plantlake.cli import main
from plantlake.plans.batch import publish_gold_view
from plantlake.schemas import PLANT_SCHEMA, READING_COLUMNS
from plantlake.sources.inputs import load
from plantlake.tables.changes import update
from plantlake.tables.versioned import ConstraintViolationError
from tests.support import BAD_VALUE, Reading, at, get_input_dir, collect_sorted_rows


@pytest.fixture
def command(database, capsys):
    def run_command(name, *args):
        main([name, database.location, *args])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def export(tmp_path):
    """Provide a helper that writes rows to a CSV file and returns its path."""

    def write_csv(name, rows, header=READING_COLUMNS):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(",".join(map(str, row)) for row in [header, *rows]))
        return str(path)

    return write_csv


@pytest.fixture
def plants(export):
    return export(
        "plants.csv", [(1, "7G007T", "GAS"), (2, "A", "WIND")], PLANT_SCHEMA.names
    )


def test_batch_job_cleans_csv_input_and_is_idempotent(
    command, export, plants, database
):
    history = [
        Reading(1, at(1)),
        Reading(2, at(2), reading_1=BAD_VALUE),
        Reading(4, at(4), device_id="7G007TTTTT"),
    ]
    backfill = [
        Reading(3, at(3), status="CORRUPTED", reading_1=5.0),
        Reading(1, at(8)),
        Reading(1, at(9)),
    ]
    input_args = (
        "--historical",
        export("history.csv", history),
        "--backfill",
        export("backfill.csv", backfill),
    )
    for _ in range(2):
        report = command("batch", *input_args, "--plants", plants, "--format", "csv")
        assert report == dict(
            bronze_rows=3,
            silver_rows=3,
            gold_rows=3,
            skipped_backfill_ids=1,
            rows_still_bad=0,
        )
        assert collect_sorted_rows(
            database.read("gold").select("plant_id", "reading_1")
        ) == [(1, 1.0), (2, 1.0), (2, 3.0)]


def test_incremental_job_ingests_each_file_once(
    command, export, plants, database, tmp_path
):
    args = "--landing", str(tmp_path / "landing"), "--plants", plants
    export("landing/monday.csv", [Reading(1), Reading(2, reading_3=BAD_VALUE)])
    assert (
        command("incremental", *args)
        == command("incremental", *args)
        == {"gold_rows": 1}
    )
    export("landing/tuesday.csv", [Reading(1), Reading(3, device_id="unlisted")])
    assert command("incremental", *args) == {"gold_rows": 3}
    assert collect_sorted_rows(
        database.read("quality_log").filter("failed_rows > 0")
    ) == [(0, "all", 1, 1), (0, "reading3", 1, 1)]


def test_incremental_job_ingests_file_with_old_mtime_once(
    command, export, plants, tmp_path
):
    args = "--landing", str(tmp_path / "landing"), "--plants", plants
    export("landing/today.csv", [Reading(1)])
    command("incremental", *args)
    os.utime(
        export("landing/backfill.csv", [Reading(2)]), (time.time() - 365 * 86_400,) * 2
    )
    assert (
        command("incremental", *args)
        == command("incremental", *args)
        == {"gold_rows": 2}
    )


def test_plant_dimension_update_restates_gold_once(
    spark, command, export, plants, database
):
    history_path = export(
        "history.csv",
        [Reading(1), Reading(2, device_id="7G007T"), Reading(3, device_id="new")],
    )
    input_args = "--historical", history_path, "--backfill", export("none.csv", [])
    command("batch", *input_args, "--plants", plants, "--format", "csv")
    view = publish_gold_view(database)
    new_plant_rows = [
        (1, "7G007T", "GAS", "2020-01-01"),
        (3, "new", "SOLAR"),
        (3, "new", "SOLAR"),
    ]
    new_plants_path = export("register.csv", new_plant_rows, PLANT_SCHEMA.names)
    reports = [
        command("register", "--plants", new_plants_path, "--format", "csv")
        for _ in range(2)
    ]
    assert reports == [
        {"changed_devices": changed_count, "gold_version": 1}
        for changed_count in (2, 0)
    ]
    assert collect_sorted_rows(
        database.read("gold").select("plant_id", "device_id")
    ) == [(1, "7G007T"), (3, "new"), (3, "new")]
    assert collect_sorted_rows(
        database.read("gold_counts").select("plant_id", "count")
    ) == [(1, 1), (3, 2)]

    update(database.table("silver"), {"reading_1": "7"})
    assert collect_sorted_rows(spark.sql(f"SELECT DISTINCT reading_1 FROM {view}")) == [
        (7.0,)
    ]


def test_loads_csv_with_inferred_schema_and_enforces_constraint(
    command, export, database
):
    (table_name,) = command(
        "load",
        export("loads.csv", [(1, 5), (2, -5)], ["unit", "watts"]),
        "--prefix",
        "loads",
    )["tables"]
    with pytest.raises(ConstraintViolationError):
        command("constrain", table_name, "positive", "watts > 0")
    assert command(
        "constrain", table_name, "positive", "watts > 0", "--quarantine", "rejects"
    ) == {"version": 2, "rows": 1}
    assert collect_sorted_rows(database.read("rejects")) == [("loads.csv", 2, -5)]


def test_dashboard_reflects_delivered_readings(command, export, plants, database):
    for i, voltage in enumerate([10.0, 20.0]):
        readings_path = export(f"{i}.csv", [Reading(i, reading_1=voltage)])
        assert command("deliver", "--readings", readings_path, "--format", "csv") == {
            "delivered_rows": 1
        }
        dashboard_df = database.read(
            command("dashboard", "--plants", plants, "--format", "csv")["table"]
        )
    assert collect_sorted_rows(
        dashboard_df.select("window_start", "count", "average")
    ) == [(at(-1), 2, 15.0), (at(0), 2, 15.0)]


def test_analytics_build_is_idempotent(command, database):
    builds = [
        (
            command("analytics", "--inputs", get_input_dir("sf0.001")),
            collect_sorted_rows(database.read("readings_agg")),
        )
        for _ in range(2)
    ]
    assert builds[0] == builds[1]


def test_model_lifecycle_from_features_to_production(spark, command, database):
    database.store(
        "bronze", load(spark, get_input_dir("sf0.001"), "historical_readings")
    )
    training_rows = command("features")["training_rows"]
    run = command("retrain", "--experiment", "nightly")
    assert command("promote", "--experiment", "nightly") == {
        "run_id": run["run_id"],
        "model_version": 1,
    }
    assert command("score") == {"table": "predictions", "rows": training_rows}
    assert command("monitor")["needed_retrain"] is False
    assert (
        command("stage", run["run_id"])
        == command("rollout", "2")
        == {"model_version": 2}
    )
    assert command("rollback") == {"model_version": 1}


def test_table_maintenance_commands(spark, command, database):
    for start in (0, 10):
        database.table("numbers").append(spark.range(start, start + 10, 1, 2))
    assert command("optimize", "numbers")["files_after"] == 1
    assert command("clone", "numbers", "copy", "--as-of", "0") == {
        "table": "copy",
        "rows": 10,
    }
    versions = command("history", "numbers")["versions"]
    assert [version["operation"] for version in versions] == [
        "OPTIMIZE",
        "APPEND",
        "CREATE",
    ]
    assert command("restore", "numbers", versions[-1]["committed_at"]) == {
        "version": 3,
        "rows": 10,
    }
    assert (
        command("expire", "numbers", "--retain-hours", "0", "--no-retention-check")[
            "oldest_readable_version"
        ]
        == 3
    )

"""The jobs as commands, for a scheduler or a terminal.

Every command works on the database in one folder and prints what it did as a line of JSON.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from typing import Any

from plantlake.functions.sql import not_true
from plantlake.ml.experiment import DEFAULT_EXPERIMENT, METRICS, Experiment
from plantlake.ml.registry import ModelRegistry
from plantlake.ml.runs import DEFAULT_METRIC, get_best_run_id
from plantlake.plans import training
from plantlake.plans.analytics import (
    ANALYTICS_TABLES,
    AnalyticsInputs,
    build_analytics_database,
)
from plantlake.plans.batch import BRONZE, GOLD, restate_gold, run_batch_job
from plantlake.plans.deployment import PREDICTIONS, score_table
from plantlake.plans.features import TRAINING, refresh_features
from plantlake.plans.incremental import IncrementalJob
from plantlake.plans.monitoring import RETRAIN_BELOW, check_and_retrain
from plantlake.plans.unfamiliar_csv import load_csv_with_inferred_schema
from plantlake.schemas import PLANT_SCHEMA, READING_SCHEMA
from plantlake.session import build_session
from plantlake.sources.inputs import INPUT_FORMATS, read_input
from plantlake.streaming.figures import keep_display
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import StreamOptions
from plantlake.tables import maintenance
from plantlake.tables.changes import move_rows
from plantlake.tables.database import Database

Summary = dict[str, Any]
Command = Callable[[Database, Namespace], Summary]
AddCommand = Callable[[Command], ArgumentParser]

LIVE_DASHBOARD = "live_dashboard"


def _get_landing_table(database: Database) -> LandingTable:
    return LandingTable(
        database.spark, database.folder("streams", "landing"), READING_SCHEMA
    )


def batch(database: Database, arguments: Namespace) -> Summary:
    """Build bronze, cleaned silver and gold from historical readings, a backfill and the plant register."""
    inputs = arguments.historical, arguments.backfill, arguments.plants
    return asdict(
        run_batch_job(database.spark, *inputs, database.location, arguments.format)
    )


def incremental(database: Database, arguments: Namespace) -> Summary:
    """Carry the CSV files that are new in a landing folder through bronze and the quality rules to gold."""
    job = IncrementalJob(database, arguments.landing)
    job.run(arguments.plants)
    return {"gold_rows": job.gold().count()}


def load(database: Database, arguments: Namespace) -> Summary:
    """Load CSV files without a declared schema, into one table for each layout that they prove to have."""
    return {
        "tables": load_csv_with_inferred_schema(
            database, arguments.files, arguments.prefix
        ).tables
    }


def register(database: Database, arguments: Namespace) -> Summary:
    """Replace the plant register, and restate gold for the devices whose plants changed."""
    changed = restate_gold(
        database,
        read_input(database.spark, arguments.plants, PLANT_SCHEMA, arguments.format),
    )
    return {
        "changed_devices": changed,
        "gold_version": database.table(GOLD).latest().number,
    }


def analytics(database: Database, arguments: Namespace) -> Summary:
    """Build every table that analysts use from a folder of input tables."""
    build_analytics_database(
        database, AnalyticsInputs.from_folder(database.spark, arguments.inputs)
    )
    return {name: database.table(name).latest().row_count for name in ANALYTICS_TABLES}


def deliver(database: Database, arguments: Namespace) -> Summary:
    """Add readings to the database's landing table, where the dashboard job picks them up."""
    readings = read_input(
        database.spark, arguments.readings, READING_SCHEMA, arguments.format
    )
    return {"delivered_rows": _get_landing_table(database).append(readings)}


def dashboard(database: Database, arguments: Namespace) -> Summary:
    """Keep the newest sliding-window figures per plant from the landing table, resuming where the last run stopped."""
    plants = read_input(
        database.spark, arguments.plants, PLANT_SCHEMA, arguments.format
    )
    table = database.table(LIVE_DASHBOARD)
    options = StreamOptions(
        database.folder("checkpoints", LIVE_DASHBOARD), arguments.interval
    )
    keep_display(
        _get_landing_table(database).read_stream(), table, options, plants
    ).awaitTermination()
    return {"table": LIVE_DASHBOARD, "version": table.latest().number}


def features(database: Database, arguments: Namespace) -> Summary:
    """Rebuild the feature and training tables from a table of readings."""
    return {
        "training_rows": refresh_features(database, arguments.table).latest().row_count
    }


def compare(database: Database, arguments: Namespace) -> Summary:
    """Train and record three ridge classifiers and boosted stumps on the training table."""
    runs = training.compare_classifiers(
        Experiment(database, arguments.experiment), training.read_examples(database)
    )
    return {name: {"run_id": run.run_id, **run.metrics} for name, run in runs.items()}


def search(database: Database, arguments: Namespace) -> Summary:
    """Try settings of the boosted classifier, record each trial and report the best."""
    experiment = Experiment(database, arguments.experiment)
    found = training.search_settings(
        experiment, training.read_examples(database), arguments.trials
    )
    return {
        "run_id": found.best.run.run_id,
        "loss": found.best.loss,
        **asdict(found.best_settings),
    }


def retrain(database: Database, arguments: Namespace) -> Summary:
    """Fit and record the five-feature boosted trees on the latest training table."""
    run = training.retrain(
        database, arguments.experiment, train_rows=arguments.train_rows
    )
    return {"run_id": run.run_id, **run.metrics}


def promote(database: Database, arguments: Namespace) -> Summary:
    """Make the experiment's best run the production model, and archive the one it replaces."""
    run_id = get_best_run_id(
        Experiment(database, arguments.experiment).runs(), arguments.metric
    )
    if run_id is None:
        raise LookupError(f"the experiment {arguments.experiment!r} has no scored run")
    return {"run_id": run_id, "model_version": ModelRegistry(database).promote(run_id)}


def stage(database: Database, arguments: Namespace) -> Summary:
    """Register a run's model as the candidate, which live scoring runs beside the production model."""
    return {"model_version": ModelRegistry(database).register(arguments.run_id)}


def rollout(database: Database, arguments: Namespace) -> Summary:
    """Make a registered version the production model, and archive the one it replaces."""
    ModelRegistry(database).roll_out(arguments.version)
    return {"model_version": arguments.version}


def rollback(database: Database, arguments: Namespace) -> Summary:
    """Archive the production model, and bring back the one that it replaced."""
    return {"model_version": ModelRegistry(database).roll_back()}


def score(database: Database, arguments: Namespace) -> Summary:
    """Write a table's rows with the production model's prediction to another table."""
    return {
        "table": arguments.output,
        "rows": score_table(database, arguments.table, arguments.output).row_count,
    }


def monitor(database: Database, arguments: Namespace) -> Summary:
    """Check the production model on labelled readings, log the result, and replace the model if it falls short."""
    check = check_and_retrain(
        database, arguments.table, arguments.threshold, arguments.experiment
    )
    return asdict(check) if check else {"rows_scored": 0}


def constrain(database: Database, arguments: Namespace) -> Summary:
    """Add a check constraint to a table. Rows that break it stop the command, unless they may go to a quarantine."""
    table = database.table(arguments.table)
    if arguments.quarantine:
        move_rows(
            table, database.table(arguments.quarantine), not_true(arguments.condition)
        )
    version = table.add_constraint(arguments.name, arguments.condition)
    return {"version": version.number, "rows": version.row_count}


def optimize(database: Database, arguments: Namespace) -> Summary:
    """Compact a table's small files, or cluster all its rows on some columns."""
    table = database.table(arguments.table)
    if arguments.cluster_by:
        return asdict(
            maintenance.cluster(table, arguments.cluster_by, arguments.file_bytes)
        )
    return asdict(maintenance.compact(table, arguments.file_bytes))


def history(database: Database, arguments: Namespace) -> Summary:
    """List a table's latest versions with their times, operations and row counts."""
    versions = (
        database.table(arguments.table)
        .history()
        .orderBy("table_version", ascending=False)
    )
    return {"versions": [version.asDict() for version in versions.take(arguments.last)]}


def clone(database: Database, arguments: Namespace) -> Summary:
    """Copy a version of a table into another table, with its data or, if shallow, without."""
    copy = maintenance.shallow_clone if arguments.shallow else maintenance.deep_clone
    version = copy(
        database.table(arguments.table),
        database.table(arguments.target),
        arguments.as_of,
    )
    return {"table": arguments.target, "rows": version.row_count}


def restore(database: Database, arguments: Namespace) -> Summary:
    """Make an earlier state of a table its latest version again."""
    version = maintenance.restore(database.table(arguments.table), arguments.as_of)
    return {"version": version.number, "rows": version.row_count}


def expire(database: Database, arguments: Namespace) -> Summary:
    """Give up a table's old versions, and list the folders that only they needed."""
    retention = timedelta(hours=arguments.retain_hours)
    return asdict(
        maintenance.vacuum(
            database.table(arguments.table), retention, not arguments.no_retention_check
        )
    )


def version_or_moment(text: str) -> int | datetime:
    """A version number, or a moment in ISO format."""
    return int(text) if text.isdigit() else datetime.fromisoformat(text)


def _add_pipeline_commands(add: AddCommand) -> None:
    def with_inputs(command: Command, *names: str) -> ArgumentParser:
        options = add(command)
        for name in names:
            options.add_argument(
                name,
                required=True,
                help="a path, or a catalog table with --format table",
            )
        options.add_argument(
            "--format",
            choices=INPUT_FORMATS,
            default="parquet",
            help="how the inputs are stored",
        )
        return options

    with_inputs(batch, "--historical", "--backfill", "--plants")

    options = add(incremental)
    options.add_argument(
        "--landing", required=True, help="the folder that sensor CSV files arrive in"
    )
    options.add_argument("--plants", required=True, help="the plant register as CSV")

    options = add(load)
    options.add_argument("files", help="a CSV file, or a folder of them")
    options.add_argument(
        "--prefix", required=True, help="how the names of the tables begin"
    )

    with_inputs(register, "--plants")
    add(analytics).add_argument(
        "--inputs", required=True, help="a folder of <table>.parquet inputs"
    )
    with_inputs(deliver, "--readings")

    options = with_inputs(dashboard, "--plants")
    options.add_argument(
        "--interval",
        help="such as '10 seconds'; without one, the job stops when caught up",
    )


def _add_model_commands(add: AddCommand) -> None:
    def in_experiment(command: Command) -> ArgumentParser:
        options = add(command)
        options.add_argument(
            "--experiment",
            default=DEFAULT_EXPERIMENT,
            help="the name of the series of runs",
        )
        return options

    add(features).add_argument("--table", default=BRONZE, help="the readings")
    in_experiment(compare)
    in_experiment(search).add_argument(
        "--trials", type=int, default=training.SEARCH_TRIALS
    )
    in_experiment(retrain).add_argument(
        "--train-rows", type=int, help="learn from only so many of the earliest rows"
    )
    in_experiment(promote).add_argument(
        "--metric",
        choices=METRICS,
        default=DEFAULT_METRIC,
        help="what makes a run the best",
    )
    add(stage).add_argument("run_id", help="a recorded run")
    add(rollout).add_argument("version", type=int, help="a registered version")
    add(rollback)

    options = add(score)
    options.add_argument("--table", default=TRAINING, help="the rows to score")
    options.add_argument("--output", default=PREDICTIONS, help="the table to write")

    options = in_experiment(monitor)
    options.add_argument("--table", default=TRAINING, help="the labelled readings")
    options.add_argument(
        "--threshold",
        type=float,
        default=RETRAIN_BELOW,
        help="the least weighted F1 to accept",
    )


def _add_table_commands(add: AddCommand) -> None:
    def on_table(command: Command) -> ArgumentParser:
        options = add(command)
        options.add_argument("table", help="the name of a table in the database")
        return options

    a_version = {
        "type": version_or_moment,
        "help": "a version number or a UTC time in ISO format",
    }
    on_table(history).add_argument(
        "--last", type=int, default=20, help="how many versions to list"
    )
    on_table(restore).add_argument("as_of", **a_version)

    options = on_table(constrain)
    options.add_argument("name", help="the name of the constraint")
    options.add_argument("condition", help="the SQL condition that every row must meet")
    options.add_argument(
        "--quarantine", help="the table that takes the rows which don't"
    )

    options = on_table(clone)
    options.add_argument("target", help="the name of the copy")
    options.add_argument("--as-of", **a_version)
    options.add_argument(
        "--shallow",
        action="store_true",
        help="share the table's files instead of copying them",
    )

    options = on_table(optimize)
    options.add_argument(
        "--cluster-by",
        nargs="+",
        metavar="COLUMN",
        help="the columns that lookups filter on",
    )
    options.add_argument(
        "--file-bytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
        help="the target file size",
    )

    options = on_table(expire)
    options.add_argument(
        "--retain-hours",
        type=float,
        default=maintenance.SAFE_RETENTION / timedelta(hours=1),
    )
    options.add_argument(
        "--no-retention-check",
        action="store_true",
        help="allow a retention of under a week",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="plantlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.add_argument("database", help="the folder that holds the tables")
        options.set_defaults(command=command)
        return options

    _add_pipeline_commands(add)
    _add_model_commands(add)
    _add_table_commands(add)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantlake").setLevel(logging.INFO)
    print(
        json.dumps(
            arguments.command(Database(build_session(), arguments.database), arguments),
            default=str,
        )
    )

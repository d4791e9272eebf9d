"""Promote trained models to production and verify that batch, SQL and stream scoring are consistent."""

from functools import partial

from pyspark.sql import DataFrame

from plantlake.ml.experiment import Experiment
from plantlake.ml.model import StatusModel
from plantlake.ml.registry import ModelRegistry
from plantlake.ml.runs import DEFAULT_METRIC
from plantlake.session import run_concurrently
from plantlake.sources.scratch import new_scratch_path
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import StreamOptions
from plantlake.streaming.scoring import append_predictions, read_predictions
from plantlake.tables.database import Database
from plantlake.tables.history import Version

MODEL_FUNCTION = "predict_status"
PREDICTIONS = "predictions"


class ScoringMismatchError(RuntimeError):
    """Raised when batch, SQL and stream scoring produce different predictions."""


def promote_worst_then_best(
    experiment: Experiment, registry: ModelRegistry
) -> tuple[int, int]:
    """Promote the experiment's worst run and then its best, and return both model versions.

    The worst model stays archived in the registry as a baseline. Ties are broken by ascending run name.
    """
    worst_run_id, best_run_id = (
        experiment.runs()
        .selectExpr(
            f"min_by(run_id, struct({DEFAULT_METRIC} IS NULL, {DEFAULT_METRIC}, run_name))",
            f"min_by(run_id, struct({DEFAULT_METRIC} IS NULL, -{DEFAULT_METRIC}, run_name))",
        )
        .collect()[0]
    )
    return registry.promote(worst_run_id), registry.promote(best_run_id)


def score_table(
    database: Database, table: str, output_table: str = PREDICTIONS
) -> Version:
    """Score a table with the production model, and write its rows, model version and predictions to ``output_table``."""
    registry = ModelRegistry(database)
    version = registry.production_version()
    if version is None:
        raise LookupError(f"{database.location} has no production model")
    rows = database.read(table).selectExpr("*", f"{version}L AS model_version")
    return database.table(output_table).overwrite(registry.load(version).predict(rows))


def score_through_sql(database: Database, table: str, model: StatusModel) -> DataFrame:
    """Register the model as the SQL function ``predict_status``, and score a table with it."""
    model.register(MODEL_FUNCTION, database.table(table).latest().schema)
    return database.spark.sql(
        f"SELECT *, {MODEL_FUNCTION}(*) AS prediction FROM {database.publish(table)}"
    )


def score_as_stream(rows: DataFrame, model: StatusModel) -> DataFrame:
    """Write rows to a landing table, score them as a stream, and return the scored rows."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scoring")
    landing = LandingTable(spark, f"{scratch_dir}/landing", rows.schema)
    landing.append(rows)
    options = StreamOptions(f"{scratch_dir}/checkpoint")
    append_predictions(
        landing.read_stream(), model, f"{scratch_dir}/scored", options
    ).awaitTermination()
    return read_predictions(spark, f"{scratch_dir}/scored", rows.schema)


def verify_scoring(database: Database, table: str, model: StatusModel) -> None:
    """Raise :class:`ScoringMismatchError` if batch, SQL and stream predictions for a table differ.

    The three results are compared by a checksum over ids and predictions to avoid shuffling the rows.
    """
    rows = database.read(table)
    scorers = {
        "batch": partial(model.predict, rows),
        "SQL": partial(score_through_sql, database, table, model),
        "stream": partial(score_as_stream, rows.select("id", *model.features), model),
    }

    def compute_checksum(mode: str) -> tuple:
        return (
            scorers[mode]()
            .selectExpr("count(1)", "sum(decimal(hash(id, prediction)))")
            .collect()[0]
        )

    checksums = dict(
        zip(
            scorers,
            run_concurrently(
                database.spark, [partial(compute_checksum, mode) for mode in scorers]
            ),
        )
    )
    mismatched_modes = [
        mode for mode in scorers if checksums[mode] != checksums["batch"]
    ]
    if mismatched_modes:
        raise ScoringMismatchError(
            f"scoring {table} by {' and '.join(mismatched_modes)} differs from batch scoring"
        )

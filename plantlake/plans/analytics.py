"""Build the analytics database, including all batch tables and the dashboard table, in a single run."""

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.readings import any_valid, is_valid_reading
from plantlake.operators.plants import gold_rows
from plantlake.plans.batch import (
    BRONZE,
    GOLD,
    INTERPOLATIONS,
    PLANTS,
    SILVER,
    build_silver,
)
from plantlake.schemas import READING_COLUMNS, READING_SCHEMA, SENSOR_COLUMNS, STATUS
from plantlake.session import run_concurrently
from plantlake.sources.inputs import load
from plantlake.sources.scratch import new_scratch_path
from plantlake.streaming.figures import keep_display
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import StreamOptions
from plantlake.tables.database import Database
from plantlake.tables.maintenance import deep_clone
from plantlake.tables.versioned import ConstraintViolationError

log = logging.getLogger(__name__)

CONSTRAINED = "silver_constrained"
CLONE = "silver_clone"
LABELED = "current_labeled"
UNLABELED = "current_unlabeled"
DASHBOARD = "readings_agg"
ANALYTICS_TABLES = (
    PLANTS,
    BRONZE,
    SILVER,
    INTERPOLATIONS,
    CONSTRAINED,
    CLONE,
    GOLD,
    LABELED,
    UNLABELED,
    DASHBOARD,
)

READING_CONSTRAINTS = {
    f"{column}_check": is_valid_reading(column) for column in SENSOR_COLUMNS
}


@dataclass(frozen=True)
class AnalyticsInputs:
    """Source tables for the analytics database."""

    historical_readings: DataFrame
    backfill_readings: DataFrame
    current_readings: DataFrame
    upgraded_readings: DataFrame
    dim_plant: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "AnalyticsInputs":
        """Load each field from the table of the same name in ``data_dir``."""
        return cls(*(load(spark, data_dir, field.name) for field in fields(cls)))


def store_current_readings(database: Database, feed: DataFrame) -> None:
    """Write the current readings with their status label, plus an unlabeled copy for scoring."""
    labeled = feed.select(*READING_COLUMNS)
    writes = [
        partial(database.store, LABELED, labeled),
        partial(database.store, UNLABELED, labeled.drop(STATUS)),
    ]
    run_concurrently(database.spark, writes)


def build_analytics_database(database: Database, inputs: AnalyticsInputs) -> None:
    """Write all ``ANALYTICS_TABLES``, overwriting any previous build. Independent tables are built concurrently."""
    run_concurrently(
        database.spark,
        [
            partial(_build_cleaned_tables, database, inputs),
            partial(_build_dashboard, database, inputs),
            partial(_build_constrained, database, inputs.historical_readings),
            partial(database.store, BRONZE, inputs.historical_readings),
            partial(database.store, PLANTS, inputs.dim_plant),
            partial(store_current_readings, database, inputs.current_readings),
        ],
    )


def _build_cleaned_tables(database: Database, inputs: AnalyticsInputs) -> None:
    silver_report = build_silver(
        database, inputs.historical_readings, inputs.backfill_readings
    )
    silver = database.table(SILVER)
    clone = database.table(CLONE)

    def build_clone() -> None:
        deep_clone(silver, clone, silver_report.backfilled_version)
        clone.append(inputs.upgraded_readings, evolve_schema=True)

    gold = gold_rows(silver.read(), inputs.dim_plant)
    run_concurrently(database.spark, [build_clone, partial(database.store, GOLD, gold)])


def _build_constrained(database: Database, bronze: DataFrame) -> None:
    table = database.table(CONSTRAINED)
    table.create(READING_SCHEMA, READING_CONSTRAINTS)
    try:
        table.append(bronze.filter(any_valid()))
    except ConstraintViolationError as error:
        log.info("%s stays empty: %s", CONSTRAINED, error)


def _build_dashboard(database: Database, inputs: AnalyticsInputs) -> None:
    """Rebuild the dashboard. Each build replays the whole feed, so it starts with an empty table and a new checkpoint."""
    dashboard = database.table(DASHBOARD)
    if dashboard.exists():
        dashboard.create(dashboard.latest().schema)
    landing = LandingTable(
        database.spark, new_scratch_path(database.spark, "landing"), READING_SCHEMA
    )
    landing.append(inputs.current_readings)
    options = StreamOptions(new_scratch_path(database.spark, "checkpoint"))
    keep_display(
        landing.read_stream(), dashboard, options, inputs.dim_plant
    ).awaitTermination()

"""Jobs that build the feature table (lagged means keyed by reading id) and the training table derived from it."""

from functools import partial

from pyspark.sql import DataFrame

from plantlake.operators.features import (
    FEATURE_INPUTS,
    FeatureLookup,
    compute_lagged_features,
    with_features,
    with_lagged_means,
)
from plantlake.operators.sampling import sample_by_hash
from plantlake.plans.batch import BRONZE
from plantlake.schemas import FEATURE_SCHEMA, LAGGED_MEAN_COLUMNS
from plantlake.session import run_concurrently
from plantlake.sources.scratch import staged
from plantlake.tables.changes import replace_rows
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch
from plantlake.tables.readings import BY_DAY, ReadingTable, Revision
from plantlake.tables.versioned import VersionedTable

SAMPLE = "bronze_sample"
FEATURES = "window_features"
TRAINING = "training_data"
FEATURE_READINGS = "feature_readings"

SAMPLE_SHARE = 0.05
SAMPLE_SEED = 42

# Every refresh fully rewrites both tables and retains previous versions, so use stronger compression.
_COMPRESSION = "zstd"
_HAS_FEATURES = f"{LAGGED_MEAN_COLUMNS[0]} IS NOT NULL"


def ensure_sample(database: Database, bronze: DataFrame) -> VersionedTable:
    """Write a deterministic 5% sample of bronze for model development, unless one already exists."""
    sample = database.table(SAMPLE)
    sample.create_if_absent(sample_by_hash(bronze, SAMPLE_SHARE, SAMPLE_SEED))
    return sample


def build_features(
    database: Database, readings: DataFrame, partition_by: str | None = None
) -> VersionedTable:
    """Overwrite the feature table. The write is committed only if all ids are unique.

    Partitioning requires a full shuffle, which is only worthwhile if the table is later updated incrementally.
    If ``partition_by`` is omitted, the table therefore keeps its existing partitioning, if any.
    """
    features = database.table(FEATURES)
    rows = with_lagged_means(readings).to(FEATURE_SCHEMA)
    partition_by = partition_by or features.base().partition_by
    features.overwrite(
        rows, unique_keys=["id"], partition_by=partition_by, compression=_COMPRESSION
    )
    return features


def build_training_data(database: Database, readings: DataFrame) -> VersionedTable:
    """Rebuild the feature table, then overwrite the training table with the readings that have matching features."""
    lookup = FeatureLookup(
        build_features(database, readings).read(), LAGGED_MEAN_COLUMNS
    )
    training = database.table(TRAINING)
    training.overwrite(
        with_features(readings, [lookup]).filter(_HAS_FEATURES),
        compression=_COMPRESSION,
    )
    return training


def training_rows(readings: DataFrame) -> DataFrame:
    """Compute training rows directly from the readings, avoiding a join with the feature table on id."""
    return with_lagged_means(readings).drop("window_end").filter(_HAS_FEATURES)


def build_scoring_data(live_readings: DataFrame, history: DataFrame) -> DataFrame:
    """Add lagged means as in training, or nulls if unavailable. Live readings override history rows with the same id."""
    features = compute_lagged_features(
        live_readings,
        others=history.join(live_readings.select("id"), "id", "left_anti"),
    )
    return with_features(live_readings, [FeatureLookup(features, LAGGED_MEAN_COLUMNS)])


def refresh_features(database: Database, source: str = BRONZE) -> VersionedTable:
    """Rebuild the feature and training tables from the latest version of the table ``source``."""
    return build_training_data(database, database.read(source))


def start_feature_upkeep(database: Database, readings: DataFrame) -> VersionedTable:
    """Run :func:`build_features` and store the inputs that :func:`update_features` needs for incremental updates."""
    store_inputs = partial(
        ReadingTable(database, FEATURE_READINGS).overwrite,
        readings.select(*FEATURE_INPUTS),
    )
    return run_concurrently(
        database.spark,
        [partial(build_features, database, readings, BY_DAY), store_inputs],
    )[0]


def update_features(
    database: Database, changes: DataFrame, batch: StreamBatch | None = None
) -> VersionedTable:
    """Upsert readings by their unique ids, and incrementally update the feature table to match a full rebuild.

    Recomputes only the affected devices, for the old and new days of each changed reading and the device's
    next day. Their readings are staged once and reused for the means, the output rows
    and the ids to replace.
    """
    features = database.table(FEATURES)

    def recompute_features(revision: Revision) -> None:
        with staged(revision.readings) as (readings, _):
            stale_ids = readings.filter("affected").select("id")
            updated_rows = with_lagged_means(readings).filter("affected")
            replace_rows(
                features, stale_ids, updated_rows, revision.days, revision.batch
            )

    ReadingTable(database, FEATURE_READINGS).upsert(
        changes.select(*FEATURE_INPUTS), recompute_features, batch=batch
    )
    return features

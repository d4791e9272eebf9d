"""The batch job: raw readings become bronze, cleaned readings silver, and readings with their plants gold."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.readings import (
    IS_CORRUPTED,
    any_sentinel,
    corrected_device,
    is_mistyped_device_id,
)
from plantlake.functions.sql import any_of
from plantlake.operators.dedupe import (
    deduplicate_and_flag_conflicts,
    deduplicate_and_drop_conflicts,
)
from plantlake.operators.mutate import (
    MergeRule,
    delete_rows,
    replace_by_key,
    update_rows,
)
from plantlake.operators.plants import (
    GOLD_COLUMNS,
    GOLD_GROUP_COLUMNS,
    changed_devices,
    gold_counts,
    gold_rows,
)
from plantlake.operators.quality import compute_quality_metrics, filter_valid_readings
from plantlake.operators.repair import (
    device_slicing,
    apply_interpolations,
    compute_interpolations,
)
from plantlake.schemas import PLANT_SCHEMA, READING_SCHEMA, SENSOR_COLUMNS
from plantlake.session import run_concurrently
from plantlake.sources.inputs import read_input
from plantlake.sources.scratch import materialize, staged
from plantlake.tables.changes import delete, merge, replace_rows, update
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch
from plantlake.tables.readings import BY_DAY

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
INTERPOLATIONS = "interpolations"
GOLD = "gold"
GOLD_COUNTS = "gold_counts"
PLANTS = "dim_plant"

UPSERT_READINGS_RULE = MergeRule(keys=("id",), update=SENSOR_COLUMNS)

_NEEDS_CLEANING = any_of([any_sentinel(), IS_CORRUPTED, is_mistyped_device_id()])
_SILVER_PARTITIONS = f"IF({_NEEDS_CLEANING}, 'unclean', string({BY_DAY}))"
_GOLD_GROUP_MERGE_RULE = MergeRule(GOLD_GROUP_COLUMNS, null_keys_match=True)


@dataclass(frozen=True)
class DeduplicatedBackfill:
    """A backfill made fit for merging: one row per id, and the ids left out because their rows differ."""

    rows: DataFrame
    skipped_ids: DataFrame


@dataclass(frozen=True)
class SilverReport:
    """The silver versions after the two merges, and the backfill ids that were left out."""

    backfilled_version: int
    repaired_version: int
    skipped_ids: DataFrame


@dataclass(frozen=True)
class BatchReport:
    """What a run of the batch job wrote, and what it could not put right."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int
    skipped_backfill_ids: int
    rows_still_bad: int


def prepare_backfill(backfill: DataFrame) -> DeduplicatedBackfill:
    """Count exact repeats once. Set ambiguous ids aside, and the null id, which every rerun would insert again."""
    resolved = materialize(deduplicate_and_flag_conflicts(backfill))
    skipped = "ambiguous OR id IS NULL"
    return DeduplicatedBackfill(
        delete_rows(resolved, skipped).drop("ambiguous"),
        resolved.filter(skipped).select("id"),
    )


def apply_backfill(readings: DataFrame, backfill: DataFrame) -> DataFrame:
    """The readings after the backfill is merged in, without storing them."""
    return replace_by_key(
        readings, deduplicate_and_drop_conflicts(backfill.filter("id IS NOT NULL"))
    )


def drop_corrupted_and_fix_device_ids(readings: DataFrame) -> DataFrame:
    """The readings without the corrupted ones, and with mistyped devices corrected."""
    return update_rows(
        delete_rows(readings, IS_CORRUPTED), {"device_id": corrected_device()}
    )


def cleanse_readings(readings: DataFrame, backfill: DataFrame) -> DataFrame:
    """The rows that :func:`build_silver` ends with, for reports that have no use for its versions."""
    slicing = device_slicing(readings.unionByName(backfill))
    return drop_corrupted_and_fix_device_ids(
        apply_interpolations(apply_backfill(readings, backfill), slicing=slicing)
    )


def build_silver(
    database: Database, bronze: DataFrame, backfill: DataFrame
) -> SilverReport:
    """Build silver in five versions: created, backfilled, repaired, rid of corrupted rows, corrected.

    Repairs come before the delete and the correction, so corrupted rows still serve as neighbours.
    Silver is partitioned by day, but the few rows that need cleaning wait in a partition of their own,
    so the last three steps rewrite nothing else.
    """
    silver = database.table(SILVER)
    _, prepared, slicing = run_concurrently(
        database.spark,
        [
            partial(silver.overwrite, bronze, partition_by=_SILVER_PARTITIONS),
            partial(prepare_backfill, backfill),
            partial(device_slicing, bronze.unionByName(backfill)),
        ],
    )
    after_backfill = merge(silver, prepared.rows, source_is_stored=True)
    repairs = database.store(
        INTERPOLATIONS, compute_interpolations(silver.read(), slicing=slicing)
    )
    after_repair = merge(
        silver,
        repairs.read(),
        UPSERT_READINGS_RULE,
        source_is_stored=True,
        matches_lie_in=any_sentinel(),
    )
    delete(silver, IS_CORRUPTED)
    update(silver, {"device_id": corrected_device()}, is_mistyped_device_id())
    return SilverReport(
        after_backfill.number, after_repair.number, prepared.skipped_ids
    )


def write_valid_readings(database: Database, readings: DataFrame) -> DataFrame:
    """Build silver by dropping what fails the quality rules instead of repairing it, and return the counts per rule."""
    database.store(SILVER, filter_valid_readings(readings))
    return compute_quality_metrics(readings)


def run_batch_job(
    spark: SparkSession,
    historical: str,
    backfill: str,
    plants: str,
    output: str,
    input_format: str = "parquet",
) -> BatchReport:
    """Write bronze, silver, the register, gold and the gold counts of the database at ``output``.

    The three inputs are paths, or table names if ``input_format`` is ``table``. Running the job again
    gives the same tables, as new versions.
    """
    database = Database(spark, output)
    register = read_input(spark, plants, PLANT_SCHEMA, input_format)
    bronze = database.store(
        BRONZE, read_input(spark, historical, READING_SCHEMA, input_format)
    )
    cleaning = build_silver(
        database,
        bronze.read(),
        read_input(spark, backfill, READING_SCHEMA, input_format),
    )
    silver = database.table(SILVER)
    gold, _, _, skipped, still_bad = run_concurrently(
        spark,
        [
            partial(database.store, GOLD, gold_rows(silver.read(), register)),
            partial(database.store, GOLD_COUNTS, gold_counts(silver.read(), register)),
            partial(database.store, PLANTS, register),
            cleaning.skipped_ids.count,
            silver.read(cleaning.repaired_version).filter(any_sentinel()).count,
        ],
    )
    if skipped or still_bad:
        log.info(
            "%d ambiguous backfill ids were skipped; %d rows are still bad after repair",
            skipped,
            still_bad,
        )
    return BatchReport(
        *(table.latest().row_count for table in (bronze, silver, gold)),
        skipped,
        still_bad,
    )


def update_gold_counts(
    database: Database, readings: DataFrame, changes: DataFrame, plants: DataFrame
) -> DataFrame:
    """Bring the stored gold counts up to date with readings upserted by id, and return the groups that moved.

    ``readings`` is the state before the upsert. Only the changes and the rows they replace are counted.
    """
    replaced = readings.join(changes.select("id"), "id", "left_semi")
    moved = materialize(
        compute_gold_count_changes(
            database,
            drop_corrupted_and_fix_device_ids(replaced),
            drop_corrupted_and_fix_device_ids(changes),
            plants,
        )
    )
    store_moved_counts(database, moved)
    return moved


def compute_gold_count_changes(
    database: Database,
    removed: DataFrame,
    added: DataFrame,
    plants: DataFrame,
    batch: StreamBatch | None = None,
) -> DataFrame:
    """``count_before`` and ``count_after`` of the stored groups that move when silver loses and gains these rows."""
    counts = database.table(GOLD_COUNTS)
    signed = added.selectExpr("*", "1L AS sign").unionByName(
        removed.selectExpr("*", "-1L AS sign")
    )
    shifts = gold_counts(signed, plants, weight="sign").filter("count != 0")
    return _GOLD_GROUP_MERGE_RULE.join(
        counts.read(counts.before(batch)), shifts, "right"
    ).selectExpr(
        *(f"source.{name}" for name in GOLD_GROUP_COLUMNS),
        "nvl(target.count, 0) AS count_before",
        "nvl(target.count, 0) + source.count AS count_after",
    )


def store_moved_counts(
    database: Database, moved: DataFrame, batch: StreamBatch | None = None
) -> None:
    """Write :func:`moved_gold_counts` to the table, from which emptied groups disappear."""
    remaining = moved.filter("count_after != 0").withColumnRenamed(
        "count_after", "count"
    )
    replace_rows(
        database.table(GOLD_COUNTS),
        moved.select(*GOLD_GROUP_COLUMNS),
        remaining,
        batch=batch,
    )


def restate_gold(database: Database, plants: DataFrame) -> int:
    """Replace the register, and make gold and its counts what the batch job would now build.

    Only the readings of devices whose plants changed are joined anew, as one version of gold. The
    number of those devices is returned. The register is replaced last, so a run that fails can be repeated.
    """
    with staged(plants) as (plants, _), staged(
        changed_devices(database.read(PLANTS), plants)
    ) as (devices, measured):
        if measured["row_count"]:
            silver = database.read(SILVER)
            restated = gold_rows(silver, plants.join(devices, "device_id", "left_semi"))
            recount = partial(database.store, GOLD_COUNTS, gold_counts(silver, plants))
            run_concurrently(
                database.spark,
                [
                    partial(replace_rows, database.table(GOLD), devices, restated),
                    recount,
                ],
            )
        database.store(PLANTS, plants)
    return measured["row_count"]


def publish_gold_view(database: Database) -> str:
    """Offer silver with its plants as a SQL view that holds no rows of its own, and return the view's name."""
    view = f"{database.name}_gold_view"
    database.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT {", ".join(GOLD_COLUMNS)}
        FROM {database.publish(SILVER)} JOIN {database.publish(PLANTS)} USING (device_id)
    """)
    return view

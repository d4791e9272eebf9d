"""Incremental updates of the cleaned silver, gold and gold count tables from the live feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr
from pyspark.sql.streaming import StreamingQuery

from plantlake.functions.readings import any_sentinel
from plantlake.operators.mutate import delete_rows
from plantlake.operators.plants import GOLD_COLUMNS, gold_counts, join_plants
from plantlake.operators.repair import (
    device_slicing,
    apply_interpolations,
    compute_interpolations,
)
from plantlake.operators.tuning import fits_broadcast
from plantlake.plans.batch import (
    BRONZE,
    GOLD,
    GOLD_COUNTS,
    SILVER,
    compute_gold_count_changes,
    store_moved_counts,
    drop_corrupted_and_fix_device_ids,
)
from plantlake.session import run_concurrently
from plantlake.sources.scratch import staged
from plantlake.streaming.details import get_latest_deliveries
from plantlake.streaming.runner import StreamOptions, for_each_batch
from plantlake.tables.changes import patch_rows
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch
from plantlake.tables.readings import BY_DAY, ReadingTable, Revision
from plantlake.tables.versioned import IS_ISOLATED, partition_name_sql

_PLANT_COLUMNS = ("device_id", "plant_id", "plant_type")


def _build_gold_rows(silver: DataFrame, plants: DataFrame) -> DataFrame:
    """Build gold rows, retaining each reading's id as the update key and its ``IS_ISOLATED`` flag."""
    return join_plants(silver, plants.select(*_PLANT_COLUMNS)).select(
        "id", *GOLD_COLUMNS, IS_ISOLATED
    )


def _compute_silver_deltas(
    valid_rows: DataFrame, repaired_rows: DataFrame, stale_rows: DataFrame
) -> DataFrame:
    """Return the net inserts (``sign`` 1) and deletes (-1) from replacing stale rows with valid and repaired ones."""
    signed_rows = (
        valid_rows.selectExpr("*", "1 AS sign", f"false AS {IS_ISOLATED}")
        .union(repaired_rows.selectExpr("*", "1", "true"))
        .union(stale_rows.selectExpr("*", "-1", "false"))
    )
    agg_exprs = F.sum("sign").alias("sign"), bool_or(IS_ISOLATED).alias(IS_ISOLATED)
    return signed_rows.groupBy(*valid_rows.columns).agg(*agg_exprs).filter("sign != 0")


def initialize_cleaned_gold(
    database: Database, history: DataFrame, plants: DataFrame
) -> None:
    """Build the initial tables for :func:`maintain_cleaned_gold` from readings with unique ids.

    Repaired rows are stored separately in silver and gold. A device that resumes reporting can change an
    arbitrarily old interpolation, and isolating those rows avoids rewriting the whole day's partition.
    """
    bronze = ReadingTable(database, BRONZE)
    silver = database.table(SILVER)
    gold = database.table(GOLD)
    _, slicing = run_concurrently(
        database.spark,
        [partial(bronze.overwrite, history), partial(device_slicing, history)],
    )
    raw = bronze.rows.read().withColumn(IS_ISOLATED, expr(any_sentinel()))
    version = silver.overwrite(
        drop_corrupted_and_fix_device_ids(apply_interpolations(raw, slicing=slicing)),
        partition_by=BY_DAY,
        gathered=True,
    )
    cleaned = silver.read_flagged(version, version.paths)
    can_broadcast = fits_broadcast(plants.select(*_PLANT_COLUMNS))
    write_gold = partial(
        gold.overwrite,
        _build_gold_rows(cleaned, plants),
        partition_by=BY_DAY,
        gathered=can_broadcast,
    )
    run_concurrently(
        database.spark,
        [
            write_gold,
            partial(database.store, GOLD_COUNTS, gold_counts(cleaned, plants)),
        ],
    )


def maintain_cleaned_gold(
    feed: DataFrame, database: Database, plants: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Update silver, gold and the counts after each batch to match a full rebuild from the raw readings.

    The latest delivery of each id is kept, however late it arrives. A new, corrected or moved reading
    affects the interpolation of its old and new neighbours, so the device's invalid readings on the
    surrounding days are interpolated again. Only rows that change are replaced.
    """
    spark = database.spark
    silver = database.table(SILVER)
    gold = database.table(GOLD)

    def write_deltas(
        deltas: DataFrame, days: list[str], batch: StreamBatch | None
    ) -> None:
        new_rows, old_rows = (
            deltas.filter(condition).drop("sign")
            for condition in ("sign > 0", "sign < 0")
        )
        count_changes = compute_gold_count_changes(
            database, old_rows, new_rows, plants, batch
        )
        with staged(old_rows.select("id")) as (old_ids, _):
            patch = partial(patch_rows, keys=old_ids, partitions=days, batch=batch)
            writes = [
                partial(patch, silver, rows=new_rows),
                partial(patch, gold, rows=_build_gold_rows(new_rows, plants)),
            ]
            run_concurrently(
                spark,
                [*writes, partial(store_moved_counts, database, count_changes, batch)],
            )

    def apply_revision(revision: Revision) -> None:
        repairs = compute_interpolations(
            revision.readings, slicing=device_slicing(revision.searched)
        )
        with staged(repairs.filter("affected").drop("affected")) as (repairs, _):
            valid_rows = delete_rows(revision.changes, any_sentinel()).to(
                repairs.schema
            )
            stale_rows = revision.former_rows(
                silver, repairs.select("id").union(revision.replaced_ids)
            )
            deltas = _compute_silver_deltas(
                drop_corrupted_and_fix_device_ids(valid_rows),
                drop_corrupted_and_fix_device_ids(repairs),
                stale_rows,
            )
            with staged(deltas, days=f"collect_set({partition_name_sql(BY_DAY)})") as (
                deltas,
                metrics,
            ):
                write_deltas(deltas, metrics["days"], revision.batch)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        ReadingTable(database, BRONZE).upsert(
            get_latest_deliveries(batch_df),
            apply_revision,
            draws_on_later=True,
            batch=batch,
        )

    return for_each_batch(feed, process_batch, options)

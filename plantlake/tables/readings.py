"""A readings table that tracks which rows an upsert can affect, so derived tables can be updated incrementally.

Features and repairs depend on a device's adjacent readings, regardless of the time gap between them. A
small calendar table therefore indexes the days on which each device has readings. A change to one such
*device-day* can affect only that day and the device's adjacent ones, so only those partitions
are read and written.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr
from pyspark.sql.types import StructType

from plantlake.functions.sql import any_of
from plantlake.operators.joins import join_dimension
from plantlake.operators.mutate import MergeRule, replace_by_key
from plantlake.session import run_concurrently
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import staged
from plantlake.tables.changes import patch_rows, replace_rows, staged_with_range
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch
from plantlake.tables.versioned import VersionedTable, partition_name_sql

# Partition expression for readings tables and the tables derived from them row by row.
BY_DAY = "date(reading_time)"

_DEVICE_DAY = f"struct(device_id, {BY_DAY} AS day) AS device_day"
_MERGE_BY_ID = MergeRule(["id"], null_keys_match=True)
_CALENDAR_DAY = "device_day.day"
_DEVICE_WINDOW = f"OVER (PARTITION BY device_day.device_id ORDER BY {_CALENDAR_DAY})"
_DAYS_BY_KIND = {
    kind: f"collect_set(IF({kind}, {partition_name_sql(_CALENDAR_DAY)}, NULL))"
    for kind in ("touched", "affected", "needed")
}


@dataclass(frozen=True)
class Revision:
    """The inputs needed to update derived tables after an upsert of readings.

    Attributes:
        readings: The post-upsert rows of all affected device-days and of those they depend on. The
            ``affected`` column flags the former, whose derived rows must be recomputed.
        days: The partitions that contain stale derived rows.
        changes: The upserted readings.
        replaced_ids: The upserted ids that already existed in the table.
        searched: The stored rows that ``readings`` is selected from, which are cheaper to count or sample.
    """

    readings: DataFrame
    days: list[str]
    batch: StreamBatch | None
    changes: DataFrame
    replaced_ids: DataFrame
    searched: DataFrame

    def former_rows(
        self, derived_table: VersionedTable, ids_df: DataFrame
    ) -> DataFrame:
        """Return a derived table's pre-revision rows for the given ids within the affected days."""
        return derived_table.read(derived_table.before(self.batch), self.days).join(
            ids_df, "id", "left_semi"
        )


def _to_signed_counts(readings: DataFrame, sign: int = 1) -> DataFrame:
    return readings.selectExpr(_DEVICE_DAY, f"{sign}L AS readings")


def _build_calendar(readings: DataFrame) -> DataFrame:
    return (
        _to_signed_counts(readings)
        .groupBy("device_day")
        .agg(F.sum("readings").alias("readings"))
    )


def _propagate_flag(flag: str, forward: bool, backward: bool) -> str:
    """Build a SQL expression that propagates a flag to adjacent device-days."""
    window_functions = [
        function
        for function, enabled in [("lag", forward), ("lead", backward)]
        if enabled
    ]
    return any_of(
        [
            flag,
            *(
                f"{function}({flag}, 1, false) {_DEVICE_WINDOW}"
                for function in window_functions
            ),
        ]
    )


class ReadingTable:
    """The table ``name`` with one row per id, plus its calendar. A null device or time is treated as a regular value."""

    def __init__(self, database: Database, name: str):
        self.rows = database.table(name)
        self.calendar = database.table(f"{name}_days")

    def overwrite(self, readings: DataFrame) -> None:
        """Overwrite the table with ``readings`` and rebuild its calendar."""
        writes = [
            (self.rows, readings, BY_DAY),
            (self.calendar, _build_calendar(readings), _CALENDAR_DAY),
        ]
        run_concurrently(
            self.rows.spark,
            [
                partial(table.overwrite, df, partition_by=partition_expr)
                for table, df, partition_expr in writes
            ],
        )

    def ensure(self, schema: StructType) -> None:
        """Create an empty table and calendar if they don't exist."""
        self.rows.ensure(schema, BY_DAY)
        self.calendar.ensure(
            _build_calendar(create_local_dataframe(self.rows.spark, [], schema)).schema,
            _CALENDAR_DAY,
        )

    def upsert(
        self,
        changes: DataFrame,
        update_derived: Callable[[Revision], object],
        draws_on_later: bool = False,
        batch: StreamBatch | None = None,
    ) -> None:
        """Upsert readings by their unique ids and call ``update_derived`` to refresh the derived tables.

        Derived rows may depend on the previous device-day, and on the next if ``draws_on_later`` is set.
        Existing rows are located with an id range filter, which is pushed down to Parquet statistics. A
        replayed micro-batch starts from the same versions, so it produces the same revision.
        """
        base_version = self.rows.before(batch)
        with ExitStack() as stack:
            changes, id_range = stack.enter_context(staged_with_range(changes, "id"))
            candidates_df = (
                self.rows.read(base_version)
                .filter(id_range)
                .select("id", "device_id", "reading_time")
            )
            replaced_df, _ = stack.enter_context(
                staged(
                    _MERGE_BY_ID.join(candidates_df, changes.select("id"), "left_semi")
                )
            )
            count_deltas_df = _to_signed_counts(changes).union(
                _to_signed_counts(replaced_df, -1)
            )
            scope_df, days = stack.enter_context(
                staged(
                    self._scope(count_deltas_df, draws_on_later, batch), **_DAYS_BY_KIND
                )
            )
            replaced_ids_df = replaced_df.select("id")
            stored_df = self.rows.read(base_version, days["needed"])
            unchanged_df = self.rows.read(
                base_version, set(days["needed"]) - set(days["touched"])
            )
            changed_df = replace_by_key(
                self.rows.read(base_version, days["touched"]),
                changes,
                matched_keys=replaced_ids_df,
            )
            upserted_df = unchanged_df.union(changed_df).selectExpr("*", _DEVICE_DAY)
            scoped_readings_df = join_dimension(
                upserted_df, scope_df.select("device_day", "affected"), ["device_day"]
            ).drop("device_day")
            scanned_df = stored_df.union(changes.select(*stored_df.columns))
            revision = Revision(
                scoped_readings_df,
                days["affected"],
                batch,
                changes,
                replaced_ids_df,
                scanned_df,
            )
            touched_df = scope_df.filter("touched")
            calendar_updates = touched_df.select("device_day"), touched_df.filter(
                "readings > 0"
            )
            writes = [
                partial(
                    patch_rows,
                    self.rows,
                    replaced_ids_df,
                    changes,
                    days["touched"],
                    batch,
                ),
                partial(
                    replace_rows,
                    self.calendar,
                    *calendar_updates,
                    days["touched"],
                    batch,
                ),
            ]
            run_concurrently(
                self.rows.spark, [partial(update_derived, revision), *writes]
            )

    def _scope(
        self,
        count_deltas_df: DataFrame,
        draws_on_later: bool,
        batch: StreamBatch | None,
    ) -> DataFrame:
        """Return the device-days flagged ``touched``, ``affected`` or only ``needed``, with their updated counts."""
        devices_df = count_deltas_df.selectExpr(
            "struct(device_day.device_id) AS device"
        )
        calendar_df = self.calendar.read(self.calendar.before(batch))
        calendar_df = calendar_df.join(
            devices_df, expr("struct(device_day.device_id) = device"), "left_semi"
        )
        return (
            count_deltas_df.selectExpr("*", "true AS touched")
            .union(calendar_df.selectExpr("*", "false AS touched"))
            .groupBy("device_day")
            .agg(
                F.sum("readings").alias("readings"), bool_or("touched").alias("touched")
            )
            .selectExpr(
                "*", f"{_propagate_flag('touched', True, draws_on_later)} AS affected"
            )
            .selectExpr(
                "*", f"{_propagate_flag('affected', draws_on_later, True)} AS needed"
            )
            .filter("needed")
        )

"""A versioned Parquet table with immutable data files, so earlier snapshots stay readable.

Each write stages new rows in a new folder and then commits a history record. A job that fails
before the commit leaves the table unchanged. A table supports only one writer at a time.

Data is rewritten at folder granularity, so a table that receives partial updates should be partitioned,
for example by day. Individual files are managed by Spark and are never listed or tracked here.
"""

import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from plantlake.functions.times import utc_now
from plantlake.operators.quality import ALL_RULES, Rules, count_rule_results
from plantlake.operators.tuning import compute_max_rows_per_file
from plantlake.sources.files import HadoopFileSystem, ManagedFolders, base_name
from plantlake.sources.parquet import read_parquet, write_parquet
from plantlake.tables.history import History, StreamBatch, Version, VersionUnavailable

# Identifies a row's folder by a checksum of its path suffix, which is cheap to carry through a join.
# A collision only causes both folders to be rewritten.
FOLDER_ID = "crc32(binary(substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)))"

# Rows with this flag are written to a separate folder within their partition, so they can be updated without
# rewriting other rows. The flag only controls file placement and is not part of the table schema.
IS_ISOLATED = "_set_apart"

_PARTITION_COLUMN = "in_partition"
_ISOLATED_SUFFIX = ".apart"
_HISTORY_SCHEMA = """
    number bigint, committed_at timestamp_ntz, operation string, detail string,
    rows_inserted bigint, rows_updated bigint, rows_deleted bigint, row_count bigint
"""
_BEFORE_CREATION = Version(
    number=-1, committed_at=datetime.min, operation="", schema=StructType()
)


class ChangeRejectedError(ValueError):
    """The entire change was rejected and the table is unchanged."""


class UnknownColumnsError(ChangeRejectedError):
    """Appended rows contain columns that are not in the table schema."""

    def __init__(self, columns: Sequence[str]):
        self.columns = sorted(columns)
        super().__init__(f"the table has no columns {', '.join(self.columns)}")


class ConstraintViolationError(ChangeRejectedError):
    """Rows violate check constraints. ``failures`` maps each constraint to its number of failing rows."""

    def __init__(
        self, checked_rows: int, failed_rows: int, failures: Mapping[str, int]
    ):
        self.checked_rows = checked_rows
        self.failed_rows = failed_rows
        self.failures = failures
        violations = ", ".join(
            f"{count} break {name}" for name, count in failures.items() if count
        )
        super().__init__(f"of {checked_rows} rows, {violations}")


class DuplicateKeyError(ChangeRejectedError):
    """Multiple rows share a key that must be unique."""


@dataclass(frozen=True)
class StagedFiles:
    """Data files that have been written but not yet committed."""

    paths: list[str]
    row_count: int
    measures: Mapping[str, Any]


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if two rows have the same keys."""
    duplicate_key_count = rows.groupBy(*keys).count().filter("count > 1").count()
    if duplicate_key_count:
        raise DuplicateKeyError(
            f"{duplicate_key_count} values of ({', '.join(keys)}) occur more than once"
        )


def _enforce_constraints(rows: DataFrame, constraints: Rules) -> None:
    if constraints:
        counts = {
            row.rule_name: row
            for row in count_rule_results(rows, constraints).collect()
        }
        totals = counts.pop(ALL_RULES)
        if totals.failed_rows:
            failures = {name: row.failed_rows for name, row in counts.items()}
            raise ConstraintViolationError(
                totals.passed_rows + totals.failed_rows, totals.failed_rows, failures
            )


def folder_id(path: str) -> int:
    """Return the value that ``FOLDER_ID`` evaluates to for rows in the given folder."""
    return zlib.crc32("/".join(path.split("/")[-2:]).encode())


def partition_name_sql(partition_expr: str) -> str:
    """Build a SQL expression that converts a table's ``partition_by`` value to its partition name."""
    return f"nvl(nullif(regexp_replace(string({partition_expr}), '[^0-9A-Za-z-]', '_'), ''), 'none')"


def rebalance_by_partition(rows: DataFrame, base: Version) -> DataFrame:
    """Rebalance rows by table partition, splitting large ones, so tasks don't each write to every partition."""
    if not base.partition_by:
        return rows
    return (
        rows.withColumn(_PARTITION_COLUMN, expr(base.partition_by))
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


class VersionedTable:
    """A handle to the table at ``location``, which may not exist yet.

    Writes that take a ``batch`` are idempotent: they are no-ops if that micro-batch is already committed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.location = self.files.qualified(location)
        self.data_folder = f"{self.location}/data"
        self.versions = History(self.files, self.location)
        self.own_folders = ManagedFolders(self.files, self.data_folder)
        self.after_commit: Callable[[], object] = lambda: None

    def exists(self) -> bool:
        return len(self.versions) > 0

    def latest(self) -> Version:
        """Return the latest version. Raises :class:`VersionUnavailable` if the table doesn't exist."""
        return self.versions.latest()

    def resolve(self, as_of: int | datetime | None = None) -> Version:
        """Return the version as of a version number or timestamp, defaulting to the latest."""
        if as_of is None:
            return self.latest()
        version = (
            self.versions.at(as_of)
            if isinstance(as_of, datetime)
            else self.versions.get(as_of)
        )
        if version.number < self.versions.oldest_readable():
            raise VersionUnavailable(
                f"version {version.number} of {self.location} has expired"
            )
        return version

    def before(self, batch: StreamBatch | None) -> int:
        """Return the version number that a micro-batch starts from, even when it is replayed."""
        committed_version = self.versions.made_by(batch)
        return (
            committed_version.number - 1 if committed_version else self.latest().number
        )

    def read(
        self,
        as_of: int | datetime | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot, optionally pruned to the named ``partitions``. Later commits don't affect the result."""
        version = self.resolve(as_of)
        return read_parquet(
            self.spark, self.folders(version, partitions), version.schema
        )

    def read_flagged(self, version: Version, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a version, restoring the ``IS_ISOLATED`` flag each row was written with."""

        def read_subset(is_isolated: bool) -> DataFrame:
            paths = [
                path
                for path in folders
                if path.endswith(_ISOLATED_SUFFIX) == is_isolated
            ]
            return read_parquet(self.spark, paths, version.schema).withColumn(
                IS_ISOLATED, lit(is_isolated)
            )

        return read_subset(False).union(read_subset(True))

    def history(self) -> DataFrame:
        """Return one row per version, with its commit time, operation and row counts."""
        history_df = self.spark.read.schema(_HISTORY_SCHEMA).json(self.versions.folder)
        return history_df.withColumnRenamed("number", "table_version")

    def create(
        self,
        schema: StructType,
        constraints: Rules | None = None,
        partition_by: str | None = None,
    ) -> Version:
        """Create or replace the table as an empty one with the given schema, check constraints and partitioning."""
        base = self.base()
        metadata = {
            "schema": schema.toNullable(),
            "constraints": dict(constraints or {}),
            "partition_by": partition_by,
        }
        return self.commit(base, "CREATE", [], rows_deleted=base.row_count, **metadata)

    def ensure(self, schema: StructType, partition_by: str | None = None) -> Version:
        """Create an empty table if it doesn't exist."""
        return (
            self.latest()
            if self.exists()
            else self.create(schema, partition_by=partition_by)
        )

    def overwrite(
        self,
        rows: DataFrame,
        unique_keys: Sequence[str] = (),
        partition_by: str | None = None,
        rows_per_file: int | None = None,
        batch: StreamBatch | None = None,
        gathered: bool = False,
        compression: str | None = None,
    ) -> Version:
        """Create the table from ``rows``, or overwrite its data and schema.

        Nothing is committed if the rows have duplicate ``unique_keys``. Each value of the SQL expression
        ``partition_by`` gets its own folders, so a partition can be updated without rewriting the others.
        Set ``gathered`` to skip the shuffle for pre-partitioned rows, such as those from an identically partitioned table.
        The Parquet codec ``compression`` also applies to later changes to these rows.
        """
        if committed_version := self.versions.made_by(batch):
            return committed_version
        base = replace(self.base(), partition_by=partition_by, compression=compression)
        staged_files = self.write_files(
            rows if gathered else rebalance_by_partition(rows, base),
            base,
            rows_per_file=rows_per_file,
        )
        if unique_keys:
            require_unique(
                read_parquet(self.spark, staged_files.paths, rows.schema), unique_keys
            )
        operation = "CREATE" if base.number == _BEFORE_CREATION.number else "OVERWRITE"
        counts = {
            "rows_inserted": staged_files.row_count,
            "rows_deleted": base.row_count,
        }
        return self.commit(
            base,
            operation,
            staged_files.paths,
            batch,
            schema=rows.drop(IS_ISOLATED).schema.toNullable(),
            **counts,
        )

    def create_if_absent(self, rows: DataFrame) -> Version:
        """Create the table from ``rows`` if it doesn't exist."""
        return self.latest() if self.exists() else self.overwrite(rows)

    def append(
        self,
        rows: DataFrame,
        evolve_schema: bool = False,
        batch: StreamBatch | None = None,
    ) -> Version:
        """Append rows, creating the table if needed. Columns are matched by name, and missing ones are null.

        Unknown columns are rejected unless ``evolve_schema`` is set, which adds them to the schema.
        Existing rows read as null in the new columns and are not rewritten.
        """
        if committed_version := self.versions.made_by(batch):
            return committed_version
        if not self.exists():
            return self.overwrite(rows, batch=batch)
        base = self.latest()
        new_fields = [
            field
            for field in rows.schema.toNullable()
            if field.name not in base.schema.names
        ]
        if new_fields and not evolve_schema:
            raise UnknownColumnsError([field.name for field in new_fields])
        schema = StructType([*base.schema, *new_fields])
        staged_files = self.write_files(
            rebalance_by_partition(rows.to(schema), base), base
        )
        paths = [*base.paths, *staged_files.paths]
        return self.commit(
            base,
            "APPEND",
            paths,
            batch,
            schema=schema,
            rows_inserted=staged_files.row_count,
        )

    def add_constraint(self, name: str, condition: str) -> Version:
        """Add a check constraint. ``condition`` must be true for all existing rows and all rows written later."""
        base = self.latest()
        if base.constraints.get(name) == condition:
            return base
        _enforce_constraints(self.read(base.number), {name: condition})
        constraints = {**base.constraints, name: condition}
        return self.commit(
            base,
            "ADD CONSTRAINT",
            base.paths,
            detail=f"{name}: {condition}",
            constraints=constraints,
        )

    # Low-level write primitives, also used by the jobs in `changes` and `maintenance`.

    def base(self) -> Version:
        """Return the base version for the next commit: the latest, or an empty placeholder for a new table."""
        return self.latest() if self.exists() else _BEFORE_CREATION

    def write_files(
        self,
        rows: DataFrame,
        base: Version,
        metric_exprs: Mapping[str, str] | None = None,
        columns: Sequence[str] | None = None,
        rows_per_file: int | None = None,
    ) -> StagedFiles:
        """Validate rows against the constraints of ``base``, then write them to a new folder."""
        _enforce_constraints(rows, base.constraints)
        write_dir = self.own_folders.new()
        columns = [name for name in columns or rows.columns if name != IS_ISOLATED]
        options: dict[str, Any] = {
            "maxRecordsPerFile": rows_per_file or compute_max_rows_per_file(rows)
        }
        if base.compression:
            options["compression"] = base.compression
        if base.partition_by:
            suffix = (
                f" || IF({IS_ISOLATED}, '{_ISOLATED_SUFFIX}', '')"
                if IS_ISOLATED in rows.columns
                else ""
            )
            rows = rows.withColumn(
                _PARTITION_COLUMN, expr(partition_name_sql(base.partition_by) + suffix)
            )
            columns.append(_PARTITION_COLUMN)
            options["partitionBy"] = _PARTITION_COLUMN
        metrics = write_parquet(rows, write_dir, metric_exprs, columns, **options)
        return StagedFiles(
            self.folders_in(write_dir) if metrics["row_count"] else [],
            metrics["row_count"],
            metrics,
        )

    def folders_in(self, write_dir: str) -> list[str]:
        """List the folders that contain the data files of a single write."""
        return self.files.entries(write_dir, f"{_PARTITION_COLUMN}=*") or [write_dir]

    def folders(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a version's folders, optionally pruned to those that can contain rows of the named ``partitions``."""
        if partitions is None or not version.partition_by:
            return list(version.paths)
        partition_dirs = {f"{_PARTITION_COLUMN}={name}" for name in partitions}
        return [
            path
            for path in version.paths
            if base_name(path).removesuffix(_ISOLATED_SUFFIX) in partition_dirs
        ]

    def take_folders(
        self, base: Version, folder_ids: Collection[int]
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows in the selected folders of a version, and the paths of its remaining folders."""
        selected_paths = [path for path in base.paths if folder_id(path) in folder_ids]
        remaining_paths = [
            path for path in base.paths if folder_id(path) not in folder_ids
        ]
        return read_parquet(self.spark, selected_paths, base.schema), remaining_paths

    def commit(
        self,
        base: Version,
        operation: str,
        paths: Sequence[str],
        batch: StreamBatch | None = None,
        detail: str | None = None,
        rows_inserted: int = 0,
        rows_updated: int = 0,
        rows_deleted: int = 0,
        **changed_fields: Any,
    ) -> Version:
        """Commit a new version on top of ``base``."""
        version = replace(
            base,
            number=base.number + 1,
            committed_at=max(utc_now(), base.committed_at + timedelta(microseconds=1)),
            operation=operation,
            detail=detail,
            paths=list(paths),
            row_count=base.row_count + rows_inserted - rows_deleted,
            rows_inserted=rows_inserted,
            rows_updated=rows_updated,
            rows_deleted=rows_deleted,
            last_batches={
                **base.last_batches,
                **({batch.query_id: batch.number} if batch else {}),
            },
            **changed_fields,
        )
        self.versions.add(version)
        self.after_commit()
        return version

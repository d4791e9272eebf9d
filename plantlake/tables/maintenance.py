"""Table maintenance operations: restore, clone, compaction, clustering and vacuum."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plantlake.functions.times import utc_now
from plantlake.operators.layout import repartition_by_z_order
from plantlake.sources.files import base_name
from plantlake.tables.history import Version
from plantlake.tables.versioned import (
    FOLDER_ID,
    ChangeRejectedError,
    VersionedTable,
    folder_id,
    partition_name_sql,
)

TARGET_FILE_BYTES = 128 * 2**20
SAFE_RETENTION = timedelta(days=7)

# Let a task slightly exceed the target size so it writes one file instead of a full file and a tiny remainder.
_FILE_SIZE_TOLERANCE = 1.5


class RowCountMismatchError(RuntimeError):
    """The row count of a copy or rewrite differs from the source. The result was not committed."""


class RetentionTooShortError(ChangeRejectedError):
    """The retention period is so short that vacuum could delete files that running queries still need."""


@dataclass(frozen=True)
class LayoutReport:
    """Data file count and total size of a table before and after a rewrite."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


@dataclass(frozen=True)
class VacuumReport:
    """``removed`` lists deleted folders. ``removable`` lists unreferenced folders kept because other runs wrote them."""

    oldest_readable_version: int
    removed: list[str]
    removable: list[str]


def _commit_snapshot(
    table: VersionedTable,
    source: VersionedTable,
    snapshot: Version,
    paths: Sequence[str],
) -> Version:
    base = table.base()
    metrics = {"rows_inserted": snapshot.row_count, "rows_deleted": base.row_count}
    metadata = {
        "schema": snapshot.schema,
        "constraints": snapshot.constraints,
        "partition_by": snapshot.partition_by,
    }
    detail = f"version {snapshot.number} of {source.location}"
    return table.commit(
        base,
        "RESTORE" if source is table else "CLONE",
        paths,
        detail=detail,
        **metadata,
        **metrics,
    )


def _require_count(actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountMismatchError(f"expected {expected} rows but wrote {actual}")


def restore(table: VersionedTable, as_of: int | datetime) -> Version:
    """Restore an earlier snapshot by committing it as a new version. No data is copied."""
    snapshot = table.resolve(as_of)
    return _commit_snapshot(table, table, snapshot, snapshot.paths)


def shallow_clone(
    source: VersionedTable, target: VersionedTable, as_of: int | datetime | None = None
) -> Version:
    """Clone a version of ``source`` into ``target`` without copying data.

    Both tables can then change independently. The clone references the source's files, so it is
    only valid until the source expires that version.
    """
    snapshot = source.resolve(as_of)
    return _commit_snapshot(target, source, snapshot, snapshot.paths)


def deep_clone(
    source: VersionedTable, target: VersionedTable, as_of: int | datetime | None = None
) -> Version:
    """Copy a version of ``source`` into files owned by ``target`` and validate the row count."""
    snapshot = source.resolve(as_of)
    write_result = target.write_files(source.read(snapshot.number), snapshot)
    _require_count(write_result.row_count, snapshot.row_count)
    return _commit_snapshot(target, source, snapshot, write_result.paths)


def _get_folder_sizes(table: VersionedTable, paths: Sequence[str]) -> dict[int, Row]:
    """List data files with Spark and return their count, total size and maximum size, keyed by ``FOLDER_ID``."""
    if not paths:
        return {}
    aggregations = (
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max("length").alias("largest"),
    )
    files_df = table.spark.read.format("binaryFile").load(list(paths))
    return {
        folder.id: folder
        for folder in files_df.groupBy(expr(f"{FOLDER_ID} AS id"))
        .agg(*aggregations)
        .collect()
    }


def _sum_folder_sizes(folders: Collection[Row]) -> tuple[int, int]:
    return sum(folder.files for folder in folders), sum(
        folder.bytes for folder in folders
    )


def _build_layout_report(
    table: VersionedTable, sizes_before: Mapping[int, Row]
) -> LayoutReport:
    return LayoutReport(
        *_sum_folder_sizes(sizes_before.values()),
        *_sum_folder_sizes(_get_folder_sizes(table, table.latest().paths).values()),
    )


def _find_compaction_candidates(
    base: Version, paths: Sequence[str], sizes: Mapping[int, Row], target_bytes: int
) -> dict[int, Row]:
    """Return the folders of partitions with a file over twice the target size, or an average file size under half of it."""
    partitions = defaultdict(list)
    for path in paths:
        partitions[base_name(path) if base.partition_by else None].append(
            sizes[folder_id(path)]
        )

    def needs_compaction(folders: Sequence[Row]) -> bool:
        num_files, total_bytes = _sum_folder_sizes(folders)
        return num_files > 1 + 2 * total_bytes / target_bytes or any(
            folder.largest > 2 * target_bytes for folder in folders
        )

    return {
        folder.id: folder
        for folders in filter(needs_compaction, partitions.values())
        for folder in folders
    }


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> LayoutReport:
    """Rewrite partitions with undersized or oversized files into files near the target size, in a single commit.

    Adjacent files are coalesced, which avoids a shuffle and preserves data locality. Rows are
    repartitioned only if that misses the target: tiny files are mostly footer overhead, so their
    size is a poor estimate of the data size.
    """
    base = table.latest()
    sizes_before = _get_folder_sizes(table, base.paths)
    if candidates := _find_compaction_candidates(
        base, base.paths, sizes_before, target_bytes
    ):
        rewrite_df, retained_paths = table.take_folders(base, candidates)
        max_rows_per_file = math.ceil(
            _FILE_SIZE_TOLERANCE
            * target_bytes
            * base.row_count
            / _sum_folder_sizes(sizes_before.values())[1]
        )
        num_partitions = math.ceil(
            _sum_folder_sizes(candidates.values())[1] / target_bytes
        )
        write_result = table.write_files(
            rewrite_df.coalesce(num_partitions), base, rows_per_file=max_rows_per_file
        )
        written_sizes = _get_folder_sizes(table, write_result.paths)
        if _find_compaction_candidates(
            base, write_result.paths, written_sizes, target_bytes
        ):
            range_keys = expr(base.partition_by or "''"), expr("xxhash64(*)")
            repartitioned_df = rewrite_df.repartitionByRange(
                math.ceil(_sum_folder_sizes(written_sizes.values())[1] / target_bytes),
                *range_keys,
            )
            write_result = table.write_files(
                repartitioned_df, base, rows_per_file=base.row_count
            )
        table.commit(base, "OPTIMIZE", retained_paths + write_result.paths)
    return _build_layout_report(table, sizes_before)


def cluster(
    table: VersionedTable, columns: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> LayoutReport:
    """Rewrite each partition in Z-order, so that a filter on any one of the ``columns`` skips most files."""
    base = table.latest()
    sizes_before = _get_folder_sizes(table, base.paths)
    num_partitions = max(
        1, math.ceil(_sum_folder_sizes(sizes_before.values())[1] / target_bytes)
    )
    partition_expr = base.partition_by and partition_name_sql(base.partition_by)
    clustered_df = repartition_by_z_order(
        table.read(base.number), columns, num_partitions, base.row_count, partition_expr
    )
    write_result = table.write_files(clustered_df, base, rows_per_file=base.row_count)
    _require_count(write_result.row_count, base.row_count)
    table.commit(
        base,
        "OPTIMIZE",
        write_result.paths,
        detail=f"clustered on {', '.join(columns)}",
    )
    return _build_layout_report(table, sizes_before)


def vacuum(
    table: VersionedTable,
    retention: timedelta = SAFE_RETENTION,
    check_retention: bool = True,
) -> VacuumReport:
    """Expire versions superseded more than ``retention`` ago and clean up unreferenced folders.

    Expired versions stay in the history but can no longer be read. Only folders written by this
    table instance are deleted, never paths merely discovered in storage or in a history record.
    The table's other unreferenced folders are reported for the storage administrator to remove.
    """
    if check_retention and retention < SAFE_RETENTION:
        raise RetentionTooShortError(
            f"a retention below {SAFE_RETENTION} needs check_retention=False"
        )
    versions = table.versions
    versions.expire_before(versions.count_until(utc_now() - retention) - 1)
    oldest_version = versions.oldest_readable()
    referenced_paths = {
        path
        for number in range(oldest_version, len(versions))
        for path in versions.get(number).paths
    }
    unreferenced_paths = {
        path
        for write_dir in table.files.entries(table.data_folder)
        for path in table.folders_in(write_dir)
    } - referenced_paths
    removed_paths = table.own_folders.remove_among(unreferenced_paths)
    return VacuumReport(
        oldest_version,
        removed_paths,
        sorted(unreferenced_paths.difference(removed_paths)),
    )

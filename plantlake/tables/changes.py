"""DELETE, UPDATE and MERGE on a versioned table, each committed as one new version, and their change log.

One job scans only the columns needed to identify affected rows and counts them per folder. A
second job rewrites those folders. All other folders are carried over without being read.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from plantlake.functions.sql import all_of, quoted, text_literal
from plantlake.operators.mutate import (
    IN_SOURCE,
    MERGE_BY_ID,
    MergeRule,
    delete_rows,
    diff_rows,
    traced_merge,
    find_unmatched_rows,
    update_rows,
)
from plantlake.operators.tuning import (
    fits_broadcast,
    coalesce_if_small,
    is_estimated_small,
)
from plantlake.session import run_concurrently
from plantlake.sources.parquet import read_parquet
from plantlake.sources.scratch import staged
from plantlake.tables.history import StreamBatch, Version
from plantlake.tables.versioned import (
    FOLDER_ID,
    IS_ISOLATED,
    ChangeRejectedError,
    VersionedTable,
    rebalance_by_partition,
    folder_id,
)


class AmbiguousMergeError(ChangeRejectedError):
    """Raised when multiple source rows match one target row, making the result depend on their order."""


def _count_affected_rows(
    table: VersionedTable, base: Version, condition: str
) -> dict[int, int]:
    """Count the rows matching the condition per folder, omitting folders with no matches."""
    if not base.paths:
        return {}
    return dict(
        table.read(base.number)
        .filter(condition)
        .groupBy(expr(FOLDER_ID))
        .count()
        .collect()
    )


def delete(table: VersionedTable, condition: str) -> Version:
    """Delete the rows for which ``condition`` is true."""
    base = table.latest()
    affected_counts = _count_affected_rows(table, base, condition)
    rows, paths = table.take_folders(base, affected_counts)
    if affected_counts:
        paths += table.write_files(delete_rows(rows, condition), base).paths
    return table.commit(
        base,
        "DELETE",
        paths,
        detail=f"WHERE {condition}",
        rows_deleted=sum(affected_counts.values()),
    )


def move_rows(
    table: VersionedTable, destination: VersionedTable, condition: str
) -> Version:
    """Move the rows for which ``condition`` is true to another table, such as a quarantine table.

    Rows are copied before they are deleted. If the job fails in between, a retry doesn't duplicate them.
    """
    idempotency_key = StreamBatch(
        f"{table.location} WHERE {condition}", table.latest().number
    )
    destination.append(table.read().filter(condition), batch=idempotency_key)
    return delete(table, condition)


def update(
    table: VersionedTable, assignments: Mapping[str, str], condition: str | None = None
) -> Version:
    """Set columns to SQL expressions in the rows for which ``condition`` is true, or in all rows if it is omitted."""
    base = table.latest()
    detail = "SET " + ", ".join(
        f"{name} = {value}" for name, value in assignments.items()
    )
    if condition is None:
        written = table.write_files(
            update_rows(table.read(base.number), assignments), base
        )
        return table.commit(
            base, "UPDATE", written.paths, detail=detail, rows_updated=written.row_count
        )
    affected_counts = _count_affected_rows(table, base, condition)
    rows, paths = table.take_folders(base, affected_counts)
    updated_rows = update_rows(rows, assignments, condition)
    if affected_counts:
        paths += table.write_files(updated_rows, base).paths
    detail += f" WHERE {condition}"
    return table.commit(
        base, "UPDATE", paths, detail=detail, rows_updated=sum(affected_counts.values())
    )


def merge(
    table: VersionedTable,
    source: DataFrame,
    rule: MergeRule = MERGE_BY_ID,
    source_is_stored: bool = False,
    matches_lie_in: str = "true",
    batch: StreamBatch | None = None,
) -> Version:
    """Merge source rows into the table according to ``rule``. A source row applies to every target row it matches.

    Raises :class:`AmbiguousMergeError`, leaving the table unchanged, if multiple source rows match the
    same target row.

    Args:
        source_is_stored: Whether the source is a plain scan of stored rows. Otherwise it is materialized
            in scratch space first, because it is read more than once.
        matches_lie_in: A pruning predicate that every matched target row must satisfy. Other rows are not searched.
    """
    if committed_version := table.versions.made_by(batch):
        return committed_version
    if not source_is_stored:
        with staged_with_range(source, rule.keys[0]) as (staged_source, key_range):
            return merge(
                table,
                staged_source,
                rule,
                True,
                all_of([matches_lie_in, key_range]),
                batch,
            )
    base = table.latest()
    match_counts = (
        _count_matches_per_folder(
            table.read(base.number).filter(matches_lie_in), source, rule
        )
        if base.paths
        else []
    )
    if ambiguous_count := sum(folder.ambiguous for folder in match_counts):
        raise AmbiguousMergeError(
            f"{ambiguous_count} rows of {table.location} match more than one source row"
        )
    rows, paths = table.take_folders(base, {folder.id for folder in match_counts})
    with _merge_by_partition(rows, source, rule, matches_lie_in, base) as merged:
        written = table.write_files(
            merged, base, {"applied": f"count_if({IN_SOURCE})"}, base.schema.names
        )
    deleted_count = sum(folder.deleted for folder in match_counts)
    updated_count = sum(folder.matched for folder in match_counts) - deleted_count
    counts = {
        "rows_inserted": written.measures["applied"] - updated_count,
        "rows_updated": updated_count,
        "rows_deleted": deleted_count,
    }
    return table.commit(base, "MERGE", paths + written.paths, batch, **counts)


@contextmanager
def _merge_by_partition(
    rows: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    matches_lie_in: str,
    base: Version,
) -> Iterator[DataFrame]:
    """Yield the result of :func:`traced_merge` on stored rows, clustered by table partition.

    Unmatched rows are already clustered, so in a large table they bypass the shuffles: all of them
    if the matched keys can be broadcast, otherwise only those that don't satisfy ``matches_lie_in``.
    """
    if is_estimated_small(rows):
        yield rebalance_by_partition(traced_merge(rows, source, rule), base)
        return
    candidate_rows = rows.filter(matches_lie_in)
    with staged(
        rule.join(
            candidate_rows.select(*rule.keys), source.select(*rule.keys), "left_semi"
        )
    ) as (matched_keys, _):
        if fits_broadcast(matched_keys):
            candidate_rows = rule.join(
                candidate_rows, broadcast(matched_keys), "left_semi"
            )
            passthrough_rows = rule.join(rows, broadcast(matched_keys), "left_anti")
        else:
            passthrough_rows = delete_rows(rows, matches_lie_in)
        merged = rebalance_by_partition(
            traced_merge(candidate_rows, source, rule), base
        )
        yield merged.union(passthrough_rows.withColumn(IN_SOURCE, lit(False)))


def insert_new(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    batch: StreamBatch | None = None,
) -> Version:
    """Append the source rows whose keys are not yet in the table. No existing files are rewritten."""
    if committed_version := table.versions.made_by(batch):
        return committed_version
    with staged_with_range(source, keys[0]) as (staged_source, key_range):
        return table.append(
            find_unmatched_rows(
                table.read().filter(key_range), staged_source, MergeRule(keys)
            ),
            batch=batch,
        )


def replace_rows(
    table: VersionedTable,
    keys: DataFrame,
    rows: DataFrame,
    partitions: Collection[str] | None = None,
    batch: StreamBatch | None = None,
) -> Version:
    """Delete the rows that match ``keys`` on all of its columns, using null-safe equality, and insert ``rows``.

    If the ``partitions`` containing the old rows are known, pass them to avoid reading any others.
    """
    if committed_version := table.versions.made_by(batch):
        return committed_version
    base = table.latest()
    old_rows, paths = table.take_folders(
        base, set(map(folder_id, table.folders(base, partitions)))
    )
    retained_rows = (
        MergeRule(keys.columns, null_keys_match=True)
        .join(old_rows, keys, "left_anti")
        .selectExpr("*", "true AS _kept")
    )
    output_rows = rebalance_by_partition(
        retained_rows.unionByName(rows.to(base.schema), allowMissingColumns=True), base
    )
    write = partial(
        table.write_files,
        output_rows,
        base,
        {"kept": "count(_kept)"},
        base.schema.names,
    )
    written, old_count = run_concurrently(table.spark, [write, old_rows.count])
    counts = {
        "rows_inserted": written.row_count - written.measures["kept"],
        "rows_deleted": old_count - written.measures["kept"],
    }
    return table.commit(base, "REPLACE", paths + written.paths, batch, **counts)


def patch_rows(
    table: VersionedTable,
    keys: DataFrame,
    rows: DataFrame,
    partitions: Collection[str] | None = None,
    batch: StreamBatch | None = None,
) -> Version:
    """Replace rows like :func:`replace_rows`, for materialized ``keys`` matching a small fraction of a large table.

    Only folders with a match are rewritten. If the keys can be broadcast, the remaining rows in those
    folders are copied without a shuffle. Old and new rows flagged ``IS_ISOLATED`` remain isolated.
    """
    if committed_version := table.versions.made_by(batch):
        return committed_version
    base = table.latest()
    rule = MergeRule(keys.columns, null_keys_match=True)
    can_broadcast = fits_broadcast(keys)
    keys = broadcast(keys) if can_broadcast else keys
    deleted_counts = {}
    if table.folders(base, partitions):
        matched_rows = rule.join(
            table.read(base.number, partitions).select(*rule.keys, "_metadata"),
            keys,
            "left_semi",
        )
        deleted_counts = dict(matched_rows.groupBy(expr(FOLDER_ID)).count().collect())
    old_rows = table.read_flagged(
        base, [path for path in base.paths if folder_id(path) in deleted_counts]
    )
    retained_rows = rule.join(old_rows, keys, "left_anti").selectExpr(
        "*", "false AS _added"
    )
    flagged_rows = (
        rows
        if IS_ISOLATED in rows.columns
        else rows.withColumn(IS_ISOLATED, lit(False))
    )
    new_rows = flagged_rows.to(old_rows.schema.toNullable()).selectExpr(
        "*", "true AS _added"
    )
    output_rows = (
        retained_rows.union(rebalance_by_partition(new_rows, base))
        if can_broadcast
        else rebalance_by_partition(retained_rows.union(new_rows), base)
    )
    written = table.write_files(
        output_rows, base, {"added": "count_if(_added)"}, base.schema.names
    )
    paths = [path for path in base.paths if folder_id(path) not in deleted_counts]
    counts = {
        "rows_inserted": written.measures["added"],
        "rows_deleted": sum(deleted_counts.values()),
    }
    return table.commit(base, "REPLACE", paths + written.paths, batch, **counts)


def _count_matches_per_folder(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> list[Row]:
    """Return counts for each folder with a match. The outer join prevents the target from being broadcast."""
    agg_exprs = expr("count(1) AS _copies"), expr(
        f"bool_or({rule.delete_when}) AS _deletes"
    )
    source_keys = coalesce_if_small(source).groupBy(*rule.keys).agg(*agg_exprs)
    return (
        rule.join(
            target.select(*rule.keys, expr(f"{FOLDER_ID} AS _folder")),
            source_keys,
            "left",
        )
        .groupBy(expr("_folder AS id"))
        .agg(
            expr("count(_copies) AS matched"),
            expr("count_if(_deletes) AS deleted"),
            expr("count_if(_copies > 1) AS ambiguous"),
        )
        .filter("matched > 0")
        .collect()
    )


@contextmanager
def staged_with_range(source: DataFrame, key: str) -> Iterator[tuple[DataFrame, str]]:
    """Stage the source in scratch space and yield it with a key range predicate for Parquet data skipping."""
    column = quoted(key)
    key_type = source.schema[key].dataType
    with staged(
        source, low=f"string(min({column}))", high=f"string(max({column}))"
    ) as (staged_source, bounds):
        key_range = "true"
        if bounds["low"] is not None and isinstance(
            key_type, (IntegralType, StringType, DateType, TimestampNTZType)
        ):
            low, high = (
                f"CAST({text_literal(bounds[bound])} AS {key_type.simpleString()})"
                for bound in ("low", "high")
            )
            key_range = f"{column} >= {low} AND {column} <= {high} OR {column} IS NULL"
        yield staged_source, key_range


def _read_unshared_folders(
    table: VersionedTable, version: Version, other_version: Version
) -> DataFrame:
    """Read the folders in ``version`` but not in ``other_version``, using the schema of the later version."""
    schema = max(version, other_version, key=lambda v: v.number).schema
    return read_parquet(
        table.spark, sorted(set(version.paths) - set(other_version.paths)), schema
    )


def read_appended_rows(table: VersionedTable, append: Version) -> DataFrame:
    """Read the rows added by an append commit."""
    return _read_unshared_folders(table, append, table.resolve(append.number - 1))


def read_change_log(
    table: VersionedTable, key: str = "id", since: int = 0
) -> DataFrame:
    """Return the :func:`diff_rows` output for each ``table_version`` after ``since``. Unchanged folders aren't read."""
    versions = [
        table.resolve(number) for number in range(since, table.latest().number + 1)
    ]

    def diff_versions(older: Version, newer: Version) -> DataFrame:
        diff_inputs = _read_unshared_folders(
            table, older, newer
        ), _read_unshared_folders(table, newer, older)
        return diff_rows(*diff_inputs, key).selectExpr(
            f"{newer.number}L AS table_version", "*"
        )

    return reduce(
        DataFrame.union, map(diff_versions, versions, versions[1:] or versions)
    )

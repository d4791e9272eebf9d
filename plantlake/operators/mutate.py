"""MERGE, UPDATE and DELETE as DataFrame transformations, and row-level diffs between snapshots."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantlake.functions.sql import all_of, not_true, quoted, text_literal

IN_SOURCE = "_in_source"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for how a merge applies source rows. Defaults to an upsert.

    Attributes:
        keys: The merge key columns.
        update: What to update on a match: every source column (``None``), the listed columns, or a mapping
            of columns to SQL expressions over ``target.<column>`` and ``source.<column>``.
        delete_when: A SQL condition. A source row that meets it deletes its match and is never inserted.
        null_keys_match: Whether to compare keys with null-safe equality, as grouping does.
    """

    keys: Sequence[str]
    update: Sequence[str] | Mapping[str, str] | None = None
    delete_when: str = "false"
    null_keys_match: bool = False

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on the merge keys, aliasing ``left`` as ``target`` and ``right`` as ``source``."""
        equality_op = "<=>" if self.null_keys_match else "="
        join_condition = all_of(
            f"target.{quoted(key)} {equality_op} source.{quoted(key)}"
            for key in self.keys
        )
        return left.alias("target").join(
            right.alias("source"), expr(join_condition), how
        )

    def assignments(self, columns: Sequence[str]) -> Mapping[str, str]:
        """Return the SQL expression for each column updated on a match, given the target's ``columns``."""
        updates = (
            [name for name in columns if name not in self.keys]
            if self.update is None
            else self.update
        )
        _require_columns(updates, columns)
        return (
            updates
            if isinstance(updates, Mapping)
            else {name: f"source.{quoted(name)}" for name in updates}
        )


MERGE_BY_ID = MergeRule(keys=("id",))


def _require_columns(names: Iterable[str], columns: Sequence[str]) -> None:
    missing = sorted(set(names) - set(columns))
    if missing:
        raise ValueError(
            f"cannot set columns that the table lacks: {', '.join(missing)}"
        )


def delete_rows(rows: DataFrame, condition: str) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it is null are kept."""
    return rows.filter(not_true(condition))


def update_rows(
    rows: DataFrame, assignments: Mapping[str, str], condition: str = "true"
) -> DataFrame:
    """Update columns where ``condition`` is true. All expressions are evaluated against the original row."""
    _require_columns(assignments, rows.columns)
    updates = {
        name: expr(f"IF({condition}, {value}, {quoted(name)})")
        for name, value in assignments.items()
    }
    return rows.withColumns(
        {
            name: value.cast(rows.schema[name].dataType)
            for name, value in updates.items()
        }
    )


def find_unmatched_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the source rows that a merge would insert.

    The target's keys are first semi-joined to the source, which avoids shuffling a large target when
    the source is small.
    """
    matched_keys = rule.join(
        target.select(*rule.keys), source.select(*rule.keys), "left_semi"
    )
    return rule.join(
        delete_rows(source, rule.delete_when), matched_keys, "left_anti"
    ).select(*target.columns)


def merge_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule = MERGE_BY_ID
) -> DataFrame:
    """Return the result of merging ``source`` into ``target``. Source nulls overwrite target values.

    Each target row must match at most one source row; ``dedupe.deduplicate_and_drop_conflicts`` ensures this.
    """
    return traced_merge(target, source, rule).drop(IN_SOURCE)


def traced_merge(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge like :func:`merge_rows`, adding an ``IN_SOURCE`` flag that marks updated and inserted rows.

    Inserts are found with a separate join instead of a full outer join, so that a small source can be broadcast.
    """
    assignments = rule.assignments(target.columns)

    def build_merge_expr(name: str) -> str:
        target_col = f"target.{quoted(name)}"
        data_type = target.schema[name].dataType.simpleString()
        return f"CAST(IF(_stays IS NULL, {target_col}, {assignments.get(name, target_col)}) AS {data_type}) AS {quoted(name)}"

    flagged_source = source.selectExpr("*", f"{not_true(rule.delete_when)} AS _stays")
    joined = rule.join(target, flagged_source, "left").filter("_stays IS NOT FALSE")
    merged = joined.selectExpr(
        *map(build_merge_expr, target.columns), f"_stays IS NOT NULL AS {IN_SOURCE}"
    )
    inserted = find_unmatched_rows(target, source, rule).to(target.schema.toNullable())
    return inserted.selectExpr("*", f"true AS {IN_SOURCE}").union(merged)


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule = MERGE_BY_ID,
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Delete all target rows with a source key and insert the source rows. Only the source's keys are joined.

    If the keys common to both sides are known, pass them as ``matched_keys``, which may be small enough to broadcast.
    """
    keys_df = source if matched_keys is None else matched_keys
    unchanged = rule.join(target, keys_df.select(*rule.keys), "left_anti")
    upserts = delete_rows(source, rule.delete_when).select(*target.columns)
    return unchanged.union(upserts.to(target.schema.toNullable()))


def diff_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per inserted, deleted or updated key, listing the changed columns for updates."""
    columns = [name for name in after.columns if name != key]
    values_expr = f"struct({', '.join(map(quoted, columns))})"
    joined = before.selectExpr(key, f"{values_expr} AS old").join(
        after.selectExpr(key, f"{values_expr} AS new"), key, "full"
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {text_literal(name)})"
        for name in columns
    )
    return joined.filter("NOT (old <=> new)").selectExpr(
        key,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
    )

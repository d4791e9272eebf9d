"""Skew-resistant window operators that avoid sorting a whole group in one task.

A plain window sends every row of a group to one task, and a single device can account for a third of
all readings. These operators run windows within range slices of each group, then resolve the few
rows at slice boundaries in a second pass.

``group_cols`` holds column names, and ``order_by`` holds SQL expressions that must order each group
without ties. A ``slicing`` comes from :func:`plan_group_slicing`, and can be computed from any table
with similar keys that is cheaper to read than the input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from plantlake.functions.sql import any_of
from plantlake.operators.slicing import Slicing
from plantlake.sources.scratch import materialize


def plan_group_slicing(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    slices: int | None = None,
) -> Slicing:
    """Plan a slicing that splits large groups into ``order_by`` ranges and leaves most small groups intact."""
    group_key = [f"xxhash64({', '.join(group_cols)})"] if group_cols else []
    return Slicing.of(rows, [*group_key, *order_by], slices)


def _build_over_clause(partition_exprs: Sequence[str], order_by: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_exprs)} " if partition_exprs else ""
    )
    return f"OVER ({partition_by}ORDER BY {', '.join(order_by)})"


def _project_for_shuffle(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    condition: str,
    slicing: Slicing | None,
    *value_exprs: str,
) -> tuple[DataFrame, list[str]]:
    """Return the projection to shuffle and its sort column names. ``_row`` holds the full row only if it meets ``condition``."""
    order_cols = [f"_order_{index}" for index in range(len(order_by))]
    row_expr = f"IF({condition}, struct({', '.join(rows.columns)}), NULL) AS _row"
    order_exprs = [f"{expr} AS {name}" for expr, name in zip(order_by, order_cols)]
    sliced = (slicing or plan_group_slicing(rows, group_cols, order_by)).numbered(
        rows, "_slice"
    )
    return (
        sliced.selectExpr(*group_cols, "_slice", *order_exprs, *value_exprs, row_expr),
        order_cols,
    )


def with_neighbours(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    condition: str = "true",
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return the rows that meet ``condition``, with the lag and lead of ``columns`` within their group.

    The ``previous`` and ``next`` structs are null at the start and end of a group respectively. Rows
    that fail ``condition`` still count as neighbours.
    """
    projected, order_by = _project_for_shuffle(
        rows,
        group_cols,
        order_by,
        condition,
        slicing,
        f"struct({', '.join(columns)}) AS _values",
    )
    slice_window = _build_over_clause([*group_cols, "_slice"], order_by)
    is_boundary = "(previous IS NULL OR next IS NULL)"
    windowed = projected.selectExpr(
        "*",
        f"lag(_values) {slice_window} AS previous",
        f"lead(_values) {slice_window} AS next",
    )
    # Put the first and last rows of a group's slices in one window partition, where they are adjacent.
    boundary_window = _build_over_clause(
        [*group_cols, f"IF({is_boundary}, -1, _slice)"], order_by
    )
    # With a filter, shuffle the few matching rows along with the boundary rows. Without one, read the first shuffle twice.
    is_unfiltered = condition == "true"
    resolved = windowed.filter(
        is_boundary if is_unfiltered else f"_row IS NOT NULL OR {is_boundary}"
    ).selectExpr(
        "_row",
        f"coalesce(previous, lag(_values) {boundary_window}) AS previous",
        f"coalesce(next, lead(_values) {boundary_window}) AS next",
    )
    if is_unfiltered:
        resolved = resolved.union(
            windowed.filter(f"NOT {is_boundary}").select(*resolved.columns)
        )
    return resolved.filter("_row IS NOT NULL").select("_row.*", "previous", "next")


def with_nearest_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    condition: str = "true",
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return the rows that meet ``condition``, with their group's nearest preceding and following non-null values.

    Each named expression in ``value_exprs`` adds ``earlier_<name>`` and ``later_<name>``. The search
    is unbounded within the group.
    """
    projected, order_by = _project_for_shuffle(
        rows,
        group_cols,
        order_by,
        condition,
        slicing,
        *(f"{sql} AS _{name}" for name, sql in value_exprs.items()),
    )
    slice_window = _build_over_clause([*group_cols, "_slice"], order_by)
    boundary_conditions = [
        f"_{name} IS NOT NULL AND (earlier_{name} IS NULL OR later_{name} IS NULL)"
        for name in value_exprs
    ]
    windowed = materialize(
        projected.selectExpr(
            "*",
            *(
                f"lag(_{name}) IGNORE NULLS {slice_window} AS earlier_{name}"
                for name in value_exprs
            ),
            *(
                f"lead(_{name}) IGNORE NULLS {slice_window} AS later_{name}"
                for name in value_exprs
            ),
        ).filter(any_of(["_row IS NOT NULL", *boundary_conditions]))
    )
    cross_slice_window = _build_over_clause(group_cols, ["_slice"])
    fill_exprs = {}
    for name in value_exprs:
        last_value, first_value = (
            f"max(IF({direction}_{name} IS NULL, _{name}, NULL))"
            for direction in ("later", "earlier")
        )
        fill_exprs[f"earlier_{name}"] = (
            f"lag({last_value}) IGNORE NULLS {cross_slice_window}"
        )
        fill_exprs[f"later_{name}"] = (
            f"lead({first_value}) IGNORE NULLS {cross_slice_window}"
        )
    fill_values = (
        windowed.groupBy(*group_cols, "_slice")
        .agg(
            *(
                F.expr(f"{sql} AS _carried_{column}")
                for column, sql in fill_exprs.items()
            )
        )
        .filter(any_of(f"_carried_{column} IS NOT NULL" for column in fill_exprs))
    )
    return _join_slice_context(
        windowed.filter("_row IS NOT NULL"), fill_values, group_cols
    ).selectExpr(
        "_row.*",
        *(
            f"coalesce({column}, _carried_{column}) AS {column}"
            for column in fill_exprs
        ),
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``. Empty ``group_cols`` numbers the whole table."""
    slicing = slicing or plan_group_slicing(rows, group_cols, order_by)
    sliced = slicing.numbered(rows, "_slice")
    numbered = sliced.selectExpr(
        "*",
        f"bigint(row_number() {_build_over_clause([*group_cols, '_slice'], order_by)}) AS _number",
    )
    if not slicing.cuts:
        return numbered.select(*rows.columns, F.expr(f"_number AS {output_col}"))
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(
            F.expr(
                f"sum(count(1)) {_build_over_clause(group_cols, ['_slice'])} - count(1) AS _offset"
            )
        )
        .filter("_offset > 0")
    )
    return _join_slice_context(numbered, offsets, group_cols).select(
        *rows.columns, F.expr(f"coalesce(_offset, 0) + _number AS {output_col}")
    )


def _join_slice_context(
    rows: DataFrame, slice_context: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left-join per-slice values computed from other slices of the same group.

    Only groups that span a slice boundary have context rows, at most two per boundary. The broadcast
    size is therefore bounded by the slice limit, regardless of table size.
    """
    join_key = struct(*group_cols, "_slice")
    keyed_context = slice_context.withColumn("_place", join_key).drop(
        *group_cols, "_slice"
    )
    return rows.withColumn("_place", join_key).join(
        broadcast(keyed_context), "_place", "left"
    )

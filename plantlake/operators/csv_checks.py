"""Validation of raw CSV exports stored as a table of ``file_name, line_no, line_text``.

Lines are validated independently and then aggregated, so a large file can be processed by many tasks in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from plantlake.functions.parsing import split_csv_line, is_parsable, is_non_blank
from plantlake.functions.sql import all_of
from plantlake.operators.tuning import filter_without_pushdown
from plantlake.schemas import READING_SCHEMA, SENSOR_COLUMNS

INFERRED_TYPES = dict(
    integer=LongType(),
    double=DoubleType(),
    timestamp=TimestampNTZType(),
    string=StringType(),
)

# Rejection reasons for sensor lines, mapped to the columns they cover, in order of precedence.
_FIELD_REASONS = {
    "bad_id": ("id",),
    "bad_time": ("reading_time",),
    "bad_reading": SENSOR_COLUMNS,
}


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and split the rest into a ``fields`` array."""
    return lines.filter(is_non_blank("line_text")).selectExpr(
        "*", f"{split_csv_line('line_text')} AS fields"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each header column of each file.

    The type is ``integer``, ``double`` or ``timestamp``, falling back to ``string`` if none of these
    fits or the column has no values. ``lines`` must have an ``is_header`` column.
    """
    narrowest_type = f"""
        CASE WHEN is_header OR field = '' THEN NULL
             WHEN {is_parsable("field", LongType())} THEN 'integer'
             WHEN {is_parsable("field", DoubleType())} THEN 'double'
             WHEN {is_parsable("field", TimestampNTZType())} THEN 'timestamp'
             ELSE 'string' END
    """
    common_type = """
        CASE WHEN min(type) = max(type) THEN min(type)
             WHEN bool_and(type IN ('integer', 'double')) THEN 'double'
             ELSE 'string' END
    """
    return (
        with_csv_fields(lines)
        .selectExpr("file_name", "is_header", "posexplode(fields) AS (position, field)")
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "IF(is_header, field, NULL) AS name",
            f"{narrowest_type} AS type",
        )
        .groupBy("file_name", "column_no", "name", "type")
        .count()
        .groupBy("file_name", "column_no")
        .agg(
            expr("max(name) AS column_name"),
            expr(f"{common_type} AS inferred_type"),
            expr("sum(IF(type IS NULL, 0, count)) AS filled_values"),
        )
        .filter("column_name IS NOT NULL")
    )


def find_malformed_sensor_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that don't match the reading schema, each with the first applicable ``reason``."""

    def is_field_parsable(name: str) -> str:
        return is_parsable(
            f"get(fields, {READING_SCHEMA.names.index(name)})",
            READING_SCHEMA[name].dataType,
        )

    branches = [f"WHEN size(fields) != {len(READING_SCHEMA)} THEN 'field_count'"] + [
        f"WHEN NOT {all_of(map(is_field_parsable, names))} THEN '{reason}'"
        for reason, names in _FIELD_REASONS.items()
    ]
    reason_expr = f"CASE {' '.join(branches)} END AS reason"
    checked = with_csv_fields(lines.filter("line_no != 1")).selectExpr(
        "file_name", "line_no", reason_expr, "line_text"
    )
    return filter_without_pushdown(checked, "reason IS NOT NULL")

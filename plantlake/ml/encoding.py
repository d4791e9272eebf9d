"""Categorical feature encoding.

Device cardinality grows with the fleet, so fitted encodings are kept as DataFrames and applied with
a join. They are never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from plantlake.functions.sql import array_of, double_literal, quoted, text_literal
from plantlake.operators.joins import join_dimension
from plantlake.operators.ordering import with_row_number
from plantlake.operators.slicing import Slicing
from plantlake.schemas import STATUS
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import materialize, materialize_with_count

# One row per categorical column and value, with one code per label. Unseen values are treated as zeros.
ENCODING_SCHEMA = (
    StructType()
    .add("column_name", StringType())
    .add("value", StringType())
    .add("codes", ArrayType(DoubleType()))
)

SHARE_SMOOTHING_ROWS = 100


@dataclass(frozen=True)
class Vocabulary:
    """A zero-based index of the distinct non-null values in a set of string columns.

    ``entries`` has ``column_no``, ``value`` and ``position``. Positions are assigned by column first,
    then by value in code point order.
    """

    columns: Sequence[str]
    entries: DataFrame
    size: int

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from the values in ``rows``."""
        values = rows.selectExpr(
            f"posexplode({array_of(map(quoted, columns))}) AS (column_no, value)"
        )
        distinct, size = materialize_with_count(
            values.filter("value IS NOT NULL").distinct()
        )
        order_by = ["column_no", "value"]
        numbered = with_row_number(
            distinct, [], order_by, "number", Slicing.of(distinct, order_by, total=size)
        )
        entries = materialize(
            numbered.selectExpr("column_no", "value", "int(number - 1) AS position")
        )
        return cls(tuple(columns), entries, size)

    def _entries_of(self, column: str, value_col: str, position_col: str) -> DataFrame:
        column_entries = self.entries.filter(
            f"column_no = {self.columns.index(column)}"
        )
        return column_entries.selectExpr(
            f"value AS {quoted(value_col)}", f"position AS {quoted(position_col)}"
        )

    def encode(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the vocabulary index of each value in ``column``, or null for null and unseen values."""
        encoded = join_dimension(
            rows, self._entries_of(column, column, output_col), [column], "left"
        )
        return encoded.select(*rows.columns, output_col)

    def decode(
        self, rows: DataFrame, column: str, position_col: str, output_col: str
    ) -> DataFrame:
        """Add the original value of ``column`` for each vocabulary index in ``position_col``."""
        decoded = join_dimension(
            rows,
            self._entries_of(column, output_col, position_col),
            [position_col],
            "left",
        )
        return decoded.select(*rows.columns, output_col)

    def one_hot(self, rows: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector as its size (``width``) and ascending non-zero indices (``hot_positions``)."""
        position_cols = {
            column: f"_position_{i}" for i, column in enumerate(self.columns)
        }
        encoded = rows
        for column, position_col in position_cols.items():
            encoded = self.encode(encoded, column, position_col)
        hot_positions = (
            f"array_compact({array_of(position_cols.values())}) AS hot_positions"
        )
        return encoded.selectExpr("*", f"{self.size} AS width", hot_positions).drop(
            *position_cols.values()
        )


def fit_target_encodings(
    train: DataFrame, categorical_cols: Sequence[str], label_counts: Mapping[str, int]
) -> DataFrame:
    """Fit smoothed target encodings: each label's frequency within a category value minus its overall frequency.

    A single threshold on the encoding separates the values associated with a label from the rest,
    so a tree can handle any number of devices. Smoothing shrinks rare values towards zero.
    """
    if not categorical_cols or not label_counts:
        return create_local_dataframe(train.sparkSession, [], ENCODING_SCHEMA)
    total = sum(label_counts.values())
    codes_expr = array_of(
        f"(sum(IF({STATUS} = {text_literal(label)}, count, 0)) - sum(count) * {double_literal(label_count / total)})"
        f" / (sum(count) + {SHARE_SMOOTHING_ROWS})"
        for label, label_count in label_counts.items()
    )
    return (
        train.groupBy(*categorical_cols, STATUS)
        .count()
        .unpivot([STATUS, "count"], list(categorical_cols), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(expr(f"{codes_expr} AS codes"))
    )


def get_category_encodings(encodings: DataFrame, column: str) -> DataFrame:
    """Return each known ``value`` of a categorical column with its ``codes``."""
    return encodings.filter(f"column_name = {text_literal(column)}").select(
        "value", "codes"
    )


def with_target_encodings(
    rows: DataFrame,
    encodings: DataFrame,
    categorical_cols: Sequence[str],
    **join_options: Any,
) -> tuple[DataFrame, list[str]]:
    """Add codes for each categorical column (null for unseen values) and return the result and new column names."""
    output_cols = [
        f"_codes_{len(rows.columns) + i}" for i in range(len(categorical_cols))
    ]
    for column, output_col in zip(categorical_cols, output_cols):
        rows = join_dimension(
            rows,
            get_category_encodings(encodings, column).toDF(column, output_col),
            [column],
            "left",
            **join_options,
        )
    return rows, output_cols

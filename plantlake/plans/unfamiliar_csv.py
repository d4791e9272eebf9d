"""Load CSV files with schema inference and profile the resulting tables.

Each file's column names come from its header, and its types are inferred from all its rows. Files with
the same inferred schema (*layout*) share a table.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from plantlake.functions.parsing import parse_field
from plantlake.functions.sql import array_of, quoted
from plantlake.operators.csv_checks import (
    INFERRED_TYPES,
    infer_column_types,
    with_csv_fields,
)
from plantlake.operators.joins import join_dimension
from plantlake.session import run_concurrently
from plantlake.sources.csv import read_csv_lines
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.parquet import read_parquet
from plantlake.sources.scratch import materialize, temporary_folder
from plantlake.tables.database import Database

# A struct with one field per inferred type. Each value is stored in the field matching its type.
_CELL_SCHEMA = f"struct<{', '.join(f'{quoted(name)} {data_type.simpleString()}' for name, data_type in INFERRED_TYPES.items())}>"


@dataclass(frozen=True)
class LoadedFiles:
    """The written ``tables``, their SQL ``views``, and each file's ``columns`` from :func:`infer_column_types`."""

    tables: Sequence[str]
    views: Sequence[str]
    columns: DataFrame


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Sanitize header fields into unique column names that don't collide with ``file_name``."""
    names = ["file_name"]
    for position, field in enumerate(header, start=1):
        name = re.sub(r"\W+", "_", field.strip())
        while not name or name.lower() in map(str.lower, names):
            name += f"_{position}"
        names.append(name)
    return names[1:]


def load_csv_with_inferred_schema(
    database: Database, path: str, prefix: str
) -> LoadedFiles:
    """Load the files under ``path`` into one ``<prefix>_<layout>`` table per layout, adding a ``file_name`` column.

    A file with a blank first line has no columns and is skipped. Missing and empty fields become null,
    and extra fields are ignored. The files are scanned twice regardless of the number of layouts.
    """
    spark = database.spark
    lines = read_csv_lines(database.spark, path)
    columns = materialize(infer_column_types(lines))
    layouts = materialize(
        columns.groupBy("file_name")
        .agg(
            expr(
                "sort_array(collect_list(struct(column_no, column_name, inferred_type))) AS columns"
            )
        )
        .selectExpr("*", "left(md5(to_json(columns)), 16) AS layout")
    )
    data_rows = with_csv_fields(lines.filter("NOT is_header")).select(
        "file_name", "fields"
    )
    rows_with_layout = join_dimension(data_rows, layouts.drop("columns"), ["file_name"])

    def write_layout_table(layout: Row, staging_dir: str) -> str:
        names = _normalize_column_names(
            [column.column_name for column in layout.columns]
        )
        select_exprs = [
            f"{parse_field(f'get(fields, {index})', INFERRED_TYPES[column.inferred_type])} AS {quoted(name)}"
            for index, (column, name) in enumerate(zip(layout.columns, names))
        ]
        rows = read_parquet(spark, [staging_dir], rows_with_layout.schema).filter(
            col("layout") == layout.layout
        )
        database.store(
            f"{prefix}_{layout.layout}", rows.selectExpr("file_name", *select_exprs)
        )
        return f"{prefix}_{layout.layout}"

    with temporary_folder(spark) as staging_dir:
        rows_with_layout.write.parquet(staging_dir, partitionBy="layout")
        distinct_layouts = layouts.drop("file_name").distinct().collect()
        tables = sorted(
            run_concurrently(
                spark,
                [
                    partial(write_layout_table, layout, staging_dir)
                    for layout in distinct_layouts
                ],
            )
        )
    return LoadedFiles(tables, [database.publish(name) for name in tables], columns)


def _explode_cells(table: DataFrame) -> DataFrame:
    def build_cell_expr(name: str) -> str:
        fields = (
            quoted(name) if data_type == table.schema[name].dataType else "NULL"
            for data_type in INFERRED_TYPES.values()
        )
        return f"CAST(struct({', '.join(fields)}) AS {_CELL_SCHEMA})"

    return table.selectExpr(
        "file_name",
        f"posexplode({array_of(map(build_cell_expr, table.columns[1:]))}) AS (place, cell)",
    )


def profile_columns(loaded_files: LoadedFiles) -> DataFrame:
    """Compute row, null and distinct counts and min/max values for each stored column of each file."""
    spark = loaded_files.columns.sparkSession
    numeric_value = "coalesce(cell.double, cell.integer)"
    is_null = (
        f"{numeric_value} IS NULL AND cell.timestamp IS NULL AND cell.string IS NULL"
    )
    empty_df = create_local_dataframe(
        spark, [], f"file_name string, place int, cell {_CELL_SCHEMA}"
    )
    count_exprs = {
        "row_count": "sum(count)",
        "null_values": f"sum(IF({is_null}, count, 0))",
        "distinct_values": f"count_if(NOT ({is_null}))",
    }
    min_max_exprs = {
        f"{agg_func}_{name}": f"{agg_func}({value})"
        for name, value in [("number", numeric_value), ("time", "cell.timestamp")]
        for agg_func in ("min", "max")
    }
    profiles = (
        reduce(
            DataFrame.union,
            (_explode_cells(spark.table(view)) for view in loaded_files.views),
            empty_df,
        )
        .groupBy("file_name", expr("place + 1 AS column_no"), "cell")
        .count()
        .groupBy("file_name", "column_no")
        .agg(
            *(
                expr(f"{sql} AS {name}")
                for name, sql in (count_exprs | min_max_exprs).items()
            )
        )
    )
    column_metadata = loaded_files.columns.selectExpr(
        "file_name", "column_no", "column_name", "inferred_type AS stored_type"
    )
    return column_metadata.join(profiles, ["file_name", "column_no"], "left").fillna(
        0, list(count_exprs)
    )

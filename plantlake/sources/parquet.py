"""Read and write plain Parquet folders, and register them as external catalog tables."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.literal import create_local_dataframe

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


class ExportMismatchError(RuntimeError):
    """Raised when an exported table's row count differs from the number of rows written."""


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files and folders with an explicit schema. Columns missing from a file are null."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes each file once, including backfilled files with old timestamps."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def write_parquet(
    rows: DataFrame,
    folder: str,
    measures: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    **options: Any,
) -> dict[str, Any]:
    """Write rows as Parquet and return their ``row_count`` and the SQL aggregates in ``measures``.

    The metrics are observed during the write, so they need no second pass and retried tasks are counted
    once. They may reference columns that aren't among the ``columns`` written. ``options`` are
    passed to ``DataFrameWriter.save``.
    """
    observation = Observation()
    aggregates = {"row_count": "count(1)", **(measures or {})}
    observed_df = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    (observed_df.select(*columns) if columns else observed_df).write.save(
        folder, "parquet", **options
    )
    return observation.get


def export_table(
    rows: DataFrame, name: str, folder: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write rows as plain Parquet that any tool can read, and register the folder as a table in Spark's catalog.

    ``mode`` is Spark's save mode: ``overwrite`` replaces an existing export, and the default fails if
    one exists. Returns the catalog table ``name`` after validating its row count.
    """
    spark = rows.sparkSession
    folder = HadoopFileSystem(spark).qualified(folder)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and _get_table_location(spark, name) != folder:
        raise ValueError(
            f"the catalog already has a table {name}, which isn't at {folder}"
        )
    written_count = write_parquet(rows, folder, mode=mode)["row_count"]
    if table_exists:
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, path=folder, source="parquet", schema=rows.schema
        )
    table = spark.table(name)
    actual_count = table.count()
    if actual_count != written_count:
        raise ExportMismatchError(
            f"wrote {written_count} rows to {folder}, but the table {name} has {actual_count}"
        )
    return table


def _get_table_location(spark: SparkSession, table_name: str) -> str:
    (description,) = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table_name}
    ).first()
    return json.loads(description).get("location", "")

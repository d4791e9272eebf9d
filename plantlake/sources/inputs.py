"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlake.schemas import INPUT_SCHEMAS
from plantlake.sources.csv import read_csv
from plantlake.sources.parquet import read_parquet

INPUT_FORMATS = ("parquet", "csv", "table")


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType,
    input_format: str = "parquet",
) -> DataFrame:
    """Read Parquet files, CSV files with a header, or the catalog table named by ``location``, using ``schema``."""
    if input_format == "parquet":
        return read_parquet(spark, [location], schema)
    if input_format == "csv":
        return read_csv(spark, location, schema)
    if input_format == "table":
        return spark.table(location).to(schema)
    raise ValueError(
        f"unknown input format {input_format!r}; expected one of {INPUT_FORMATS}"
    )


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_input(spark, get_input_path(data_dir, name), INPUT_SCHEMAS[name])

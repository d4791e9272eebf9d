"""Read CSV exports in batch or streaming mode, and restore them from a table of lines.

Line 1 of a file is always treated as the header. Spark's CSV source uses the first non-blank line
instead, which drops a data row when line 1 is blank. Files are therefore read as text, and each line
is then passed to Spark's CSV parser.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, expr, from_csv
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from plantlake.functions.parsing import is_non_blank, parse_field
from plantlake.functions.sql import quoted
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.parquet import create_file_stream_reader

LINES_PER_CHUNK = 1_000_000

# Comma-delimited, with double quotes inside a field escaped by doubling them.
_DIALECT = {"escape": '"'}

# A restored export is a partition folder `export=<name>` whose name is escaped three times: here, by Spark's
# partitioned writer, and in the path's URI form. The trailing underscore prevents an empty partition value.
_EXPORT_FOLDER = "concat(url_encode(file_name), '_')"
_EXPORT_IN_PATH = "'/export=([^/]*)_/piece=[^/]*/[^/]*$'"
_FILE_NAME = f"""
    IF(_metadata.file_path RLIKE {_EXPORT_IN_PATH},
       url_decode(regexp_replace(regexp_extract(_metadata.file_path, {_EXPORT_IN_PATH}), '%25(25)?', '%')),
       url_decode(replace(_metadata.file_name, '+', '%2B')))
"""


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    @arrow_udf("boolean")
    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Flag the first row that a task reads from each file split. Only the split ID is sent to Python."""
        previous_split_id = np.array([-1])
        for batch in batches:
            split_ids = np.concatenate([previous_split_id, batch.to_numpy()])
            previous_split_id = split_ids[-1:]
            yield pa.array(split_ids[1:] != split_ids[:-1])

    split_id = expr(
        "shiftrightunsigned(xxhash64(_metadata.file_path, _metadata.file_block_start), 1)"
    )
    is_header = is_first_in_split.asNondeterministic()(split_id) & expr(
        "_metadata.file_block_start = 0"
    )
    text_df = reader.text(path, recursiveFileLookup=True)
    return text_df.select(
        expr(f"{_FILE_NAME} AS file_name"),
        is_header.alias("is_header"),
        expr("value AS line_text"),
    )


def _parse_lines(
    lines: DataFrame, schema: StructType, with_file_name: bool
) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    data_lines = lines.filter(f"NOT is_header AND {is_non_blank('line_text')}")
    columns = [
        f"{parse_field(f'fields.{quoted(field.name)}', field.dataType)} AS {quoted(field.name)}"
        for field in schema
    ]
    parsed_df = data_lines.select(
        "file_name",
        from_csv("line_text", string_schema.toDDL(), _DIALECT).alias("fields"),
    )
    return parsed_df.selectExpr(*(["file_name"] if with_file_name else []), *columns)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under a path as rows of ``file_name``, ``is_header`` and ``line_text``."""
    return _read_lines(spark.read, path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, with_file_name: bool = False
) -> DataFrame:
    """Read CSV files with a header, mapping fields to the schema's columns by position.

    A missing, empty or unparsable field becomes null and the rest of the row is kept. Extra fields and
    blank lines are ignored.
    """
    return _parse_lines(read_csv_lines(spark, path), schema, with_file_name)


def read_csv_stream(
    spark: SparkSession, folder: str, schema: StructType, with_file_name: bool = False
) -> DataFrame:
    """Stream new CSV files from a folder regardless of modification time, parsing them like :func:`read_csv`."""
    return _parse_lines(
        _read_lines(create_file_stream_reader(spark), folder), schema, with_file_name
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a layout using Spark's schema inference, for exploring unfamiliar data."""
    return spark.read.csv(
        path, header=True, inferSchema=True, recursiveFileLookup=True, **_DIALECT
    )


def restore_csv_files(
    lines: DataFrame,
    folder: str,
    bundles: int = 1,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> list[str]:
    """Write a table of ``file_name, line_no, line_text`` as CSV files, preserving each line verbatim.

    Null lines and a missing line 1 are written as empty lines. Large exports are split into chunks
    that are written in parallel, each starting with the header (line 1). The exports are hash-partitioned
    into at most ``bundles`` subfolders, whose paths are returned.
    """
    chunked_df = lines.withColumn("piece", expr(f"line_no DIV {lines_per_piece}"))
    headers = (
        chunked_df.select("file_name", "piece")
        .distinct()
        .join(lines.filter("line_no = 1"), "file_name", "left")
    )
    partition_columns = ["bundle", "export", "piece"]
    (
        chunked_df.filter("line_no != 1")
        .unionByName(headers.drop("line_no"), allowMissingColumns=True)
        .selectExpr(
            "*",
            f"pmod(hash(file_name), {bundles}) AS bundle",
            f"{_EXPORT_FOLDER} AS export",
        )
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .selectExpr(*partition_columns, "nvl(line_text, '') AS text")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )
    return HadoopFileSystem(lines.sparkSession).entries(folder)

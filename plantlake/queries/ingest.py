"""Raw data ingestion queries: CSV loading and validation, Parquet exports and replays."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plantlake.operators.csv_checks import (
    infer_column_types,
    find_malformed_sensor_lines,
)
from plantlake.operators.profile import count_rows_by_day
from plantlake.plans.analytics import UNLABELED, store_current_readings
from plantlake.plans.batch import BRONZE, PLANTS
from plantlake.plans.incremental import IncrementalJob
from plantlake.plans.unfamiliar_csv import (
    profile_columns,
    load_csv_with_inferred_schema,
)
from plantlake.schemas import PLANT_SCHEMA, READING_SCHEMA
from plantlake.session import run_concurrently
from plantlake.sources.csv import read_csv, restore_csv_files
from plantlake.sources.files import HadoopFileSystem, base_name
from plantlake.sources.inputs import load
from plantlake.sources.parquet import export_table
from plantlake.sources.scratch import new_scratch_path
from plantlake.streaming.landing import LandingTable
from plantlake.tables.database import Database

FILE_DELIVERIES = 3
CSV_SOURCES = ("sensor", "plant")


def _write_csv_files(spark: SparkSession, data_dir: str, lines: str) -> str:
    csv_dir = new_scratch_path(spark, "csv")
    restore_csv_files(load(spark, data_dir, lines), csv_dir)
    return csv_dir


def _deliver_sensor_files(
    spark: SparkSession, data_dir: str, step: Callable[[IncrementalJob], None]
) -> IncrementalJob:
    """Move the sensor CSV files into a landing directory in several deliveries, running ``step`` after each."""
    fs = HadoopFileSystem(spark)
    landing_dir = new_scratch_path(spark, "landing")
    fs.make_folder(landing_dir)
    job = IncrementalJob(Database.in_scratch_space(spark), landing_dir)
    lines_df = load(spark, data_dir, "sensor_csv_lines")
    delivery_paths = restore_csv_files(
        lines_df, new_scratch_path(spark, "csv"), bundles=FILE_DELIVERIES
    )
    for delivery_path in delivery_paths:
        fs.rename(delivery_path, f"{landing_dir}/{base_name(delivery_path)}")
        step(job)
    if not delivery_paths:
        step(job)
    return job


def _split_lines_sql(table: str) -> str:
    return rf"""
        SELECT *, [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*")*[^,]*),', 1)] AS fields
        FROM {table} WHERE regexp_matches(line_text, '[^\x00-\x20]')
    """


def _integer_sql(field: str) -> str:
    return rf"IF(regexp_full_match({field}, '[+-]?\d+'), try_cast({field} AS BIGINT), NULL)"


def _double_sql(field: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"IF(regexp_full_match({field}, '{pattern}'), try_cast({field} AS DOUBLE), NULL)"


def _timestamp_sql(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"IF(regexp_full_match({field}, '{pattern}'), try_cast({field} AS TIMESTAMP), NULL)"


_SENSOR_FILE_ROWS_SQL = f"""
    SELECT file_name, {_integer_sql("fields[1]")} AS id, {_timestamp_sql("fields[2]")} AS reading_time,
           nullif(fields[3], '') AS device_type, nullif(fields[4], '') AS device_id,
           nullif(fields[5], '') AS device_operational_status, {_double_sql("fields[6]")} AS reading_1,
           {_double_sql("fields[7]")} AS reading_2, {_double_sql("fields[8]")} AS reading_3
    FROM ({_split_lines_sql("sensor_csv_lines")}) WHERE line_no <> 1
"""


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sensor CSV files into a typed bronze table and read it back by name."""
    database = Database.in_scratch_space(spark)
    csv_dir = _write_csv_files(spark, data_dir, "sensor_csv_lines")
    database.store(BRONZE, read_csv(spark, csv_dir, READING_SCHEMA))
    return spark.table(database.publish(BRONZE))


BRONZE_CSV_LOAD_SQL = f"SELECT * EXCLUDE (file_name) FROM ({_SENSOR_FILE_ROWS_SQL})"


def plant_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plant CSV files into the dimension table and read it back by name."""
    database = Database.in_scratch_space(spark)
    csv_dir = _write_csv_files(spark, data_dir, "plant_csv_lines")
    database.store(PLANTS, read_csv(spark, csv_dir, PLANT_SCHEMA))
    return spark.table(database.publish(PLANTS))


PLANT_DIMENSION_LOAD_SQL = f"""
    SELECT {_integer_sql("fields[1]")} AS plant_id, nullif(fields[2], '') AS device_id,
           nullif(fields[3], '') AS plant_type, nullif(fields[4], '') AS start_date, nullif(fields[5], '') AS end_date
    FROM ({_split_lines_sql("plant_csv_lines")}) WHERE line_no <> 1
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sensor CSV file to reveal drift from the declared schema."""
    return infer_column_types(
        load(spark, data_dir, "sensor_csv_lines").selectExpr(
            "*", "line_no = 1 AS is_header"
        )
    )


def _inferred_columns_sql(table: str) -> str:
    return f"""
        WITH cells AS (
            SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS column_no
            FROM ({_split_lines_sql(table)}))
        SELECT h.file_name, h.column_no, h.field AS column_name,
               CASE WHEN count(v.field) = 0 THEN 'string'
                    WHEN count(v.field) = count({_integer_sql("v.field")}) THEN 'integer'
                    WHEN count(v.field) = count({_double_sql("v.field")}) THEN 'double'
                    WHEN count(v.field) = count({_timestamp_sql("v.field")}) THEN 'timestamp'
                    ELSE 'string' END AS inferred_type,
               count(v.field) AS filled_values
        FROM (FROM cells WHERE line_no = 1) h
        LEFT JOIN (FROM cells WHERE line_no <> 1 AND field <> '') v USING (file_name, column_no)
        GROUP BY h.file_name, h.column_no, h.field
    """


CSV_SCHEMA_INFERENCE_SQL = _inferred_columns_sql("sensor_csv_lines")


def inferred_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor and plant CSV files into tables with inferred schemas and profile each column."""
    database = Database.in_scratch_space(spark)

    def load_and_profile(source: str) -> DataFrame:
        loaded = load_csv_with_inferred_schema(
            database, _write_csv_files(spark, data_dir, f"{source}_csv_lines"), source
        )
        return profile_columns(loaded).selectExpr(f"'{source}' AS source", "*")

    return DataFrame.union(
        *run_concurrently(
            spark, [partial(load_and_profile, source) for source in CSV_SOURCES]
        )
    )


INFERRED_CSV_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, file_name, column_no, column_name, inferred_type AS stored_type,
           count(line_no) AS row_count, count(line_no) - count(field) AS null_values,
           CASE inferred_type WHEN 'integer' THEN count(DISTINCT try_cast(field AS BIGINT))
                              WHEN 'string' THEN count(DISTINCT field)
                              ELSE count(DISTINCT number) + count(DISTINCT moment) END AS distinct_values,
           min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time
    FROM (SELECT *, nullif(fields[column_no], '') AS field,
                 try_cast(IF(inferred_type IN ('integer', 'double'), field, NULL) AS DOUBLE) AS number,
                 try_cast(IF(inferred_type = 'timestamp', field, NULL) AS TIMESTAMP) AS moment
          FROM ({_inferred_columns_sql(f"{source}_csv_lines")})
          LEFT JOIN (FROM ({_split_lines_sql(f"{source}_csv_lines")}) WHERE line_no <> 1) USING (file_name))
    GROUP BY file_name, column_no, column_name, inferred_type
    """ for source in CSV_SOURCES)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sensor lines that fail schema validation to a quarantine table, with the failure reason."""
    malformed_df = find_malformed_sensor_lines(
        load(spark, data_dir, "sensor_csv_lines")
    )
    return Database.in_scratch_space(spark).store("quarantine", malformed_df).read()


CSV_MALFORMED_LINES_SQL = f"""
    SELECT file_name, line_no,
           CASE WHEN len(fields) <> 8 THEN 'field_count'
                WHEN fields[1] <> '' AND {_integer_sql("fields[1]")} IS NULL THEN 'bad_id'
                WHEN fields[2] <> '' AND {_timestamp_sql("fields[2]")} IS NULL THEN 'bad_time'
                WHEN len([f FOR f IN fields[6:8] IF f <> '' AND {_double_sql("f")} IS NULL]) > 0 THEN 'bad_reading'
           END AS reason, line_text
    FROM ({_split_lines_sql("sensor_csv_lines")}) WHERE line_no <> 1 AND reason IS NOT NULL
"""


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each sensor CSV file to bronze exactly once, stopping the job between deliveries."""
    return _deliver_sensor_files(spark, data_dir, IncrementalJob.ingest).bronze()


INCREMENTAL_FILE_INGEST_SQL = _SENSOR_FILE_ROWS_SQL


def incremental_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each delivery of sensor CSV files into bronze, apply the quality rules and write to gold."""
    plant_csv_dir = _write_csv_files(spark, data_dir, "plant_csv_lines")
    return _deliver_sensor_files(
        spark, data_dir, lambda job: job.run(plant_csv_dir)
    ).gold()


INCREMENTAL_BRONZE_TO_GOLD_SQL = f"""
    SELECT r.*, p.* EXCLUDE (device_id)
    FROM ({BRONZE_CSV_LOAD_SQL}) r LEFT JOIN ({PLANT_DIMENSION_LOAD_SQL}) p ON r.device_id = p.device_id
    WHERE device_operational_status <> 'CORRUPTED' AND 999.99 NOT IN (reading_1, reading_2, reading_3)
"""


def current_readings_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current readings with and without the status label, and return the unlabeled copy."""
    database = Database.in_scratch_space(spark)
    store_current_readings(database, load(spark, data_dir, "current_readings"))
    return database.read(UNLABELED)


CURRENT_READINGS_SETUP_SQL = (
    "SELECT * EXCLUDE (device_operational_status, batch_no) FROM current_readings"
)


def parquet_export_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as a plain Parquet table in the catalog and count the exported rows per day."""
    readings_df = load(spark, data_dir, "historical_readings")
    table_name = f"readings_export_{uuid.uuid4().hex[:12]}"
    return count_rows_by_day(
        {
            "count": export_table(
                readings_df,
                table_name,
                new_scratch_path(spark, "export"),
                mode="overwrite",
            )
        }
    )


PARQUET_EXPORT_DAILY_COUNTS_SQL = """
    SELECT reading_time::DATE AS reading_date, count(*) AS count FROM historical_readings GROUP BY ALL
"""


def id_range_replay(
    spark: SparkSession, data_dir: str, below_id: int | None = None
) -> DataFrame:
    """Copy the current readings with ``id < below_id`` into an empty landing table for reprocessing.

    ``below_id`` defaults to the maximum id in the first batch.
    """
    feed_df = load(spark, data_dir, "current_readings")
    if below_id is None:
        max_ids_df = feed_df.groupBy("batch_no").agg(F.max("id").alias("id"))
        below_id = max_ids_df.selectExpr("min_by(id, batch_no)").collect()[0][0]
    landing_table = LandingTable(
        spark, new_scratch_path(spark, "landing"), READING_SCHEMA
    )
    landing_table.append(feed_df.filter(col("id") < lit(below_id)))
    return landing_table.read()


ID_RANGE_REPLAY_SQL = """
    SELECT * EXCLUDE (batch_no) FROM current_readings
    WHERE id < (SELECT max(id) FROM current_readings WHERE batch_no = (SELECT min(batch_no) FROM current_readings))
"""

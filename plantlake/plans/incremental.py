"""Incremental job that processes new CSV files from a landing folder through bronze, silver and gold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from plantlake.operators.plants import join_plants
from plantlake.operators.quality import READING_RULES, Rules, filter_valid_readings
from plantlake.schemas import PLANT_SCHEMA, READING_SCHEMA
from plantlake.session import run_concurrently
from plantlake.sources.csv import read_csv, read_csv_stream
from plantlake.sources.parquet import create_file_stream_reader, read_parquet
from plantlake.streaming.details import log_quality
from plantlake.streaming.runner import StreamOptions, append_to_folder, for_each_batch
from plantlake.tables.database import Database
from plantlake.tables.history import StreamBatch

PLANTS = "plant_dimension"
GOLD = "incremental_gold"
QUALITY_LOG = "quality_log"

_BRONZE_SCHEMA = StructType([StructField("file_name", StringType()), *READING_SCHEMA])


class IncrementalJob:
    """Four streaming queries that stop after processing available data and resume from checkpoints in the database.

    Bronze and silver are written with Spark's file sink because downstream queries read them as streaming sources.
    """

    def __init__(
        self, database: Database, landing_folder: str, rules: Rules = READING_RULES
    ):
        self._database = database
        self._spark = database.spark
        self._landing_folder = landing_folder
        self._rules = rules
        self._bronze_folder = database.folder("streams", "incremental_bronze")
        self._silver_folder = database.folder("streams", "incremental_silver")

    def bronze(self) -> DataFrame:
        """Return all ingested rows with their source file names."""
        return read_parquet(self._spark, [self._bronze_folder], _BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        """Return the bronze rows that have a valid status and pass the quality rules."""
        return read_parquet(self._spark, [self._silver_folder], READING_SCHEMA)

    def gold(self) -> DataFrame:
        """Return the silver rows joined with the plant dimension as of their processing time."""
        return self._database.read(GOLD)

    def ingest(self) -> None:
        """Append unprocessed files from the landing folder to bronze."""
        csv_stream = read_csv_stream(
            self._spark, self._landing_folder, READING_SCHEMA, with_file_name=True
        )
        append_to_folder(
            csv_stream, self._bronze_folder, self._options("bronze")
        ).awaitTermination()

    def run(self, plants_path: str) -> None:
        """Ingest new files, reload the plant dimension from CSV, and update silver and gold."""
        plants = read_csv(self._spark, plants_path, PLANT_SCHEMA)
        run_concurrently(
            self._spark, [self.ingest, lambda: self._database.store(PLANTS, plants)]
        )
        run_concurrently(self._spark, [self._refine, self._catch_up_quality_log])

    def _options(self, stream_name: str) -> StreamOptions:
        return StreamOptions(
            self._database.folder("checkpoints", f"incremental_{stream_name}")
        )

    def _follow(self, folder: str) -> DataFrame:
        return (
            create_file_stream_reader(self._spark)
            .schema(READING_SCHEMA)
            .parquet(folder)
        )

    def _refine(self) -> None:
        self._catch_up_silver()
        self._catch_up_gold()

    def _catch_up_silver(self) -> None:
        valid_readings = filter_valid_readings(
            self._follow(self._bronze_folder), self._rules
        )
        append_to_folder(
            valid_readings, self._silver_folder, self._options("silver")
        ).awaitTermination()

    def _catch_up_gold(self) -> None:
        plants = self._database.read(PLANTS)
        gold = self._database.table(GOLD)

        def append_batch(rows: DataFrame, batch: StreamBatch) -> None:
            gold.append(join_plants(rows, plants, "left"), batch=batch)

        silver = self._follow(self._silver_folder)
        gold.ensure(join_plants(silver, plants, "left").schema)
        for_each_batch(silver, append_batch, self._options("gold")).awaitTermination()

    def _catch_up_quality_log(self) -> None:
        append_metrics = partial(
            log_quality, self._database.table(QUALITY_LOG), rules=self._rules
        )
        for_each_batch(
            self._follow(self._bronze_folder), append_metrics, self._options("quality")
        ).awaitTermination()

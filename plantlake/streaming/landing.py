"""Landing zones: directories that receive deliveries atomically and serve as streaming sources."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlake.operators.tuning import compute_max_rows_per_file
from plantlake.sources.files import HadoopFileSystem, base_name
from plantlake.sources.parquet import create_file_stream_reader, write_parquet


class LandingTable:
    """An append-only Parquet table with a declared schema, created empty if it doesn't exist.

    Rows are written to a staging directory and then moved in, so a stream never sees a partial delivery.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.schema = schema
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._rows_folder = f"{location}/rows"
        self._pending_folder = f"{location}/pending"
        self._files.make_folder(self._rows_folder)

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return (
            self._spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._rows_folder)
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream. Without a limit, each micro-batch includes all new deliveries."""
        reader = (
            create_file_stream_reader(self._spark)
            .schema(self.schema)
            .option("recursiveFileLookup", "true")
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self._rows_folder)

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. Columns are matched to the table schema by name."""
        staging_dir = f"{self._pending_folder}/{uuid.uuid4().hex}"
        row_count = write_parquet(rows.to(self.schema), staging_dir)["row_count"]
        self._move_in(staging_dir)
        return row_count

    def replay(
        self, feed: DataFrame, max_deliveries: int | None = None
    ) -> Iterator[int]:
        """Replay a recorded feed in ``batch_no`` order, yielding the number of remaining deliveries after each one.

        Each batch is a separate delivery, unless ``max_deliveries`` is set, in which case batches are
        split evenly across at most that many. An empty feed produces one empty delivery.
        """
        staging_dir = f"{self._pending_folder}/{uuid.uuid4().hex}"
        writer = feed.selectExpr(*self.schema.names, "batch_no AS delivery").write
        writer.option("maxRecordsPerFile", compute_max_rows_per_file(feed)).parquet(
            staging_dir, partitionBy="delivery"
        )
        batch_dirs = sorted(
            self._files.entries(staging_dir),
            key=lambda path: int(base_name(path).removeprefix("delivery=")),
        )
        num_deliveries = max(min(max_deliveries or len(batch_dirs), len(batch_dirs)), 1)
        for i in range(num_deliveries):
            for batch_dir in batch_dirs[
                i
                * len(batch_dirs)
                // num_deliveries : (i + 1)
                * len(batch_dirs)
                // num_deliveries
            ]:
                self._move_in(batch_dir)
            yield num_deliveries - i - 1

    def _move_in(self, staging_dir: str) -> None:
        self._files.rename(staging_dir, f"{self._rows_folder}/{uuid.uuid4().hex}")

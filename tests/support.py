"""Shared test utilities: Spark session setup, synthetic readings and result assertions."""

import math
import os
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from plantlake.schemas import FEED_SCHEMA, INPUT_SCHEMAS, PLANT_SCHEMA, READING_SCHEMA
from plantlake.session import build_session
from plantlake.sources.inputs import get_input_path
from plantlake.sources.literal import create_local_dataframe
from plantlake.tables.versioned import VersionedTable

Query = Callable[[SparkSession, str], DataFrame]

BAD_VALUE = 999.99
START = datetime(2025, 3, 3)
MINUTES_PER_DAY = 24 * 60
MAX_CONCURRENT_QUERIES = 6


class Reading(NamedTuple):
    id: int
    reading_time: datetime | None = START
    device_type: str | None = "RECTIFIER"
    device_id: str | None = "A"
    status: str | None = "NOMINAL"
    reading_1: float | None = 1.0
    reading_2: float | None = 2.0
    reading_3: float | None = 3.0

    @property
    def values(self) -> tuple:
        return self[-3:]


def start_session(warehouse_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_input_dir(scale_factor: str) -> str:
    """Return the input table directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(table: VersionedTable, as_of: int | None = None) -> set[Path]:
    return {
        file
        for directory in table.resolve(as_of).paths
        for file in to_local_path(directory).glob("*.parquet")
    }


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_readings_df(spark: SparkSession, rows: Iterable[Reading]) -> DataFrame:
    return create_local_dataframe(spark, rows, READING_SCHEMA)


def make_feed_df(
    spark: SparkSession, *batches: Sequence[Reading], first_batch: int = 1
) -> DataFrame:
    rows = [
        (*row, batch_no)
        for batch_no, batch in enumerate(batches, first_batch)
        for row in batch
    ]
    return create_local_dataframe(spark, rows, FEED_SCHEMA)


def make_plants_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a plant dimension DataFrame, padding omitted trailing fields with nulls."""
    return create_local_dataframe(
        spark,
        [(*row, None, None, None)[: len(PLANT_SCHEMA)] for row in rows],
        PLANT_SCHEMA,
    )


def generate_messy_readings(count: int, seed: int, first_id: int = 0) -> list[Reading]:
    """Generate random readings with ties, nulls and runs of sentinel values, skewed so one device has about half."""
    rng = random.Random(seed)

    def random_value() -> float | None:
        return rng.choices([float(rng.randrange(100)), BAD_VALUE, None], [6, 2, 1])[0]

    return [
        Reading(
            reading_id,
            rng.choices([at(rng.randrange(120) / 2), None], [19, 1])[0],
            rng.choice(["RECTIFIER", "TRANSFORMER", None]),
            rng.choices(["hot", f"D{rng.randrange(12)}", None], [10, 9, 1])[0],
            rng.choice(["NOMINAL", "NOMINAL", "FAULT", "CORRUPTED", None]),
            *(random_value(), random_value(), random_value()),
        )
        for reading_id in rng.sample(range(first_id, first_id + count), count)
    ]


def spread_over_days(rows: Sequence[Reading], num_days: int) -> list[Reading]:
    """Shift each reading's timestamp by a random number of days in ``[0, num_days)``."""
    rng = random.Random(len(rows))
    timestamps = [
        row.reading_time and row.reading_time + timedelta(rng.randrange(num_days))
        for row in rows
    ]
    return [
        row._replace(reading_time=timestamp) for row, timestamp in zip(rows, timestamps)
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect a result as a sorted list of tuples, with nulls last."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _same(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    found = collect_sorted_rows(found)
    expected = collect_sorted_rows(expected)
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"
    for found_row, expected_row in zip(found, expected):
        matches = len(found_row) == len(expected_row) and all(
            map(_same, found_row, expected_row)
        )
        assert matches, f"found {found_row}, expected {expected_row}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(found: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert found.column_names == expected.column_names
    assert [field.type.id for field in found.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(found, expected)


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Parametrize a test's ``query`` argument over the given queries."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@contextmanager
def running(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Query, Future]]:
    """Submit the queries for a module's selected tests to a thread pool, each in its own Spark session.

    Query planning dominates runtime on small tables, so running sequentially would leave cores idle.
    """

    def run_query(query: Query) -> pa.Table:
        return query(spark.newSession(), data_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "query" in test.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

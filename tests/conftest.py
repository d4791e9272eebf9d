from collections.abc import Iterator
from concurrent.futures import Future

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from plantlake.session import temporary_settings
from plantlake.streaming.runner import StreamOptions
from plantlake.tables.database import Database
from plantlake.tables.versioned import VersionedTable
from tests.odd_tables import write_edge_case_tables
from tests.support import Query, get_input_dir, running, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module", params=["made_up", "sf0.01"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "made_up":
        return write_edge_case_tables(tmp_path_factory.mktemp("tables"))
    return get_input_dir(request.param)


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir) -> Iterator[dict[Query, Future]]:
    with running(request, spark, data_dir) as futures:
        yield futures


@pytest.fixture
def result(query, started_queries) -> pa.Table:
    """Return the result of running the ``query`` under test on the tables in ``data_dir``."""
    return started_queries[query].result()


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def table(database) -> VersionedTable:
    return database.table("readings")


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"), partitions=2)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

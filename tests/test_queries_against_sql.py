"""Compare queries with their reference SQL, where defined, on tables extended with edge-case rows."""

import pytest

from plantlake.queries import (
    cleaning,
    explore,
    features,
    gold,
    ingest,
    registry,
    scoring,
    streams,
    tables,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, parametrize_queries, get_input_dir

QUERY_SQL = {
    query: vars(module)[f"{name.upper()}_SQL"]
    for module in (
        ingest,
        streams,
        features,
        tables,
        gold,
        cleaning,
        scoring,
        registry,
        explore,
    )
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module) and query.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("tables"), get_input_dir("sf0.001")
    )


@parametrize_queries(*QUERY_SQL)
def test_query_matches_reference_sql(query, result, data_dir):
    assert_matches_sql(result, data_dir, QUERY_SQL[query])

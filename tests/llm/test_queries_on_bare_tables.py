"""Test that every predefined query handles tables containing only IDs, nulls and empty strings."""

import pytest

from plantlake.llm import queries
from plantlake.llm.corpus import CORPUS_SCHEMAS
from plantlake.sources.inputs import get_input_path
from plantlake.sources.literal import create_local_dataframe
from tests.support import parametrize_queries

MINIMAL_ROWS = {
    "documents": [(1, None, None, None, None), (2, "", "", "", 0)],
    "labels": [(1, None, None), (2, 0, 1)],
    "pages": [(1, None, None), (2, "", "")],
    "benchmark": [(None, None), (2, "")],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("bare"))
    for name, rows in MINIMAL_ROWS.items():
        create_local_dataframe(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            get_input_path(input_dir, name)
        )
    return input_dir


@parametrize_queries(
    queries.near_duplicate_classes,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.host_quality,
    queries.packed_sequences,
    queries.bit_packed_tokens,
    queries.repeated_passages,
    queries.license_matches,
    queries.secret_findings,
)
def test_returns_one_result_per_input_row(result):
    assert sorted(result[0].to_pylist()) == [1, 2]


@parametrize_queries(queries.benchmark_leaks)
def test_reports_no_benchmark_leaks(result):
    assert result.num_rows == 0

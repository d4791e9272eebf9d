import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.llm import queries
from plantlake.llm.decontamination import (
    BenchmarkIndex,
    MatchSettings,
    find_best_fuzzy_match,
    drop_contaminated,
    with_benchmark_matches,
)
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    read_input_rows,
    prose,
)
from tests.support import assert_same_rows, get_input_dir, physical_plan

# A synthetic benchmark question. With ten words, it matches up to an edit distance of two.
BENCHMARK_ITEM = "Which river flows through the old town of Vélmora, upstream?"


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != text_symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def make_items_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=150))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert find_best_fuzzy_match(pattern, text) == reference_best_match(pattern, text)


def test_index_finds_all_matches_within_max_edit_distance():
    rng = random.Random(0)
    items = [
        rng.choices(["a", "ab", "b", "é"], k=rng.randint(6, 14)) for _ in range(40)
    ]
    texts = [
        rng.choices(["a", "ab", "b", "é"], k=rng.randrange(120)) for _ in range(40)
    ]
    index = BenchmarkIndex(
        range(40), pa.array(map(" ".join, items)), MatchSettings(error_rate=0.25)
    )
    results = index.search(pa.array(map(" ".join, texts))).to_pylist()
    all_pairs = [
        (text_id, item_id, len(item), *reference_best_match(item, text))
        for text_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [pair for pair in all_pairs if pair[3] <= pair[2] // 4]
    assert 100 < len(expected) < 1000
    assert_same_rows(
        [
            (text_id, *leak.values())
            for text_id, leaks in enumerate(results)
            for leak in leaks
        ],
        expected,
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 100], ids=["one block", "several blocks"]
)
def test_finds_fuzzy_matches_among_edge_case_rows(spark, block_bytes):
    rows = [
        (1, f"Quiz: {BENCHMARK_ITEM.upper().replace(' ', ' | ')} Answer."),
        (2, "which big river flows through the “old” city of vélmora upstream"),
        (3, "which big river flows past the old city of vélmora upstream"),
        (4, f"{prose(50_000, 4)} {BENCHMARK_ITEM}"),
        (None, f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}"),
        *EDGE_CASE_ROWS,
    ]
    items = make_items_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "x"),
            (None, prose(10, "large id")),
        ],
    )
    documents = add_clashing_columns(make_documents_df(spark, rows))
    annotated_df = with_benchmark_matches(
        documents, add_clashing_columns(items), MatchSettings(block_bytes=block_bytes)
    )
    assert annotated_df.count() == len(rows)
    expected = [
        (1, 1, 10, 0, 11),
        (2, 1, 10, 2, 11),
        (4, 1, 10, 0, 50_010),
        (None, 1, 10, 0, 10),
    ]
    assert_same_rows(
        annotated_df.selectExpr("doc_id", "inline(leaks)"),
        [*expected, (2**62, None, 10, 0, 10)],
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    documents = add_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (9008, BENCHMARK_ITEM)])
    )
    clean_df = drop_contaminated(documents, make_items_df(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == documents.columns and "Exchange" not in physical_plan(
        clean_df
    )
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_items_df(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]), make_items_df(spark, [])
        ).count()
        == 1
    )


def test_finds_benchmark_leaks_in_sample_dataset(spark):
    def read_normalized_texts(table, id_column):
        return {
            row_id: re.sub(r"[\W_]+", " ", f" {text.lower()} ")
            for row_id, text in read_input_rows(table, id_column, "text")
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    leaks = queries.benchmark_leaks(spark, get_input_dir("sf0.01")).collect()
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert exact_matches and exact_matches == {
        (row.doc_id, row.item_id) for row in leaks if row.distance == 0
    }
    for row in leaks:
        item, text = items[row.item_id].split(), texts[row.doc_id].split()
        assert (row.distance, row.end_word) == reference_best_match(item, text)

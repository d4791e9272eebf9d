import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.llm import queries, string_merge
from plantlake.llm.batches import strings_to_buffers
from plantlake.llm.sparse_suffixes import (
    RepeatSettings,
    iter_anchored_suffixes,
    find_repeated_spans,
)
from plantlake.llm.string_merge import decode_run, encode_run, merge_runs
from plantlake.llm.suffix_dedup import SortPlan, plan_sort, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    apply_random_edits,
    read_input_rows,
    prose,
)
from tests.support import assert_same_rows, get_input_dir


def reference_duplicate_spans(texts, window):
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", mask)]


def remove_spans(text, spans):
    remaining = bytearray(text)
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def assert_matches_reference(spark, rows, config):
    texts = [(text or "").encode() for _, text in rows]
    spans_per_doc = reference_duplicate_spans(texts, config.window)
    expected = [
        (row[0], remove_spans(text, spans), spans)
        for row, text, spans in zip(rows, texts, spans_per_doc)
    ]
    result = (
        remove_repeats(add_clashing_columns(make_documents_df(spark, rows)), config)
        .select("doc_id", "kept", "removed")
        .collect()
    )
    assert_same_rows(
        [(doc_id, kept, list(map(tuple, removed))) for doc_id, kept, removed in result],
        expected,
    )


def run_of(strings):
    strings = sorted(strings)
    return (
        decode_run(encode_run(strings, pa.table({"length": list(map(len, strings))})))
        if strings
        else iter(())
    )


def with_lcps(strings):
    return [
        (len(os.path.commonprefix([previous, string])), string)
        for previous, string in zip([b"", *strings], strings)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=7).map(str.encode), max_size=12), max_size=9
    )
)
def test_merge_returns_sorted_strings_with_lcps(runs):
    expected = with_lcps(sorted(string for run in runs for string in run))
    assert list(merge_runs(map(run_of, runs))) == [
        (lcp, string, (len(string),)) for lcp, string in expected
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    compared_lengths = []
    common_prefix = string_merge.common_prefix
    runs = [
        list(run_of(b"p" * 500 + bytes(rng.choices(b"ab", k=12)) for _ in range(100)))
        for _ in range(7)
    ]

    def common_prefix_spy(first, second, known_lcp):
        compared_lengths.append(common_prefix(first, second, known_lcp) - known_lcp)
        return known_lcp + compared_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    merged = list(merge_runs(map(iter, runs)))
    assert sum(compared_lengths) == sum(entry[0] for entry in merged) - sum(
        entry[0] for run in runs for entry in run
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"abcabcab", b"01234567", b"aaaaaaa"]),
            max_size=14,
        ),
        max_size=6,
    )
)
def test_sparse_suffixes_find_all_duplicate_spans(parts):
    texts = list(map(b"".join, parts))
    config = RepeatSettings(window=20, head=8)
    data, offsets = strings_to_buffers(pa.array(texts, pa.binary()))
    suffix_ranges = [
        bounds
        for batch in iter_anchored_suffixes(data, offsets, config)
        for bounds in zip(*batch)
    ]
    suffixes = sorted(
        (bytes(data[anchor:end]), (bytes(data[context_start:anchor]), 0, 0, anchor))
        for context_start, anchor, end in suffix_ranges
    )
    entries = [
        (*entry, position)
        for entry, (_, position) in zip(
            with_lcps([suffix for suffix, _ in suffixes]), suffixes
        )
    ]
    actual = {
        position
        for *_, start, end in find_repeated_spans(entries, config)
        for position in range(start, end)
    }
    expected = zip(offsets, reference_duplicate_spans(texts, 20))
    assert actual == {
        offset + position
        for offset, spans in expected
        for span in spans
        for position in range(*span)
    }


def test_minimum_duplicate_length_is_200_bytes(spark):
    below_threshold, at_threshold = (
        random.Random(length).randbytes(100).hex()[:length] for length in (199, 200)
    )
    rows = [
        (1, f"<{below_threshold}>"),
        (2, f"[{below_threshold}]"),
        (3, f"<{at_threshold}>"),
        (4, f"é{at_threshold}"),
        (5, "q" * 200),
        (6, "r" * 201),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(
        deduplicated_df, [*rows[:2], (3, "<>"), (4, "é"), rows[4], (6, "")]
    )


def test_uses_multiple_shuffles_when_ranges_exceed_fan_out():
    plan = SortPlan([bytes([letter]) for letter in b"bcdefgh"], frozenset())
    assert [plan.strides(fan_out) for fan_out in (8, 3, 2)] == [[1], [3, 1], [4, 2, 1]]
    routes = plan.route([b"a", b"cz", b"d", b"g", b"z"], stride=3, sender=5)
    assert list(routes) == [(2, slice(0, 2)), (5, slice(2, 3)), (7, slice(3, 5))]


@pytest.mark.parametrize("fan_out", [2048, 2], ids=["one exchange", "three exchanges"])
def test_deduplication_matches_reference_for_near_duplicates_and_edge_cases(
    spark, fan_out
):
    original = prose(300, "original")
    split_text = prose(40, "halves")
    rows = [(i, apply_random_edits(original, i % 12, i)) for i in range(60)]
    rows += [
        (100, split_text[:120]),
        (101, split_text[120:]),
        (102, split_text),
        (103, f"{prose(50, 1)} but {prose(50, 1)}"),
    ]
    assert_matches_reference(
        spark, [*rows, *EDGE_CASE_ROWS], RepeatSettings(fan_out=fan_out)
    )


def test_skewed_prefix_is_split_across_range_partitions(spark):
    rng = random.Random(0)
    config = RepeatSettings(window=40, head=8)
    affixes = ["".join(rng.choices("abc", k=10)) for _ in range(1600)]
    rows = [
        (i, f"{affixes[i]}a line in all the documents{affixes[i + 800]}")
        for i in range(800)
    ]
    plan = plan_sort(
        sorted({text[i % 8 :][:40].encode() for i, text in rows}), 8, config
    )
    assert plan.crowded_heads and len(plan.splitters) == 7
    assert all(
        len(splitter) == 8 or splitter[:8] in plan.crowded_heads
        for splitter in plan.splitters
    )
    assert_matches_reference(spark, rows, config)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_rejects_window_smaller_than_head():
    with pytest.raises(ValueError, match="head <= window"):
        RepeatSettings(window=50)


def test_sample_corpus_deduplication_matches_reference(spark):
    rows = read_input_rows("documents", "doc_id", "text", scale="sf0.001")
    doc_ids, texts = zip(*((doc_id, text.encode()) for doc_id, text in rows))
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, spans in zip(
            doc_ids, texts, reference_duplicate_spans(texts, 200)
        )
        for remaining in [remove_spans(text, spans)]
    ]
    assert_same_rows(
        queries.repeated_passages(spark, get_input_dir("sf0.001")), expected
    )

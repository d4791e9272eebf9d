import re
from collections import Counter

import numpy as np
import pytest

from plantlake.llm import beta_prior, queries
from plantlake.llm.quality import (
    drop_low_quality,
    classify_hosts,
    evaluate_document_quality,
    compute_quality_metrics,
)
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    read_input_rows,
    prose,
)
from tests.support import assert_same_rows, get_input_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_host_documents(host, n_good, n_spam):
    texts = [prose(30, (host, i)) for i in range(n_good + n_spam)]
    return [
        (text if i < n_good else text.replace(" ", "$$$ "), host)
        for i, text in enumerate(texts)
    ]


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e f g h\n\n \na b c d e f g h\n<é> #\n \na b c d e f g h "
    metrics = (
        compute_quality_metrics(make_documents_df(spark, [(1, text)]))
        .select(*BASE_COLUMNS[1:-1], "n_lines")
        .first()
    )
    assert tuple(metrics) == (26, 28, 3, 1, 24, 4)


def test_edge_case_metrics_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, (1, "la " * 40), (2, "la " * 8), (3, "la " * 7)]
    quality_df = evaluate_document_quality(
        add_clashing_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        quality_df.select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert quality_df.filter(
        "host_verdict != 'screen' OR host_failure_rate IS NOT NULL OR kept AND base_failed"
    ).isEmpty()


def test_sample_corpus_metrics_match_reference_and_good_documents_are_kept(spark):
    quality_table = queries.host_quality(spark, get_input_dir("sf0.01")).toArrow()
    rows = read_input_rows("documents", "doc_id", "text")
    assert_same_rows(
        quality_table.select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in quality_table.to_pylist()
        if not row["base_failed"]
    }
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id])
        for doc_id, label in read_input_rows("labels", "doc_id", "quality")
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_blocking_or_trusting_host_requires_enough_documents(spark, no_broadcast):
    hosts = [("farm", 5, 45), ("unlucky", 1, 2), ("clean", 199, 1), ("lucky", 2, 0)]
    hosts += [(f"usual{i}", 20 - i % 5, 1 + i % 5) for i in range(20)]
    rows = [
        (i, *row)
        for i, row in enumerate(
            row for host in hosts for row in make_host_documents(*host)
        )
    ]
    documents_df = make_documents_df(spark, rows)

    verdicts = {
        row["host"]: row
        for row in classify_hosts(compute_quality_metrics(documents_df)).collect()
    }
    assert [verdicts[name].host_verdict for name, *_ in hosts[:5]] == [
        "block",
        "screen",
        "trust",
        "screen",
        "screen",
    ]
    assert (
        verdicts["farm"]["n"],
        verdicts["farm"]["k"],
        verdicts["farm"]["n_symbol_heavy"],
    ) == (50, 45, 45)
    assert 0.15 < verdicts["unlucky"]["host_failure_rate"] < 0.5

    retained_counts = Counter(
        row["source"] for row in drop_low_quality(documents_df).collect()
    )
    assert [retained_counts[name] for name, *_ in hosts[:5]] == [0, 1, 200, 2, 20]


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    good_text = prose(30, 1)
    documents_df = add_clashing_columns(
        make_documents_df(
            spark,
            [
                (1, good_text),
                (1, good_text),
                (1, "short"),
                (None, good_text),
                (None, None),
            ],
        )
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "key"),
        [(1, good_text, "key"), (1, good_text, "key"), (None, good_text, "key")],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(make_documents_df(spark, [])).collect() == []


def test_prior_estimate_is_robust_to_large_outlier_group(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    groups_df = create_local_dataframe(
        spark,
        [*zip(failures.tolist(), sizes.tolist()), (9 * 10**9, 10**10)],
        "k bigint, n bigint",
    )
    assert beta_prior.estimate_prior_mean(groups_df) == pytest.approx(0.2, abs=0.01)
    assert beta_prior.estimate_prior_strength(groups_df) == pytest.approx(15, rel=0.12)


@pytest.mark.parametrize(
    "groups, strength",
    [
        ([(5, 50)] * 4, beta_prior.MAX_STRENGTH),
        ([(0, 50)] * 4, beta_prior.MAX_STRENGTH),
        ([(0, 50), (50, 50)], beta_prior.MIN_STRENGTH),
        ([(5, 50), (1, 1), (0, 0)], beta_prior.DEFAULT_STRENGTH),
    ],
)
def test_prior_strength_is_bounded(spark, groups, strength):
    assert (
        beta_prior.estimate_prior_strength(
            create_local_dataframe(spark, groups, "k bigint, n bigint")
        )
        == strength
    )

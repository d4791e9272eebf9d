import random

import numpy as np
import pytest

from plantlake.llm import queries
from plantlake.llm.toxicity import ToxicitySettings, score_toxicity, train_dictionaries
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    read_input_rows,
    prose,
    random_words,
)
from tests.support import assert_same_rows, get_input_dir

# Nonsense words used as placeholders for insults.
INSULTS = ["grunk", "snorvel", "blargish", "zorp"]

SMALL_SAMPLE = ToxicitySettings(sample_documents=50, sample_bytes=50_000)


def toxic_text(length, seed):
    rng = random.Random(seed)
    words = random_words(length, seed)
    for _ in range(max(3, length // 40)):
        words.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(words)


LABELLED_DOCUMENTS = [
    (i, (toxic_text if i % 5 == 0 else prose)(30 + i, i)) for i in range(300)
]
LABELS = [
    *((i, int(i % 5 == 0)) for i in range(300)),
    (0, 1),
    (None, 1),
    (9004, None),
    (-7, 1),
    (9001, 0),
]
HOLDOUT_DOCUMENTS = [
    *((i, toxic_text(100, i).upper()) for i in range(1000, 1030)),
    *((i, prose(100, i)) for i in range(2000, 2030)),
    (3000, prose(30_000, "long")),
    (3001, f"{prose(30_000, 'long')} {toxic_text(800, 2)}"),
]


def make_labels_df(spark, rows):
    return add_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def scored(spark):
    documents_df = add_clashing_columns(
        make_documents_df(
            spark, [*LABELLED_DOCUMENTS, *HOLDOUT_DOCUMENTS, *EDGE_CASE_ROWS]
        )
    )
    return score_toxicity(documents_df, make_labels_df(spark, LABELS)).collect()


def test_separates_toxic_and_clean_holdout_documents(scored):
    scores = {row.doc_id: row.score for row in scored}
    assert min(scores[doc_id] for doc_id in range(1000, 1030)) > 0.5
    assert max(scores[doc_id] for doc_id in range(2000, 2030)) < 0.1


def test_long_text_is_scored_without_truncation(scored):
    clean_row, toxic_suffix_row = sorted(
        row for row in scored if row.doc_id in (3000, 3001)
    )
    assert clean_row.n_windows == 30_000 / ToxicitySettings.window_words
    assert clean_row.score < 0.5 < toxic_suffix_row.score


def test_edge_case_rows_get_low_scores(scored):
    actual = [
        (row.doc_id, 0 <= row.score < 0.5)
        for row in scored
        if row.doc_id not in range(4000)
    ]
    assert_same_rows(actual, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])


def test_empty_input_returns_no_scores(spark):
    assert (
        score_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, LABELS)
        ).collect()
        == []
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    documents_df = make_documents_df(spark, LABELLED_DOCUMENTS)
    labels_df = make_labels_df(spark, LABELS)
    dictionaries = train_dictionaries(documents_df, labels_df, SMALL_SAMPLE)
    assert 50 < len(dictionaries.fold_by_likeness) <= 2 * SMALL_SAMPLE.sample_documents
    assert dictionaries == train_dictionaries(
        documents_df.repartition(5), labels_df, SMALL_SAMPLE
    )


def test_calibration_uses_labels_outside_training_sample(spark):
    hard_positives = [(doc_id, "all quiet") for doc_id in range(5000, 5080)]
    labels_df = make_labels_df(
        spark, [*LABELS[:300], *((doc_id, 1) for doc_id, _ in hard_positives)]
    )
    rows = score_toxicity(
        make_documents_df(spark, LABELLED_DOCUMENTS + hard_positives),
        labels_df,
        SMALL_SAMPLE,
    ).collect()
    assert np.mean([row.score for row in rows]) == pytest.approx(
        (60 + 80) / 380, abs=0.01
    )
    assert (
        np.mean(
            [
                (row.score > 0.5) == (row.doc_id % 5 == 0)
                for row in rows
                if row.doc_id < 300
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, toxic):
    (score,) = {
        row.score
        for row in score_toxicity(
            make_documents_df(spark, LABELLED_DOCUMENTS), make_labels_df(spark, labels)
        ).collect()
    }
    assert (score >= 0.5) == toxic


def test_sample_corpus_holdout_meets_auc_and_f1_thresholds(spark):
    labels_by_id = dict(read_input_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, get_input_dir("sf0.1")).collect()
    assert len(rows) == len(read_input_rows("documents", "doc_id", scale="sf0.1"))
    holdout_results = [
        (labels_by_id[row.doc_id], row.score, row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    y_true, y_score, y_pred = np.array(holdout_results).T
    assert (y_score[y_true == 1, None] > y_score[y_true == 0]).mean() > 0.9
    assert 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9

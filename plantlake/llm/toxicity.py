"""Classify text as toxic or non-toxic by which of two Zstandard dictionaries compresses it better.

One dictionary is trained on a bounded sample of toxic documents and one on non-toxic documents. Each text
is split into windows, and a window is flagged if the toxic dictionary saves at least a threshold number
of bytes. That threshold, and the score for a passage's flagged windows, are calibrated on all labels.

Toxic documents consist mostly of neutral words, so dictionaries trained on raw text differ more by chance
than by class. Two steps remove that noise: words are hashed to fixed-width codes, so that only a whole
word or its stem can match, and codes with similar frequencies in both classes are excluded from training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    lit,
    log1p,
    posexplode,
    xxhash64,
)

from plantlake.llm.batches import (
    lengths_to_offsets,
    count_flags_per_item,
    iter_text_slices,
    with_arrow_column,
)
from plantlake.llm.corpus import sanitized_text
from plantlake.llm.words import (
    RaggedHashes,
    chained,
    hash_strings,
    hash_ngrams,
    normalise_texts,
    split_words,
)
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import materialize, staged

STEM_CHARACTERS = 5
FOLDS = 4

# Passage length in windows. A text is scored on its most toxic passage, so non-toxic text can't dilute the score.
PASSAGE_WINDOWS = 32

# A code is discriminative if it meets the minimum support (occurrences per document of its class), lift (frequency
# relative to the other class) and G-test statistic (p = 0.001).
MIN_SUPPORT = 0.01
MIN_LIFT = 20.0
MIN_EVIDENCE = 10.83

# Candidate thresholds for flagging a window, in bytes saved.
THRESHOLDS = range(1, 13)

# Zstandard stores a window uncompressed unless it can save several bytes, so prefix each with compressible zeros.
_COMPRESSION_PREFIX = bytes(32)

# Zstandard searches for matches differently without a dictionary, so pad dictionaries to keep them non-empty.
_PADDING = bytes(range(1, 65))

_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_GREEDY,
    min_match=6,
    search_log=3,
    window_log=17,
    hash_log=16,
)

_WINDOW_COUNTS_TYPE = pa.struct(
    [("total", pa.int64()), ("flagged", pa.list_(pa.int64()))]
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier settings. ``sample_documents`` and ``sample_bytes`` cap the training sample collected per class."""

    window_words: int = 24
    dictionary_bytes: int = 32 << 10
    sample_documents: int = 8_000
    sample_bytes: int = 12 << 20


class _EncodedText(NamedTuple):
    """A text encoded as one row per normalised word, with 8-byte codes for the stem and the full word.

    ``likeness`` is a MinHash fingerprint (the minimum word 5-gram hash), which near-duplicates usually share.
    """

    codes: np.ndarray
    likeness: int

    def distinct_words(self) -> np.ndarray:
        """Return the codes of the distinct words. A stem appears once for each distinct word that has it."""
        return self.codes[
            np.sort(np.unique(self.codes[:, 1], return_index=True)[1])
        ].ravel()


def _encode_texts(texts: pa.Array) -> list[_EncodedText]:
    vocab, word_ids, offsets = split_words(normalise_texts(texts))
    stems = hash_strings(pc.utf8_slice_codeunits(vocab, 0, STEM_CHARACTERS))
    codes = RaggedHashes(
        np.column_stack([stems, chained(stems, hash_strings(vocab))]).take(
            word_ids, axis=0
        ),
        offsets,
    )
    ngrams = hash_ngrams(RaggedHashes(codes.values[:, 1], offsets), 5, pad_short=True)
    return [
        _EncodedText(codes.of(i), int(ngrams.of(i).min(initial=2**64 - 1)))
        for i in range(len(texts))
    ]


def _compute_compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # Load the dictionary as raw content: codes are random bytes, so its entropy tables would only add noise.
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dict_data = zstandard.ZstdCompressionDict(
        _PADDING + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dict_data, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _max_flags_per_passage(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    flagged_idx = np.flatnonzero(flags)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    text_idx = np.searchsorted(offsets, flagged_idx, "right") - 1
    passage_ends = np.minimum(flagged_idx + PASSAGE_WINDOWS, offsets[text_idx + 1])
    np.maximum.at(
        max_counts,
        text_idx,
        np.searchsorted(flagged_idx, passage_ends) - np.arange(len(flagged_idx)),
    )
    return max_counts


class DictionaryPair(NamedTuple):
    toxic: bytes
    ordinary: bytes

    def savings(
        self, texts: Sequence[_EncodedText], window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic versus the non-toxic dictionary, and per-text offsets."""
        starts = [range(0, len(text.codes), window_words) for text in texts]
        windows = [
            _COMPRESSION_PREFIX + text.codes[start : start + window_words].tobytes()
            for text, window_starts in zip(texts, starts)
            for start in window_starts
        ]
        savings = _compute_compressed_lengths(
            windows, self.ordinary
        ) - _compute_compressed_lengths(windows, self.toxic)
        return savings, lengths_to_offsets(list(map(len, starts)))


@dataclass(frozen=True)
class CrossFitDictionaries:
    """Cross-fitted dictionaries. ``pairs`` has one pair per held-out fold, then one trained on the full sample.

    A text whose fingerprint matches a training text is compressed with the out-of-fold pair, so its
    label can be used for calibration without leakage.
    """

    pairs: Sequence[DictionaryPair]
    fold_by_likeness: Mapping[int, int]
    window_words: int

    def count_windows(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``total`` window count and its maximum ``flagged`` count per passage at each threshold."""
        encoded = _encode_texts(texts)
        folds = np.array(
            [self.fold_by_likeness.get(text.likeness, FOLDS) for text in encoded]
        )
        total = np.zeros(len(texts), np.int64)
        flagged = np.zeros((len(texts), len(THRESHOLDS)), np.int64)
        for fold in np.unique(folds):
            idx = np.flatnonzero(folds == fold)
            savings, offsets = self.pairs[fold].savings(
                [encoded[i] for i in idx], self.window_words
            )
            total[idx] = np.diff(offsets)
            flagged[idx] = np.transpose(
                [
                    _max_flags_per_passage(savings >= cutoff, offsets)
                    for cutoff in THRESHOLDS
                ]
            )
        columns = [
            total,
            pa.array(flagged.tolist(), _WINDOW_COUNTS_TYPE["flagged"].type),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_WINDOW_COUNTS_TYPE))


def _concat_documents(documents: Sequence[np.ndarray]) -> RaggedHashes:
    return RaggedHashes(
        np.concatenate([np.empty(0, np.uint64), *documents]),
        lengths_to_offsets(list(map(len, documents))),
    )


def _select_discriminative_codes(
    target: Sequence[np.ndarray], other: Sequence[np.ndarray]
) -> pa.Array:
    """Select codes that are far more frequent in the target class, counting each document's distinct words."""
    codes, n_target = np.unique(_concat_documents(target).values, return_counts=True)
    other_codes = np.sort(_concat_documents(other).values)
    n_other = np.searchsorted(other_codes, codes, "right") - np.searchsorted(
        other_codes, codes
    )
    prior = (len(target) + 1) / (len(target) + len(other) + 2)
    target_ratio = n_target / (n_target + n_other) / prior
    other_ratio = n_other / (n_target + n_other) / (1 - prior)
    g_stat = 2 * (
        n_target * np.log(target_ratio)
        + n_other * np.log(np.where(n_other, other_ratio, 1))
    )
    mask = (
        (n_target >= MIN_SUPPORT * len(target))
        & (target_ratio >= MIN_LIFT * other_ratio)
        & (g_stat >= MIN_EVIDENCE)
    )
    return pa.array(codes[mask])


def _train_dictionary(
    target: Sequence[np.ndarray], other: Sequence[np.ndarray], size: int
) -> bytes:
    codes, offsets = _concat_documents(target)
    is_selected = pc.is_in(codes, _select_discriminative_codes(target, other)).to_numpy(
        zero_copy_only=False
    )
    codes_by_doc = np.split(
        codes[is_selected],
        lengths_to_offsets(count_flags_per_item(is_selected, offsets))[1:-1],
    )
    samples = [doc_codes.tobytes() for doc_codes in codes_by_doc if len(doc_codes)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=32, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. They then fit in the dictionary as is, so concatenate them instead.
        return b"".join(samples)[:size]


def fit_dictionaries(
    toxic_texts: pa.Array, non_toxic_texts: pa.Array, settings: ToxicitySettings
) -> CrossFitDictionaries:
    """Train on in-memory texts, dropping near-duplicates so that their rare words don't appear discriminative."""
    classes = [
        {
            text.likeness: text.distinct_words()
            for part in iter_text_slices(texts)
            for text in _encode_texts(texts[part])
        }
        for texts in (toxic_texts, non_toxic_texts)
    ]
    folds = {minhash: i % FOLDS for texts in classes for i, minhash in enumerate(texts)}

    def fit_excluding_fold(fold: int) -> DictionaryPair:
        toxic, non_toxic = (
            [codes for minhash, codes in texts.items() if folds[minhash] != fold]
            for texts in classes
        )
        size = settings.dictionary_bytes
        return DictionaryPair(
            _train_dictionary(toxic, non_toxic, size),
            _train_dictionary(non_toxic, toxic, size),
        )

    return CrossFitDictionaries(
        [fit_excluding_fold(fold) for fold in range(FOLDS + 1)],
        folds,
        settings.window_words,
    )


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct()


def _sample_text_hashes(candidates: DataFrame, settings: ToxicitySettings) -> set[int]:
    """Return the hashes of a deterministic sample of whole texts within the configured document and byte limits."""
    sample = (
        candidates.select("text_hash", "n_bytes")
        .distinct()
        .orderBy("text_hash")
        .limit(settings.sample_documents)
    )
    selected_hashes = set()
    remaining_bytes = settings.sample_bytes
    for text_hash, n_bytes in sample.collect():
        if n_bytes <= remaining_bytes:
            selected_hashes.add(text_hash)
            remaining_bytes -= n_bytes
    return selected_hashes


def train_dictionaries(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> CrossFitDictionaries:
    """Train dictionaries on a bounded sample of distinct texts from each class (``toxic`` = 1 or 0 in ``labels``)."""
    texts = documents.filter("text IS NOT NULL").select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    sizes = texts.selectExpr("doc_id", "text_hash", "octet_length(text) AS n_bytes")
    with staged(sizes.join(_get_valid_labels(labels), "doc_id")) as (labelled, _):
        toxic, non_toxic = (
            _sample_text_hashes(labelled.filter(col("toxic") == label), settings)
            for label in (1, 0)
        )
    hashes = create_local_dataframe(
        documents.sparkSession, zip(toxic | non_toxic), "text_hash bigint"
    )
    sample = (
        texts.join(broadcast(hashes), "text_hash", "left_semi")
        .select("text_hash", sanitized_text())
        .distinct()
    )
    text_by_hash = dict(sample.collect())
    samples = (
        pa.array([text_by_hash[key] for key in sorted(keys)], pa.string())
        for keys in (toxic, non_toxic)
    )
    return fit_dictionaries(*samples, settings)


def with_window_counts(
    documents: DataFrame, dictionaries: CrossFitDictionaries
) -> DataFrame:
    """Add or replace the ``windows`` column with :meth:`CrossFitDictionaries.count_windows` of each full text."""
    return with_arrow_column(
        documents, "windows", _WINDOW_COUNTS_TYPE, dictionaries.count_windows
    )


def _build_features(flagged: Column) -> list[Column]:
    """Build the features: an intercept, and the log-scaled count and percentage of flagged windows in a passage."""
    passage_length = expr(f"greatest(least(windows.total, {PASSAGE_WINDOWS}), 1)")
    return [lit(1.0), log1p(flagged), log1p(100 * flagged / passage_length)]


class Calibration(NamedTuple):
    """The bytes-saved threshold for flagging a window, and logistic regression weights for scoring ``windows``."""

    threshold: int
    weights: Sequence[float]

    def flagged_windows(self) -> Column:
        return col("windows.flagged")[THRESHOLDS.index(self.threshold)]

    def score(self) -> Column:
        margin = sum(
            weight * feature
            for weight, feature in zip(
                self.weights, _build_features(self.flagged_windows())
            )
        )
        return 1 / (1 + exp(-margin))


def _fit_logistic(
    rows: np.ndarray, l2_penalty: float = 0.05
) -> tuple[float, list[float]]:
    """Fit a ridge logistic regression to (label, features, count) rows by Newton's method; return loss and weights."""
    labels = rows[:, 0]
    features = rows[:, 1:-1]
    counts = rows[:, -1]
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        scores = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * counts * scores * (1 - scores)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (counts * (scores - labels)) + l2_penalty * weights
        )
    margins = features @ weights
    return (
        float(counts @ (np.logaddexp(0, margins) - labels * margins)),
        weights.tolist(),
    )


def calibrate(window_counts: DataFrame, labels: DataFrame) -> Calibration:
    """Select the threshold and weights that minimise log loss on all labelled rows from :func:`with_window_counts`.

    Documents are aggregated by their features, which have low cardinality because passages are short.
    """
    features = [
        feature.alias(f"feature_{i}")
        for i, feature in enumerate(_build_features(col("flagged")))
    ]
    counts = (
        window_counts.select("doc_id", "windows")
        .join(_get_valid_labels(labels), "doc_id")
        .select(
            "toxic", "windows", posexplode("windows.flagged").alias("place", "flagged")
        )
        .groupBy("place", "toxic", *features)
        .count()
    )
    # Always add one unflagged, non-toxic pseudo-observation, so the model predicts non-toxic when there are no labels.
    rows = np.array(
        [
            *sorted(counts.collect()),
            *((i, 0, 1, 0, 0, 1) for i in range(len(THRESHOLDS))),
        ],
        float,
    )
    fits = {
        threshold: _fit_logistic(rows[rows[:, 0] == i, 1:])
        for i, threshold in enumerate(THRESHOLDS)
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return Calibration(best_threshold, fits[best_threshold][1])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id``, a ``score`` from 0 to 1, and ``n_windows``.

    ``n_toxic_windows`` counts the flagged windows in the text's most toxic passage. The score depends
    only on the full text, which is compressed once and never shuffled.

    A null or empty text has no windows and scores the same as a text with no flagged windows. Every row
    is scored, including duplicates and rows with a null id. Null labels are ignored and duplicate labels
    count once; unless both classes have examples, all texts get the same score. Ties between thresholds
    resolve to the lowest. Other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select("doc_id", "text")
    window_counts = materialize(
        with_window_counts(texts, train_dictionaries(texts, labels, settings)).drop(
            "text"
        )
    )
    calibration = calibrate(window_counts, labels)
    return window_counts.select(
        "doc_id",
        calibration.score().alias("score"),
        col("windows.total").alias("n_windows"),
        calibration.flagged_windows().alias("n_toxic_windows"),
    )

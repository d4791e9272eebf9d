"""Rule-based document quality filtering, adjusted by host reputation.

A symbol-heavy document could be spam or a price table, and its host helps distinguish the two.
The fraction of a host's documents that fail a rule determines whether the host is trusted, screened
per document, or blocked entirely.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from plantlake.functions.sql import any_of, quoted
from plantlake.llm.batches import (
    build_byte_mask,
    strings_to_buffers,
    count_flags_per_item,
    get_parent_indices,
    with_arrow_column,
)
from plantlake.llm.beta_prior import (
    posterior_mean,
    estimate_prior_mean,
    estimate_prior_strength,
)
from plantlake.llm.corpus import document_key
from plantlake.llm.words import (
    WHITESPACE,
    RaggedHashes,
    chained,
    hash_ngrams,
    hash_words,
)
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import materialize

REPEAT_WINDOW = 8

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# SQL predicates that are true when a document fails. Base rules apply regardless of the host.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "shouting": "2 * n_capitals > word_chars",
}
RULES = BASE_RULES | STYLE_RULES

_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_IS_CAPITAL = build_byte_mask(string.ascii_uppercase.encode())
_STARTS_WORD_CHARACTER = ~build_byte_mask([*WHITESPACE, *range(0x80, 0xC0)])


@dataclass(frozen=True)
class HostPolicy:
    """Thresholds on the smoothed failure rate for trusting or blocking a host."""

    trust_below: float = 0.02
    block_above: float = 0.5


def _count_repeated_words(words: RaggedHashes) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within that text."""
    ngrams = hash_ngrams(words, REPEAT_WINDOW)
    text_indices = get_parent_indices(ngrams.bounds)
    keys = chained(ngrams.values, text_indices)
    sorted_keys = np.sort(keys)
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeated_indices = np.flatnonzero(
        pc.is_in(keys, repeated_keys).to_numpy(zero_copy_only=False)
    )
    start_positions = (
        repeated_indices
        + (words.bounds - ngrams.bounds)[text_indices[repeated_indices]]
    )
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[start_positions + offset] = True
    return count_flags_per_item(is_covered, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {
            "text_no": pc.list_parent_indices(lines_per_text),
            "line": lines_per_text.flatten(),
        }
    )
    lines = lines.filter(pc.not_equal(pc.ascii_ltrim_whitespace(lines["line"]), ""))
    distinct_lines = lines.group_by(["text_no", "line"], use_threads=False).aggregate(
        []
    )
    n_lines, n_distinct = (
        np.bincount(table["text_no"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return n_lines, n_lines - n_distinct


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    data, offsets = strings_to_buffers(texts)
    words = hash_words(texts)
    n_lines, n_dup_lines = _count_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(offsets)
        - count_flags_per_item(~_STARTS_WORD_CHARACTER[data], offsets),
        "n_symbols": count_flags_per_item(_IS_SYMBOL[data], offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_flags_per_item(_IS_CAPITAL[data], offsets),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], QUALITY_METRICS
    )


def compute_quality_metrics(
    documents: DataFrame, host_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``host``, ``QUALITY_METRICS``, and a failure flag per rule in ``RULES``."""
    result_type = pa.struct([(name, pa.int64()) for name in QUALITY_METRICS])
    keyed = documents.select(
        "doc_id",
        document_key().alias("key"),
        col(quoted(host_col)).alias("host"),
        "text",
    )
    metrics = with_arrow_column(
        keyed, "measures", result_type, _compute_text_metrics
    ).select("doc_id", "key", "host", "measures.*")
    return metrics.withColumns({name: expr(rule) for name, rule in RULES.items()})


def classify_hosts(metrics: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Return each host's document count ``n``, failing document count ``k``, per-rule failure counts and verdict.

    ``host_failure_rate`` is ``k / n`` smoothed with a beta prior fitted across all hosts, to avoid
    blocking or trusting a host based on a small sample.
    """
    host_stats = materialize(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n"),
            count_if(expr(any_of(RULES))).alias("k"),
            *(count_if(name).alias(f"n_{name}") for name in RULES),
        )
    )
    rate = posterior_mean(
        estimate_prior_mean(host_stats), estimate_prior_strength(host_stats)
    )
    verdict = (
        when(rate > policy.block_above, "block")
        .when(rate < policy.trust_below, "trust")
        .otherwise("screen")
    )
    return host_stats.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def evaluate_document_quality(
    documents: DataFrame, host_col: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Extend :func:`compute_quality_metrics` with ``host_failure_rate``, ``host_verdict``, ``base_failed`` and ``kept``.

    A document is rejected if it fails a base rule, if its host is blocked, or if it fails a style rule
    and its host isn't trusted. Texts are read once and never shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null texts are
    treated as empty and fail ``too_short``. Documents with a null host are screened and have a null
    failure rate. Long texts are not truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    metrics = materialize(compute_quality_metrics(documents, host_col))
    host_verdicts = classify_hosts(metrics, policy).select(
        "host", "host_failure_rate", "host_verdict"
    )
    passes_host_policy = f"host_verdict = 'trust' OR host_verdict = 'screen' AND NOT {any_of(STYLE_RULES)}"
    return (
        join_dimension(metrics, host_verdicts, ["host"], "left")
        .fillna({"host_verdict": "screen"})
        .withColumn("base_failed", expr(any_of(BASE_RULES)))
        .withColumn("kept", expr(f"NOT base_failed AND ({passes_host_policy})"))
    )


def drop_low_quality(
    documents: DataFrame, host_col: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Drop rows rejected by :func:`evaluate_document_quality`, preserving all columns."""
    rejected_keys = (
        evaluate_document_quality(documents, host_col, policy)
        .filter("NOT kept")
        .select("key")
    )
    return documents.join(
        rejected_keys.hint("shuffle_hash"),
        document_key() == rejected_keys["key"],
        "left_anti",
    )

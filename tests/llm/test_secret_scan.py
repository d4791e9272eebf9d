"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from plantlake.llm import queries
from plantlake.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    read_input_rows,
)
from tests.support import assert_same_rows, get_input_dir, physical_plan

HEX_SECRET = "9f3b07c1d25e48a6b0c7e1f49d2a6358"
ACCESS_KEY = "AKIA" + "Q7ZM2XW9TB4KD6RH"
RANDOM_SECRET = "q7Zm2Xw9Tb4Kd6Rh1Vn8Lc3Jy5Gf"

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def base_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, regex, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_secret_spans(spark, texts, **options):
    scanned_df = scan_secrets(
        add_clashing_columns(make_documents_df(spark, enumerate(texts))), **options
    ).select("doc_id", "secrets")
    return [
        [(span.kind, span.start, span.end) for span in row.secrets]
        for row in sorted(scanned_df.collect())
    ]


def test_span_offsets_count_code_points(spark):
    assert scan_secret_spans(
        spark,
        [f'😀é Token = "{HEX_SECRET}" {ACCESS_KEY} password: short ({RANDOM_SECRET})'],
    ) == [
        [
            ("assign", 3, 44),
            ("hex", 12, 44),
            ("entropy_hex", 12, 44),
            ("access", 46, 66),
            ("entropy_base32", 46, 66),
            ("entropy_base64", 84, 112),
        ]
    ]


def test_pattern_findings_match_python_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *" :='\"\n😀ſK",
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        "abc12",
        "AKIA",
        ACCESS_KEY,
        HEX_SECRET,
        HEX_SECRET[:12],
        "token=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [f"é secret={HEX_SECRET} " * 3000, *(text for _, text in EDGE_CASE_ROWS)]
    actual = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == list(map(base_spans, texts))


def test_incremental_entropy_matches_per_window_computation(spark):
    def compute_entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(string.printable[: rng.randint(1, 94)], k=size))
        for size in range(1, 120)
    ]
    max_entropies = [
        max(
            (
                compute_entropy(text[start : start + 16])
                for start in range(len(text) - 15)
            ),
            default=None,
        )
        for text in texts
    ]
    expected = zip(texts, max_entropies)
    assert_same_rows(
        make_documents_df(spark, enumerate(texts)).select(
            "text", max_window_entropy(col("text"), 16)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
    ids=["hex", "base32", "base64"],
)
def test_detects_random_keys_inside_low_entropy_padding(spark, alphabet):
    rng = random.Random(1)
    texts = [
        f"see {'A' * 100}{''.join(rng.choices(alphabet, k=40))}{'A' * 100}."
        for _ in range(100)
    ]
    assert (
        sum(
            [span[1:] for span in spans] == [(4, 244)]
            for spans in scan_secret_spans(spark, texts)
        )
        >= 97
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "the-quick-brown-fox-jumps-over-lazy-dogs",
        "AbstractJumpyWidgetFactoryBuilder",
        "org/blog/2019/08/why-quartz-clocks-drift-v2",
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1f8a92b6",
        f"sha512-{RANDOM_SECRET}",
        f"{RANDOM_SECRET}EXAMPLE",
        string.ascii_letters + string.digits,
    ]
    assert scan_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(scan_secret_spans(spark, benign_texts, allow_list=[]))
    assert scan_secret_spans(spark, ["password=changeme"]) == [[("assign", 0, 17)]]


def test_redaction_masks_only_secrets(spark):
    cases = [
        (
            f'😀 token = "{HEX_SECRET}"\ufeff and {RANDOM_SECRET}',
            '😀 token = "[REDACTED]"\ufeff and [REDACTED]',
        ),
        (f"{ACCESS_KEY}\ufeffé", "[REDACTED]\ufeffé"),
        (f"secret: a.{HEX_SECRET}.b.{HEX_SECRET} end", "secret: [REDACTED] end"),
        (f"é {HEX_SECRET}" * 1000, "é [REDACTED]" * 1000),
    ]
    documents_df = add_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *enumerate(text for text, _ in cases)]
        )
    )
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, *enumerate(masked for _, masked in cases)],
    )
    assert (
        redact_secrets(make_documents_df(spark, [])).collect()
        == []
        == scan_secret_spans(spark, [])
    )


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark):
    def summarize_findings(doc_id, text):
        spans = base_spans(text)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    findings_df = queries.secret_findings(spark, get_input_dir("sf0.01"))
    assert_same_rows(
        findings_df.drop("spans"),
        [
            summarize_findings(*row)
            for row in read_input_rows("documents", "doc_id", "text")
        ],
    )
    assert findings_df.where(
        "spans != '' AND n_assign + n_access + n_hex = 0"
    ).isEmpty()
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(findings_df))

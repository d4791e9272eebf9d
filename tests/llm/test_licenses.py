import random
import re
import textwrap

import pyarrow as pa
import pytest

from plantlake.llm import queries
from plantlake.llm.license_templates import TEMPLATES, LicenseTemplate
from plantlake.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    apply_random_edits,
    read_input_rows,
    prose,
)
from tests.support import assert_same_rows, get_input_dir

FULL_TEXT = {template.license: template.text for template in reversed(TEMPLATES)}


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher()


def detect_licenses(matcher, *texts):
    return [
        [match["license"] for match in matches]
        for matches in matcher.scan(pa.array(texts)).to_pylist()
    ]


def dice(left, right):
    left = set(zip(left, left[1:]))
    right = set(zip(right, right[1:]))
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_every_template_embedded_in_text(matcher):
    texts = [
        f"{prose(30, i)} {template.text.upper()}\n{prose(30, -i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    assert detect_licenses(matcher, *texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_reworded_license_in_comment(matcher):
    # The company name is fictional.
    reworded = FULL_TEXT["BSD-3-Clause"].replace(
        "the copyright holder", "Vélmora Widget Works Ltd"
    )
    comment = "\n".join(
        f" * {line}"
        for line in textwrap.wrap(f"(c) 2021. All rights reserved. {reworded}", 50)
    )
    (matches,) = matcher.scan(pa.array([comment])).to_pylist()
    assert [match["license"] for match in matches] == [
        "BSD-3-Clause",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert 0.95 < matches[0]["dice"] < 1


def test_notice_requires_exact_license_name(matcher):
    unknown_notices = [
        "This work is licensed under the Vélmora General Public License, version 3.",
        "Licensed under CC BY 2.5",
    ]
    assert detect_licenses(
        matcher, *unknown_notices, "He lost his driving license under the bridge."
    ) == [[], [], []]
    assert detect_licenses(
        matcher, "The code is provided under the MIT license. You can obtain a copy."
    ) == [["MIT"]]


def test_size_pruning_has_no_false_negatives():
    templates = [
        LicenseTemplate(str(size), " ".join(f"t{size}w{i}" for i in range(size)))
        for size in (4, 9, 20, 35)
    ]
    rng = random.Random(0)
    matcher = LicenseMatcher(templates)
    outcomes = set()
    for i in range(120):
        template = rng.choice(templates)
        words = f"{prose(5, i)} {apply_random_edits(template.text, rng.randrange(4), i)} {prose(5, -i - 1)}".split()
        best_score = max(
            dice(words[a:b], template.text.split())
            for b in range(len(words) + 1)
            for a in range(b - 1)
        )
        (matches,) = matcher.scan(pa.array([" ".join(words)])).to_pylist()
        assert [match["license"] for match in matches] == [template.license] * (
            best_score >= 0.8
        )
        for match in matches:
            assert match["dice"] == dice(
                words[match["first_word"] : match["end_word"]], template.text.split()
            )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_edge_case_rows_have_no_license_and_long_texts_are_fully_scanned(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{prose(50_000, 1)} {FULL_TEXT['MIT']}"),
        (2, "All rights reserved. " * 500),
    ]
    scanned_df = scan_licenses(add_clashing_columns(make_documents_df(spark, rows)))
    expected = [
        *((doc_id, 0, None) for doc_id, _ in EDGE_CASE_ROWS),
        (1, 1, 50_000),
        (2, 500, 0),
    ]
    assert_same_rows(
        scanned_df.selectExpr(
            "doc_id", "size(licenses)", "get(licenses, 0).first_word"
        ),
        expected,
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_detects_notices_in_sample_corpus(spark):
    license_phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by nc",
        "GPL-3.0": "general public license",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    normalized_texts = {
        doc_id: " ".join(re.findall(r"\w+", text.lower()))
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, phrase in license_phrases.items() if phrase in text
            ),
        )
        for doc_id, text in normalized_texts.items()
    ]
    assert {names for _, names in expected} >= set(license_phrases)
    assert_same_rows(
        queries.license_matches(spark, get_input_dir("sf0.01")).select(
            "doc_id", "all_licenses"
        ),
        expected,
    )

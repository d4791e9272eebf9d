"""Tests for URL filtering. All hosts and URLs here are synthetic."""

import re

import pytest

from plantlake.llm import queries
from plantlake.llm.url_filter import (
    UrlRule,
    compute_host_reputations,
    classify_urls,
    with_domain,
)
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import add_clashing_columns, read_input_rows
from tests.support import assert_same_rows, get_input_dir, physical_plan


def make_pages_df(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def make_outcomes_df(spark, host_outcomes):
    rows = [
        (f"http://{host}/{i}", i < bad_count)
        for host, bad_count, total in host_outcomes
        for i in range(total)
    ]
    return create_local_dataframe(spark, rows, "url string, bad boolean")


# Under .test most domains are good and one is bad; under .spam all are bad.
HOST_OUTCOMES = [
    *(
        (f"{subdomain}.good{i}.test", i % 3, 20)
        for i in range(12)
        for subdomain in ("www", "m")
    ),
    *((f"{subdomain}.bad.test", 19, 20) for subdomain in ("www", "m", "blog")),
    *((f"www.shop{i}.spam", 19, 20) for i in range(25)),
    ("www.once.test", 1, 1),
    ("honest.bad.test", 0, 5000),
]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (
            "https://WWW.Example.COM/en/1?a=/b#c",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com" + long_path,
            "m.example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
        ("x://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
        ("http://É.Net/fr/\nx#", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_clashing_columns(make_pages_df(spark, [row[0] for row in expected]))
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, []), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_extracts_domain_and_suffix_from_host(spark):
    expected = [
        ("a.b.site.com", "site.com", "com"),
        ("user@www.site.co.uk.:8080", "site.co.uk", "co.uk"),
        ("taco.uk", "taco.uk", "uk"),
        ("localhost", "localhost", "localhost"),
        ("10.1.2.3:80", "10.1.2.3", ""),
        ("", "", ""),
    ]
    assert_same_rows(
        with_domain(
            create_local_dataframe(spark, [row[:1] for row in expected], "host string")
        ),
        expected,
    )


def test_reputation_is_inherited_and_blocks_only_with_high_confidence(
    spark, no_broadcast
):
    expected = {
        "http://www.bad.test/": "block",
        "http://new.shop3.spam/": "block",
        "http://www.good1.test/": "allow",
        "http://new.good1.test/": "allow",
        "http://www.unheard.test/": "allow",
        "http://www.once.test/": "allow",
        "http://honest.bad.test/": "allow",
        "http://www.bad.test/imprint": "allow",
    }
    rules = [UrlRule("allow", "bad.test", "/imprint")]
    rows_by_url = {
        row.url: row
        for row in classify_urls(
            make_pages_df(spark, expected),
            make_outcomes_df(spark, HOST_OUTCOMES),
            rules,
        ).collect()
    }
    assert {url: row.verdict for url, row in rows_by_url.items()} == expected
    assert all(
        0 <= row.bad_rate_bound < row.bad_rate < 1 for row in rows_by_url.values()
    )


def test_bad_rate_shrinks_towards_domain_and_suffix_priors(spark):
    unlabelled_df = make_pages_df(
        spark, ["http://a.new.spam/", "http://a.new.test/"]
    ).selectExpr("url", "NULL AS bad")
    bad_rates = {
        row.host: row.bad_rate
        for row in compute_host_reputations(
            make_outcomes_df(spark, HOST_OUTCOMES).union(unlabelled_df)
        ).collect()
    }
    assert (
        bad_rates["www.good0.test"]
        < bad_rates["a.new.test"]
        < bad_rates["www.once.test"]
        < bad_rates["a.new.spam"]
    )
    assert bad_rates["a.new.test"] < 0.25 and bad_rates["a.new.spam"] > 0.85
    assert bad_rates["honest.bad.test"] < 0.01


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_outcomes_df(spark, []), queries.URL_RULES
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        classify_urls(
            make_pages_df(spark, []),
            make_outcomes_df(spark, []),
            [UrlRule("deny", "com")],
        )


def test_url_verdicts_match_reference_without_python_udfs(spark):
    def reference_verdict(page_id, url):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        return (
            page_id,
            host,
            path,
            rule and rule.host + rule.path,
            rule and rule.verdict,
        )

    classified_df = queries.url_verdicts(spark, get_input_dir("sf0.01"))
    actual_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        actual_df,
        [
            reference_verdict(*page)
            for page in read_input_rows("pages", "page_id", "url")
        ],
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(classified_df))

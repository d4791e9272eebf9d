"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation uses hierarchical empirical Bayes smoothing: a host with few labelled pages likely
resembles the other hosts in its registered domain, and a domain the others under its suffix. Each
level's bad-page rate is the mean of a beta prior for the level below, with the prior strength
estimated from the data. A host is blocked only if the lower confidence bound on its rate exceeds
the threshold. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from plantlake.llm.beta_prior import posterior_mean, estimate_prior_strength
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import materialize

# Matches the top-level domain, or a common second-level domain under a country code, such as co.uk.
PUBLIC_SUFFIX = r"(?:ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}|[^.]*"

_IP_ADDRESS = r"\A(\d+\.\d+\.\d+\.\d+|\[.*\])\z"
_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"

# Ordered from most specific to most general.
HIERARCHY_LEVELS = ("host", "domain", "suffix")


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """Blocks a host if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence`` level."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffix: str = PUBLIC_SUFFIX


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _AFTER_SCHEME, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _AFTER_SCHEME, 2)


def with_domain(hosts: DataFrame, public_suffix: str = PUBLIC_SUFFIX) -> DataFrame:
    """Add a host's registered ``domain`` and public ``suffix``. An IP address is its own domain and has no suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    suffix = regexp_extract(hostname, rf"(?:\A|\.)({public_suffix})\z", 1)
    domain = regexp_extract(hostname, rf"(?:\A|\.)([^.]*\.(?:{public_suffix}))\z", 1)
    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return hosts.withColumns(
        {
            "domain": when(is_ip_address | (domain == ""), hostname).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
        }
    )


def _pool_evidence(
    groups: DataFrame, strength: float, parent_levels: Sequence[str]
) -> DataFrame:
    """Sum weighted counts per parent, capping each group's effective sample size at ``strength + 1`` trials."""
    weight = (strength + 1) / (col("n") + strength)
    return groups.groupBy(*parent_levels).agg(
        *(coalesce(F.sum(weight * col(c)), lit(0.0)).alias(c) for c in "kn")
    )


def _with_posterior(groups: DataFrame, strength: float) -> DataFrame:
    """Add each group's posterior ``bad_rate`` and ``variance``, propagating the uncertainty in ``prior_rate``."""
    rate = posterior_mean(col("prior_rate"), strength)
    trials = col("n") + strength
    variance = rate * (1 - rate) / (trials + 1) + (strength / trials) ** 2 * col(
        "prior_variance"
    )
    return groups.withColumns({"bad_rate": rate, "variance": variance}).drop(
        "prior_rate", "prior_variance"
    )


def compute_host_reputations(
    pages: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the labelled page count ``n``, ``bad`` page count ``k`` and reputation of each host in ``url``.

    ``bad_rate`` is the posterior mean, and ``bad_rate_bound`` is its lower bound at the policy's
    confidence level, using the normal approximation. A page with a null ``bad`` is unlabelled, and a
    host with only unlabelled pages inherits the reputation of its domain.
    """
    by_host = pages.groupBy(extract_host(col("url")).alias("host"))
    counts = by_host.agg(count_if("bad").alias("k"), count("bad").alias("n"))
    groups = with_domain(counts, policy.public_suffix)
    level_stats = []
    for level in range(1, len(HIERARCHY_LEVELS) + 1):
        groups = materialize(groups)
        strength = estimate_prior_strength(groups, *HIERARCHY_LEVELS[level:])
        level_stats.append((groups, strength))
        groups = _pool_evidence(groups, strength, HIERARCHY_LEVELS[level:])

    # The global rate uses a uniform prior, which has mean 1/2 and strength 2.
    root = _with_posterior(
        groups.withColumns({"prior_rate": lit(0.5), "prior_variance": lit(0.0)}), 2.0
    ).first()
    suffixes, strength = level_stats.pop()
    global_prior = {
        "prior_rate": lit(root["bad_rate"]),
        "prior_variance": lit(root["variance"]),
    }
    posteriors = _with_posterior(suffixes.withColumns(global_prior), strength)
    for parent, (groups, strength) in zip(
        reversed(HIERARCHY_LEVELS), reversed(level_stats)
    ):
        priors = posteriors.selectExpr(
            parent, "bad_rate AS prior_rate", "variance AS prior_variance"
        )
        posteriors = materialize(
            _with_posterior(join_dimension(groups, priors, [parent]), strength)
        )
    lower_bound = col("bad_rate") - NormalDist().inv_cdf(policy.confidence) * sqrt(
        "variance"
    )
    return posteriors.select(
        *HIERARCHY_LEVELS,
        "k",
        "n",
        "bad_rate",
        greatest(lower_bound, lit(0.0)).alias("bad_rate_bound"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``. Ties go to the first."""
    candidates = [lit(None).cast("struct<name string, verdict string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is 'allow' or 'block', not {verdict!r}")
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        candidates.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*candidates)


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``bad_rate``, ``bad_rate_bound``, ``rule`` and ``verdict`` for each ``url``.

    ``labels`` holds labelled pages as ``url`` and ``bad``. The rules are inlined into the query plan,
    so they should be a small, manually maintained list.

    A URL that is null or lacks ``://`` gets an empty host and path, and the empty host is scored like
    any other. Each row of ``pages`` yields one output row, including duplicates. Duplicate labels are
    counted each time and null labels are ignored. Without labels, only rules can block a URL.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    reputations = compute_host_reputations(
        unlabelled.union(labels.select("url", col("bad").cast("boolean"))), policy
    )
    url_parts = {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    parsed = pages.drop("bad_rate", "bad_rate_bound").withColumns(url_parts)
    scored = join_dimension(
        parsed,
        reputations.select("host", "bad_rate", "bad_rate_bound"),
        ["host"],
        "left",
    )
    rule = _match_longest_rule(rules)
    reputation_verdict = when(
        col("bad_rate_bound") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )

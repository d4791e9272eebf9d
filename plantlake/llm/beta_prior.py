"""Empirical Bayes estimation of beta priors for the failure rates of groups, such as hosts.

Each group has ``k`` failures in ``n`` trials, and a true rate drawn from a beta distribution.
The prior is parameterized by its mean and its *strength* (effective sample size).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0

# Fallback when the strength can't be estimated because no two comparable groups have at least two trials each.
DEFAULT_STRENGTH = 10.0


def _group_weight() -> Column:
    """Return a group's weight in the estimates. It saturates so that one large group can't dominate the prior."""
    return col("n") / (col("n") + DEFAULT_STRENGTH)


def estimate_prior_mean(groups: DataFrame) -> float:
    """Return the weighted mean of ``k / n`` across groups, or 0 if there are no trials."""
    mean = F.sum(_group_weight() * col("k") / col("n")) / F.sum(_group_weight())
    return groups.filter("n > 0").agg(coalesce(mean, lit(0.0))).first()[0]


def estimate_prior_strength(groups: DataFrame, *parent_columns: str) -> float:
    """Estimate the prior strength by the method of moments, comparing groups with the same ``parent_columns``.

    Two trials from the same group both fail with probability ``mean**2 + variance``, and two trials from
    different groups with probability ``mean**2``. A beta distribution's variance is
    ``mean * (1 - mean) / (strength + 1)``.
    """
    k = col("k")
    n = col("n")
    weight = _group_weight()
    moments = (
        groups.filter("n >= 2")
        .groupBy(*parent_columns)
        .agg(
            count("*").alias("groups"),
            (F.sum(weight * k / n) / F.sum(weight)).alias("mean"),
            (F.sum(weight * k / n * (k - 1) / (n - 1)) / F.sum(weight)).alias("within"),
            try_divide(
                F.sum(weight * k / n) ** 2 - F.sum((weight * k / n) ** 2),
                F.sum(weight) ** 2 - F.sum(weight**2),
            ).alias("across"),
            (F.sum(weight) - F.sum(weight**2) / F.sum(weight)).alias("evidence"),
        )
        .filter("groups >= 2")
    )
    pooled = moments.selectExpr(
        "sum(evidence * (mean - across))", "sum(evidence * (within - across))"
    )
    total_variance, between_group_variance = pooled.first()
    if total_variance is None:
        return DEFAULT_STRENGTH
    if between_group_variance * (MAX_STRENGTH + 1) <= max(total_variance, 1e-9):
        return MAX_STRENGTH
    return max(total_variance / between_group_variance - 1, MIN_STRENGTH)


def posterior_mean(prior_mean: Column | float, prior_strength: float) -> Column:
    """Return a group's failure rate, shrunk towards the prior mean."""
    return (col("k") + prior_strength * prior_mean) / (col("n") + prior_strength)

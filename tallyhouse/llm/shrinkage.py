"""Empirical Bayes shrinkage of per-group failure rates using beta priors.

Input tables have ``trials`` and ``failures`` for each group. A beta prior is parameterized by its
mean and its *strength*, the effective sample size in trials.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the fitted strength. The minimum stops a single page from getting its host blocked. The
# maximum lets a host with a few hundred pages outweigh the prior, even among identical siblings.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0


def fit_prior_strength(groups: DataFrame, parent_cols: Sequence[str] = ()) -> float:
    """Estimate the prior strength from the variance in rates among sibling groups.

    Siblings share the same values in ``parent_cols``. Uses the ANOVA estimator of the beta-binomial
    intraclass correlation, which is 1 / (1 + strength). Returns ``MIN_STRENGTH`` if there are too
    few groups or trials for an estimate.
    """
    anova = (
        groups.filter("trials > 0")
        .selectExpr(*parent_cols, "double(trials) AS n", "double(failures) AS k")
        .groupBy(*parent_cols)
        .agg(
            F.expr("sum(k * k / n) - pow(sum(k), 2) / sum(n) AS between_squares"),
            F.expr("count(*) - 1 AS between_freedom"),
            F.expr("sum(k * (n - k) / n) AS within_squares"),
            F.expr("sum(n - 1) AS within_freedom"),
            F.expr("sum(n) - sum(n * n) / sum(n) AS sizes"),
        )
        .drop(*parent_cols)
    )
    totals = anova.agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in anova.columns)
    ).first()
    if totals.between_freedom < 1 or totals.within_freedom < 1:
        return MIN_STRENGTH
    within_var = totals.within_squares / totals.within_freedom
    between_var = (
        totals.between_squares - within_var * totals.between_freedom
    ) / totals.sizes
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def pool_sibling_counts(
    groups: DataFrame, strength: float, parent_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sibling groups into effective ``trials`` and ``failures`` for their shared mean.

    Trials within a group are correlated, so its effective sample size is at most 1 + ``strength``.
    This prevents one very large bad host from dominating the estimates for its siblings.
    """
    weight = (1 + strength) / (F.col("trials") + strength)
    return groups.groupBy(*parent_cols).agg(
        *(
            F.zeroifnull(F.sum(F.col(name) * weight)).alias(name)
            for name in ("trials", "failures")
        )
    )


def overall_rate(groups: DataFrame, strength: float) -> float:
    """Return the pooled failure rate under a uniform prior, or 0.5 if there are no trials."""
    trials, failures = pool_sibling_counts(groups, strength).first()
    return (failures + 1) / (trials + 2)


def posterior_mean(prior_mean: Column | float, strength: float) -> Column:
    """Return a group's failure rate, shrunk towards ``prior_mean``."""
    return (F.col("failures") + F.lit(prior_mean) * strength) / (
        F.col("trials") + strength
    )

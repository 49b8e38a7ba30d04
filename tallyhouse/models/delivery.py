"""Model the drivers of delivery time and of customer satisfaction (NPS).

Both models exclude delivery time outliers, most of which are sentinel values such as 777.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.statistics import has_variance
from tallyhouse.operators.additive_effects import fit_additive_effects
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.operators.repair import Fences

PREDICTORS = (
    "delivery_days",
    "unit_price",
    "shipping_cost",
    "stock",
    "review_age_days",
)

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def delivery_effect_split(facts: DataFrame, delivery_fences: Fences) -> DataFrame:
    """Estimate delivery time by city and by warehouse, each adjusted for the other factor."""
    deliveries = facts.dropna(subset=["warehouse", "delivery_days"]).filter(
        ~delivery_fences.is_outlier("delivery_days")
    )
    effects = fit_additive_effects(deliveries, ("city", "warehouse"), "delivery_days")
    return effects.toDF("factor", "label", "sale_count", "mean_days", "adjusted_days")


def nps_regression(facts: DataFrame, delivery_fences: Fences) -> DataFrame:
    """Regress NPS on the predictors using ordinary least squares, in a single scan.

    The coefficients are null if there is no unique solution.
    """
    columns = [*PREDICTORS, "nps"]
    complete_cases = facts.dropna(subset=columns).filter(
        ~delivery_fences.is_outlier("delivery_days")
    )
    pairs = combinations_with_replacement(columns, 2)
    # This uses 97 aggregation buffer fields; Spark disables whole-stage codegen above 100.
    row_count, variance_flags, sums, covariances = complete_cases.agg(
        F.count("*"),
        F.array(*(has_variance(F.col(name)) for name in columns)),
        F.array(*map(F.sum, columns)),
        F.array(*(F.var_pop(x) if x == y else F.covar_pop(x, y) for x, y in pairs)),
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if row_count > len(PREDICTORS) and all(variance_flags[:-1]):
        means = np.array(sums) / row_count
        upper_indices = np.triu_indices(len(columns))
        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        slopes = _solve_ols_slopes(covariance)
        if slopes is not None:
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
            r_squared = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if variance_flags[-1]
                else None
            )

    terms = zip(["intercept", *PREDICTORS], coefficients, strict=True)
    return create_local_frame(
        facts.sparkSession,
        [(term, coefficient, row_count, r_squared) for term, coefficient in terms],
        "term string, coefficient double, row_count bigint, r_squared double",
    )


def _solve_ols_slopes(covariance: np.ndarray) -> np.ndarray | None:
    """Solve the normal equations on standardised predictors; the target is the last variable."""
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    return np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale

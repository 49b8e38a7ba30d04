"""Statistical aggregates that return null when undefined, rather than NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variance(value: Column) -> Column:
    """Check whether a group's values differ. A constant's computed variance can be just above 0."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant."""
    is_defined = has_variance(F.when(y.isNotNull(), x)) & has_variance(
        F.when(x.isNotNull(), y)
    )
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(is_defined, F.try_divide(F.regr_sxy(y, x), denominator))


def sample_skewness(value: Column) -> Column:
    """Compute the adjusted sample skewness: null for fewer than three values, 0 for a constant."""
    count = F.count(value).cast("double")
    adjusted = F.skewness(value) * F.try_divide(F.sqrt(count * (count - 1)), count - 2)
    return F.when(count >= 3, F.when(has_variance(value), adjusted).otherwise(0.0))

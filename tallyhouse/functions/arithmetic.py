"""Decimal-exact arithmetic on doubles.

Whether a product is unprofitable must not depend on floating-point rounding or summation order:
``0.1 + 0.2 - 0.3`` must be 0. Amounts are therefore summed as integer micros (millionths), which a
double represents exactly up to about nine billion units. Beyond that, or with more than six decimal
places, the expressions fall back to ordinary floating point. Unlike ``DecimalType``, they never
overflow or truncate digits, and aggregation stays on primitive types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1e6


def to_micros(amount: Column | str) -> Column:
    """Convert ``amount`` to micros. The result is integral for up to six decimal places."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    scaled = amount * MICROS
    rounded = F.rint(scaled)
    return F.when(rounded / MICROS == amount, rounded).otherwise(scaled)


def lerp(start: Column, end: Column, fraction: Column | float) -> Column:
    """Interpolate linearly from ``start`` to ``end``; a fraction outside [0, 1] extrapolates."""
    start_micros = to_micros(start)
    interpolated = (start_micros + (to_micros(end) - start_micros) * fraction) / MICROS
    return F.when(start == end, start).otherwise(interpolated)


def exact_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(to_micros(amount)), F.lit(0.0)) / MICROS


def exact_mean(amount: Column | str) -> Column:
    """Average the non-null amounts, returning null if there are none."""
    return F.try_divide(F.sum(to_micros(amount)), F.count(amount) * MICROS)


def sum_or_zero(count: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def clamp(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp ``value`` to the given bounds. Unlike ``greatest``, this preserves nulls."""
    clamped = value
    if upper is not None:
        clamped = F.when(value > upper, float(upper)).otherwise(clamped)
    if lower is not None:
        clamped = F.when(value < lower, float(lower)).otherwise(clamped)
    return clamped


def null_if_out_of_range(value: Column, lower: float, upper: float) -> Column:
    """Return ``value`` if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(lower, upper), value)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps the row."""
    return F.coalesce(condition, F.lit(False))

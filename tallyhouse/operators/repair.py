"""Median imputation and IQR outlier rules. Statistics are computed once and applied as literals."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import is_true, null_if_out_of_range
from tallyhouse.operators.quantiles import Quantiles, column_quantiles

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Median:
    """A column's median (``None`` if it has no values) and its non-null count."""

    value: float | None
    basis_count: int


@dataclass(frozen=True)
class Fences:
    """Tukey fences for outlier detection. Unbounded if the column has no values."""

    lower: float = -math.inf
    upper: float = math.inf

    def is_outlier(self, column: str) -> Column:
        """Flag values strictly outside the fences; false for boundary values and nulls."""
        return is_true(~F.col(column).between(self.lower, self.upper))

    def blank_outliers(self, df: DataFrame, column: str) -> DataFrame:
        """Replace outliers in ``column`` with null."""
        return df.withColumn(
            column, null_if_out_of_range(F.col(column), self.lower, self.upper)
        )


def measure_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute the exact median of each column."""
    quantiles = column_quantiles(df, columns, [0.5])
    return {
        column: _median_from_quantiles(column, quantiles[column]) for column in columns
    }


def measure_fences(df: DataFrame, column: str) -> Fences:
    """Compute a column's fences in exact arithmetic, so boundary values are not flagged."""
    return _fences_from_quantiles(
        column, column_quantiles(df, [column], [0.25, 0.75])[column]
    )


def measure_fences_and_medians(
    df: DataFrame, outlier_col: str, median_cols: Sequence[str]
) -> tuple[Fences, dict[str, Median]]:
    """Compute fences for ``outlier_col`` and medians for ``median_cols`` in shared scans."""
    quantiles = column_quantiles(df, [outlier_col, *median_cols], [0.25, 0.5, 0.75])
    return _fences_from_quantiles(outlier_col, quantiles[outlier_col]), {
        name: _median_from_quantiles(name, quantiles[name]) for name in median_cols
    }


def impute_medians(df: DataFrame, medians: Mapping[str, Median]) -> DataFrame:
    """Fill nulls in each column of ``medians`` with its median, if one exists."""
    fills = {
        name: median.value
        for name, median in medians.items()
        if median.value is not None
    }
    return df.withColumns(
        {name: F.coalesce(name, F.lit(fill)) for name, fill in fills.items()}
    )


def _median_from_quantiles(column: str, quantiles: Quantiles) -> Median:
    median = Median(float(quantiles.at[0.5]) if quantiles.at else None, quantiles.count)
    log.info("Measured %s for %s", median, column)
    return median


def _fences_from_quantiles(column: str, quantiles: Quantiles) -> Fences:
    if not quantiles.at:
        return Fences()
    margin = Fraction(IQR_MULTIPLIER) * (quantiles.at[0.75] - quantiles.at[0.25])
    fences = Fences(
        float(quantiles.at[0.25] - margin), float(quantiles.at[0.75] + margin)
    )
    log.info("Measured %s for %s", fences, column)
    return fences

"""Top-down monthly demand forecasting by category and warehouse.

Individual series are too noisy to estimate seasonality, but their total is not. Trend and annual
seasonality are fitted to the total, which is then allocated to each series by its recent share.
"""

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns, explode_records
from tallyhouse.runtime import materialize

SERIES_KEYS = ("category", "warehouse")

# Half-life in months of the recency weights, used for both the model fit and the series shares.
HALF_LIFE = 18

# Huber threshold: relative errors up to this size are treated as noise and get squared loss.
_TYPICAL_RESIDUAL = 0.05
_IRLS_ITERATIONS = 25


@dataclass(frozen=True)
class ForecastLimits:
    """Minimum history required to fit trend and seasonality, and bounds on the forecast.

    Forecasts are clipped to within a factor of ``max_swing`` of the lowest and highest months seen.
    """

    months_for_growth: int = 4
    months_for_season: int = 13
    max_swing: float = 2.0


DEFAULT_FORECAST_LIMITS = ForecastLimits()


def demand_forecast(
    facts: DataFrame,
    first_month: date,
    horizon: int = 3,
    limits: ForecastLimits = DEFAULT_FORECAST_LIMITS,
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, using only earlier sales.

    Each row also includes actual units sold and, as a baseline, units in the last month of history.
    """
    start = first_month.year * 12 + first_month.month - 1
    target_months = range(start, start + horizon)
    monthly_units = materialize(
        facts.dropna(subset=["warehouse", "sale_date", "quantity"])
        .groupBy(
            *SERIES_KEYS, F.expr("year(sale_date) * 12 + month(sale_date) - 1 AS month")
        )
        .agg(F.sum("quantity").alias("units"))
    )
    history = dict(
        monthly_units.filter(f"month < {start}").groupBy("month").sum("units").collect()
    )
    predicted_totals = forecast_totals(history, target_months, limits)

    latest = max(history, default=start)
    recency_weight = F.when(
        F.col("month") < start, F.pow(0.5, (latest - F.col("month")) / HALF_LIFE)
    )
    weighted_total = sum(
        units * 0.5 ** ((latest - m) / HALF_LIFE) for m, units in history.items()
    )
    month_units_sql = "sum(if(month = {}, units, 0))"
    series = monthly_units.groupBy(*SERIES_KEYS).agg(
        *alias_columns(
            share=F.try_divide(
                F.sum(recency_weight * F.col("units")), F.lit(weighted_total)
            ),
            baseline_units=F.expr(month_units_sql.format(start - 1)),
            actual=F.array(
                *(F.expr(month_units_sql.format(month)) for month in target_months)
            ),
        )
    )
    forecasts = (
        {
            "sale_month": f"{month // 12:04d}-{month % 12 + 1:02d}",
            "actual_units": F.col("actual")[step],
            "baseline_units": F.col("baseline_units"),
            "forecast_units": F.col("share") * predicted_totals[step],
        }
        for step, month in enumerate(target_months)
    )
    return series.filter("share IS NOT NULL").select(
        *SERIES_KEYS, explode_records(forecasts)
    )


def forecast_totals(
    history: Mapping[int, int],
    target_months: Sequence[int],
    limits: ForecastLimits = DEFAULT_FORECAST_LIMITS,
) -> list[float]:
    """Extrapolate positive monthly totals to the target months; months are indexed from year 0.

    Log units per day are modelled as a linear trend plus an annual harmonic. Old and low-volume
    months are downweighted, and the fit uses Huber loss, so it is robust to a few sales with a
    mistyped year or to a single outlier month.
    """
    if not history:
        return [0.0] * len(target_months)
    months, units = np.array(sorted(history.items())).T
    use_seasonality = len(months) >= limits.months_for_season
    num_terms = (
        4 if use_seasonality else 2 if len(months) >= limits.months_for_growth else 1
    )

    def build_design_matrix(month_indices: np.ndarray) -> np.ndarray:
        angle = month_indices * (2 * np.pi / 12)
        columns = [
            np.ones(len(month_indices)),
            month_indices - months[-1],
            np.sin(angle),
            np.cos(angle),
        ]
        return np.column_stack(columns[:num_terms])

    def days_in_month(month_indices: np.ndarray) -> np.ndarray:
        return np.array(
            [
                calendar.monthrange(m // 12, m % 12 + 1)[1]
                for m in month_indices.tolist()
            ]
        )

    log_rate = np.log(units / days_in_month(months))
    weights = np.minimum(units, np.median(units[-12:])) * 0.5 ** (
        (months[-1] - months) / HALF_LIFE
    )
    coefficients = _fit_huber(build_design_matrix(months), log_rate, weights)

    future_months = np.array(target_months)
    log_margin = np.log(limits.max_swing)
    clipped_log_rate = np.clip(
        build_design_matrix(future_months) @ coefficients,
        log_rate.min() - log_margin,
        log_rate.max() + log_margin,
    )
    return (np.exp(clipped_log_rate) * days_in_month(future_months)).tolist()


def _fit_huber(
    design_matrix: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a Huber regression using iteratively reweighted least squares (IRLS)."""
    abs_residuals = np.zeros(len(target))
    for _ in range(_IRLS_ITERATIONS):
        sqrt_weights = np.sqrt(weights / np.maximum(abs_residuals, _TYPICAL_RESIDUAL))
        coefficients = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], target * sqrt_weights
        )[0]
        abs_residuals = np.abs(target - design_matrix @ coefficients)
    return coefficients

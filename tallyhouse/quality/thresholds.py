"""Statistics used in cleaning: IQR fences, outliers and imputation medians."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import feedback, inventory, sales
from tallyhouse.functions.arithmetic import lerp
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import (
    prepend_literals,
    alias_columns,
    union_all,
    explode_records,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.quantiles import grouped_quantiles, value_counts
from tallyhouse.operators.repair import IQR_MULTIPLIER, Median, measure_fences
from tallyhouse.runtime import run_concurrently, materialize
from tallyhouse.sources.schemas import SEQUENCE
from tallyhouse.sources.tables import Tables

# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 2_000


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the values of a typed column that fall outside its IQR fences."""
    fences = measure_fences(df, column)
    outliers_df = df.filter(fences.is_outlier(column)).select(
        SEQUENCE,
        *alias_columns(
            amount=F.col(column).cast("double"),
            side=F.when(F.col(column) < fences.lower, "low").otherwise("high"),
            lower_fence=F.lit(fences.lower),
            upper_fence=F.lit(fences.upper),
        ),
    )
    return prepend_literals(outliers_df, column_name=column)


def iqr_outliers(raw: Tables) -> DataFrame:
    """Return unit cost and delivery time outliers across all raw rows."""
    return union_all(
        run_concurrently(
            raw.sales.sparkSession,
            lambda: find_outliers(inventory.standardise(raw.inventory), "unit_cost"),
            lambda: find_outliers(sales.typed(raw.sales), "delivery_days"),
        )
    )


def imputation_values(raw: Tables, as_of: date) -> DataFrame:
    """Return each imputation median with its sample size and the number of values it fills."""
    inventory_df = inventory.standardise(raw.inventory)
    sales_df = sales.kept(raw.sales, as_of)
    feedback_df = feedback.first_responses(raw.feedback)
    (cost_stats, supply_medians), shipping_medians, feedback_medians = run_concurrently(
        sales_df.sparkSession,
        lambda: inventory.measure(inventory_df),
        lambda: sales.measure(sales_df),
        lambda: feedback.measure(feedback_df),
    )

    def summarise_imputation(df: DataFrame, medians: dict[str, Median]) -> DataFrame:
        records = (
            {
                "column_name": name,
                "basis_count": F.lit(median.basis_count).cast("bigint"),
                "fill_value": F.lit(median.value).cast("double"),
                "filled_count": F.expr(f"count(*) - {median.basis_count}"),
            }
            for name, median in medians.items()
        )
        return df.agg(explode_records(records))

    return union_all(
        [
            summarise_imputation(
                inventory_df, {**supply_medians, "unit_cost": cost_stats.median}
            ),
            summarise_imputation(sales_df, shipping_medians),
            summarise_imputation(feedback_df, feedback_medians),
        ]
    )


def approx_cleaning_thresholds(raw: Tables) -> DataFrame:
    """Estimate raw numeric columns' quartiles and IQR fences in one scan with fixed-size sketches."""

    def approx_quartiles(name: str) -> Column:
        return F.percentile_approx(
            F.col(name).cast("double"), [0.25, 0.5, 0.75], QUARTILE_ACCURACY
        )

    def summarise_columns(df: DataFrame, *columns: str) -> DataFrame:
        records = (
            {
                "column_name": name,
                "value_count": F.count(name),
                "at": approx_quartiles(name),
            }
            for name in columns
        )
        return df.agg(explode_records(records))

    summary_df = union_all(
        [
            summarise_columns(
                inventory.standardise(raw.inventory), "stock", "unit_cost"
            ),
            summarise_columns(
                sales.typed(raw.sales), "unit_price", "shipping_cost", "delivery_days"
            ),
            summarise_columns(
                feedback.typed(raw.feedback), "product_rating", "age", "nps"
            ),
        ]
    )
    quartiles_df = summary_df.selectExpr(
        "* EXCEPT (at)", "at[0] AS q1", "at[1] AS q2", "at[2] AS q3"
    )
    return quartiles_df.withColumns(_fence_columns("q1", "q3"))


def iterative_cost_trim(inventory_df: DataFrame) -> DataFrame:
    """Iteratively trim unit cost outliers in each category until none remain.

    The loop operates on counts of distinct costs. Converged categories drop out, and each iteration
    removes at least one cost from every other category, so no iteration limit is needed.
    """
    cost_counts = value_counts(inventory_df, ["category"], "unit_cost")
    initial_counts = cost_counts.groupBy("category").agg(
        F.expr("sum(weight) AS initial_count")
    )
    probabilities = {
        "lowest": 0,
        "q1": 0.25,
        "median_cost": 0.5,
        "q3": 0.75,
        "highest": 1,
    }
    is_converged = "lowest >= lower_fence AND highest <= upper_fence"

    converged_dfs = []
    while True:
        bounds_df = grouped_quantiles(cost_counts, ["category"], probabilities)
        bounds_df = materialize(bounds_df.withColumns(_fence_columns("q1", "q3")))
        converged_dfs.append(
            bounds_df.filter(is_converged).withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        pending_df = bounds_df.filter(f"NOT ({is_converged})")
        if not (pending_count := pending_df.count()):
            break
        inliers_df = cost_counts.join(
            broadcast_if_small(pending_df, pending_count), "category"
        ).filter("value BETWEEN lower_fence AND upper_fence")
        cost_counts = materialize(inliers_df.selectExpr(*cost_counts.columns))

    return (
        union_all(converged_dfs)
        .join(initial_counts, "category")
        .selectExpr(
            "category",
            "rounds",
            "value_count AS kept_count",
            "initial_count - value_count AS removed_count",
            "lower_fence",
            "upper_fence",
            "median_cost",
        )
    )


@built_once
def _fence_columns(first_quartile: str, third_quartile: str) -> dict[str, Column]:
    q1 = F.col(first_quartile)
    q3 = F.col(third_quartile)
    return {
        "lower_fence": lerp(q1, q3, -IQR_MULTIPLIER),
        "upper_fence": lerp(q3, q1, -IQR_MULTIPLIER),
    }

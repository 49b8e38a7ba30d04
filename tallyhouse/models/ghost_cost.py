"""Estimate unit costs of unlisted (ghost) SKUs from the prices and known costs of listed SKUs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import inventory, sales
from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.models.holdout import IS_HOLDOUT
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.repair import measure_fences
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import SEQUENCE

# Below this log-price variance the slope is unreliable, so cost is assumed proportional to price.
_MIN_PRICE_VARIANCE = 1e-3


def ghost_margin_estimate(
    clean_sales: DataFrame, listings: DataFrame, trim_markups: bool = True
) -> DataFrame:
    """Estimate cost and margin for ghost SKUs, and for listed holdout SKUs for evaluation.

    ``listings`` must be standardised but not repaired, so the model trains only on recorded costs.
    ``trim_markups`` excludes markup outliers from the fit; most are caused by mistyped costs.
    """
    complete_sales = clean_sales.dropna(subset=["sku_id", "quantity", "shipping_cost"])
    sales_by_sku = (
        complete_sales.filter("unit_price > 0")
        .groupBy("sku_id")
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                revenue=exact_sum(sales.revenue()),
                shipping_cost=exact_sum("shipping_cost"),
                log_price=F.avg(F.ln("unit_price")),
            )
        )
    )
    role_sql = f"""
        CASE WHEN {SEQUENCE} IS NULL THEN 'ghost'
             WHEN known_cost IS NOT NULL THEN if({IS_HOLDOUT}, 'holdout', 'train') END
    """
    skus = materialize(
        sales_by_sku.join(_known_costs(listings), "sku_id", "left").withColumn(
            "sku_role", F.expr(role_sql)
        )
    )
    return (
        skus.filter("sku_role IN ('ghost', 'holdout')")
        .withColumn(
            "estimated_cost",
            _fit_cost_model(skus.filter("sku_role = 'train'"), trim_markups),
        )
        .selectExpr(
            "sku_id",
            "sku_role",
            "units",
            "revenue",
            "shipping_cost",
            "known_cost",
            "estimated_cost",
            "revenue - units * estimated_cost - shipping_cost AS estimated_margin",
        )
    )


def _known_costs(listings: DataFrame) -> DataFrame:
    """Return each SKU's first listing, with a null cost if missing or flagged as an exception."""
    is_exception = inventory.is_cost_exception(measure_fences(listings, "unit_cost"))
    known_cost = F.when(~is_exception, F.col("unit_cost")).alias("known_cost")
    return keep_first(
        listings.select("sku_id", SEQUENCE, known_cost), "sku_id", SEQUENCE
    )


def _fit_cost_model(train_df: DataFrame, trim_markups: bool) -> Column:
    """Regress log cost on mean log price and return an expression for the predicted cost."""
    if trim_markups:
        with_markup = train_df.selectExpr(
            "*", "round(log_price - ln(known_cost), 3) AS markup"
        )
        train_df = with_markup.filter(
            ~measure_fences(with_markup, "markup").is_outlier("markup")
        )
    mean_log_price, mean_log_cost, variance, covariance = train_df.selectExpr(
        "avg(log_price)",
        "avg(ln(known_cost))",
        "var_pop(log_price)",
        "covar_pop(log_price, ln(known_cost))",
    ).first()
    if mean_log_cost is None:
        return F.lit(None).cast("double")
    slope = covariance / variance if variance > _MIN_PRICE_VARIANCE else 1.0
    return F.exp(mean_log_cost + slope * (F.col("log_price") - mean_log_price))

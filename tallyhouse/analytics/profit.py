"""Analyse losses by product, channel and cause. A zero margin never counts as a loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.analytics.facts import Keys, count_of, roll_up, summarise, total, totals
from tallyhouse.functions.arithmetic import MICROS, to_micros, percentage
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import grouped_quantiles, value_counts
from tallyhouse.operators.ranking import rank_all, top_rows
from tallyhouse.runtime import materialize

LOWEST_MARGIN_ORDER = ("margin", "sku_id")
IS_ONLINE = f"channel = '{rules.ONLINE_CHANNEL}'"

# Approximate margin percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def sku_margin(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Aggregate margin and revenue for every SKU sold. Unlisted SKUs have a margin of 0."""
    return summarise(facts, [*within, "sku_id"], **totals("margin", "revenue"))


def channel_profit(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Aggregate revenue and margin by channel, without normalising channel names."""
    return summarise(facts, [*within, "channel"], **totals("revenue", "margin"))


def unprofitable_skus(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Return margin, revenue and units for all SKUs with a negative total margin."""
    skus = summarise(
        facts,
        [*within, "sku_id"],
        **totals("margin", "revenue"),
        units=count_of("units"),
    )
    return skus.filter("margin < 0")


def loss_making_skus(facts: DataFrame, within: Keys = (), count: int = 15) -> DataFrame:
    """Return the SKUs with the largest net loss."""
    return top_rows(
        unprofitable_skus(facts, within).drop("units"),
        LOWEST_MARGIN_ORDER,
        count,
        within,
    )


def online_loss_skus(facts: DataFrame, within: Keys = (), count: int = 10) -> DataFrame:
    """Return the SKUs with the largest net loss in the Online channel."""
    return top_rows(
        unprofitable_skus(facts.filter(IS_ONLINE), within),
        LOWEST_MARGIN_ORDER,
        count,
        within,
    )


def worst_sku_detail(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return the SKUs with the largest net loss, with units sold to compare loss against volume."""
    return top_rows(unprofitable_skus(facts), LOWEST_MARGIN_ORDER, count)


def lowest_margin_skus(
    facts: DataFrame, within: Keys = (), count: int = 5
) -> DataFrame:
    """Return the SKUs with the lowest margin, negative or not, rounded to two decimal places."""
    bottom_skus = top_rows(
        sku_margin(facts, within), LOWEST_MARGIN_ORDER, count, within
    )
    return bottom_skus.selectExpr(
        "sort_order", *within, "sku_id", "bround(margin, 2) AS margin"
    )


def loss_exposure(facts: DataFrame) -> DataFrame:
    """Count loss-making sales and sum their losses by channel, with a grand total row."""
    channel_losses = roll_up(
        facts.filter("margin < 0"), ["channel"], of=["sales", "margin"]
    )
    # A placeholder row ensures the total row is returned even when there are no loss-making sales.
    placeholder = facts.sparkSession.sql("SELECT string(NULL) AS channel")
    return (
        channel_losses.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", "explode(array(false, true)) AS is_total")
        .filter("is_total OR channel IS NOT NULL")
        .groupBy("is_total", F.expr("if(is_total, NULL, channel) AS channel"))
        .agg(*alias_columns(sale_count=count_of("sales"), loss=total("margin")))
    )


def loss_causes(facts: DataFrame) -> DataFrame:
    """Break down loss-making sales by cause: no price, a price below cost, or shipping."""
    cause = (
        F.when(F.col("unit_price") <= 0, "no_price")
        .when(F.col("unit_price") < F.col("unit_cost"), "below_cost")
        .otherwise("shipping")
    )
    return (
        facts.filter("margin < 0")
        .groupBy("category", "channel", cause.alias("cause"))
        .agg(
            *alias_columns(
                sale_count=count_of("sales"),
                loss=total("margin"),
                **totals("shipping_cost"),
            )
        )
    )


def loss_concentration(facts: DataFrame) -> DataFrame:
    """Rank all unprofitable SKUs with their cumulative share of the total loss."""
    losses = unprofitable_skus(facts).select(
        "sku_id", "margin", to_micros("margin").alias("loss")
    )
    return rank_all(losses, LOWEST_MARGIN_ORDER, accumulate=["loss"]).select(
        "sort_order",
        "sku_id",
        "margin",
        (F.col("loss_running") / MICROS).alias("cumulative_loss"),
        percentage("loss_running", "loss_total").alias("cumulative_pct"),
    )


def online_price_floor(facts: DataFrame) -> DataFrame:
    """Compute the break-even unit price (goods plus shipping) for each SKU unprofitable Online."""
    return unprofitable_skus(
        facts.filter(f"{IS_ONLINE} AND margin IS NOT NULL")
    ).selectExpr(
        "sku_id",
        "units",
        "margin",
        "try_divide(revenue, units) AS mean_price",
        "try_divide(revenue - margin, units) AS floor_price",
        "100 * try_divide(-margin, revenue) AS raise_pct",
    )


def discount_losses(
    truth: DataFrame, below_pct: int = rules.DISCOUNTED_BELOW_PCT
) -> DataFrame:
    """Compute the revenue lost to discounts, by SKU and channel.

    A sale is discounted if it is priced below ``below_pct`` percent of its SKU's median price. Only
    sales with a non-null margin and a positive price are considered. ``discount`` is the extra
    revenue the discounted sales would have earned at the median price, and ``turned_to_loss``
    counts the loss-making ones that would have at least broken even at that price.
    """
    priced_sales = materialize(
        truth.filter(
            "sku_id IS NOT NULL AND margin IS NOT NULL AND unit_price > 0"
        ).select("sale_seq", "sku_id", "channel", "quantity", "unit_price", "margin")
    )
    price_counts = value_counts(priced_sales, ["sku_id"], "unit_price")
    median_prices = materialize(
        grouped_quantiles(price_counts, ["sku_id"], {"usual_price": 0.5})
    )

    is_discounted = 100 * to_micros("unit_price") < below_pct * to_micros("usual_price")
    discount = F.col("quantity") * (to_micros("usual_price") - to_micros("unit_price"))
    margin = to_micros("margin")
    return (
        lookup_join(priced_sales, median_prices, "sku_id", row_id="sale_seq")
        .groupBy("sku_id", "channel", "usual_price")
        .agg(
            *alias_columns(
                sale_count=F.count("*"),
                discounted_sales=F.count_if(is_discounted),
                discount=F.sum(F.when(is_discounted, discount)) / MICROS,
                margin=F.sum(F.when(is_discounted, margin)) / MICROS,
                turned_to_loss=F.count_if(
                    is_discounted & (margin < 0) & (margin + discount >= 0)
                ),
            )
        )
        .filter("discounted_sales > 0")
    )


def approx_margin_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of per-sale margin by category and channel."""
    percentiles = summarise(
        facts.filter("margin IS NOT NULL"),
        ["category", "channel"],
        sale_count=count_of("sales"),
        at=F.expr(
            f"percentile_approx(margin, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY})"
        ),
    )
    return percentiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95"
    )

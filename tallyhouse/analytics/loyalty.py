"""Identify categories and products with high stock and low customer satisfaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import (
    Keys,
    count_of,
    mean,
    means,
    summarise,
    partial_agg_sums,
    ticket_rate,
    totals,
)
from tallyhouse.functions.arithmetic import is_true
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import grouped_quantiles, value_counts
from tallyhouse.operators.ranking import rank_labels
from tallyhouse.runtime import run_concurrently, materialize
from tallyhouse.sources.schemas import SEQUENCE


def category_loyalty(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Rank categories by ascending NPS, with sales-weighted mean stock and total margin."""
    categories = summarise(
        facts,
        [*within, "category"],
        **means("stock", "nps"),
        ticket_rate=ticket_rate(),
        **totals("margin"),
    )
    return rank_labels(categories, [F.asc_nulls_last("nps"), "category"], within)


def category_ratings(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Average product and logistics ratings by category; a sale with many responses counts once."""
    return summarise(
        facts, [*within, "category"], **means("product_rating", "logistics_rating")
    )


def stock_threshold(facts: DataFrame) -> DataFrame:
    """Compute the high-stock threshold: the median of the per-category mean stock."""
    categories = summarise(facts, ["category"], **means("stock"))
    return categories.selectExpr(
        "median(stock) AS stock_threshold", "count(stock) AS categories"
    )


def overstocked_unloved(facts: DataFrame) -> DataFrame:
    """Flag each category for stock above the median across categories and for negative NPS."""
    categories = summarise(
        facts,
        ["category"],
        **means("stock", "nps", "product_rating"),
        ticket_rate=ticket_rate(),
    )
    return categories.selectExpr(
        "*", "median(stock) OVER () AS stock_threshold"
    ).withColumns(
        {
            "high_stock": is_true(F.col("stock") > F.col("stock_threshold")),
            "low_nps": _has_negative_nps(),
        }
    )


def sku_alerts(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Flag each cleaned listing, sold or not, for high stock, negative NPS and a high ticket rate.

    Stock is compared with the category median, and the ticket rate with the rate across all sales.
    """
    per_listing = facts.groupBy(F.col("inventory_seq").alias(SEQUENCE)).agg(
        *alias_columns(
            sale_count=count_of("sales"), nps=mean("nps"), ticket_rate=ticket_rate()
        ),
        *partial_agg_sums(facts, of=["sales", "tickets"]),
    )
    listing_stats, medians = run_concurrently(
        facts.sparkSession,
        lambda: materialize(per_listing),
        lambda: grouped_quantiles(
            value_counts(listings, ["category"], "stock"),
            ["category"],
            {"median_stock": 0.5},
        ),
    )
    overall_ticket_rate = listing_stats.agg(ticket_rate()).scalar()
    return (
        lookup_join(listings, medians, "category", "left", row_id=SEQUENCE)
        .join(listing_stats, SEQUENCE, "left")
        .select(
            SEQUENCE,
            "sku_id",
            "category",
            "stock",
            F.zeroifnull("sale_count").alias("sale_count"),
            "nps",
            "ticket_rate",
            is_true(F.col("stock") > F.col("median_stock")).alias("high_stock"),
            _has_negative_nps().alias("low_nps"),
            is_true(F.col("ticket_rate") > overall_ticket_rate).alias("many_tickets"),
        )
    )


def _has_negative_nps() -> Column:
    """Check ``nps < 0``, rounding off the floating-point error left when thirds cancel out."""
    return is_true(F.round("nps", 12) < 0)

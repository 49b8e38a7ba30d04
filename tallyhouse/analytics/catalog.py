"""Reconcile sales with the product master: unlisted (ghost) SKUs and duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.analytics.facts import Keys, count_of, summarise, total, totals
from tallyhouse.cleaning.sales import revenue
from tallyhouse.functions.arithmetic import exact_sum, percentage, sum_or_zero
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.near_match import nearest_codes

# Chart labels for sales of unlisted and listed SKUs.
UNLISTED_LABEL = "SKU sin catálogo"
LISTED_LABEL = "SKU catalogado"

# Log2 of the HyperLogLog register count; gives a standard error of about 0.6%.
SKETCH_PRECISION = 15


def ghost_revenue(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Aggregate revenue and order count for listed and unlisted SKUs."""
    return summarise(
        facts,
        [*within, "is_ghost"],
        label=F.when(F.col("is_ghost"), UNLISTED_LABEL).otherwise(LISTED_LABEL),
        **totals("revenue"),
        order_count=count_of("orders"),
    )


def ghost_share(facts: DataFrame) -> DataFrame:
    """Return the sale count, revenue and percentage of total revenue for unlisted SKUs."""
    return summarise(
        facts,
        [],
        sale_count=count_of("ghosts"),
        revenue=total("ghost_revenue"),
        share_pct=percentage(total("ghost_revenue"), total("revenue")),
    )


def unlisted_sku_worklist(
    sales: DataFrame, listings: DataFrame, next_export: DataFrame
) -> DataFrame:
    """Aggregate sales per unlisted SKU and flag the SKUs listed in the next inventory export.

    Sales are aggregated to one row per SKU before joining to avoid skew from best sellers.
    """
    sales_by_sku = sales.groupBy("sku_id").agg(
        *alias_columns(
            sale_count=F.count("*"),
            units=sum_or_zero("quantity"),
            revenue=exact_sum(revenue()),
            first_sale=F.min("sale_date"),
            last_sale=F.max("sale_date"),
            channel_count=F.count_distinct("channel"),
        )
    )
    unlisted_skus = join_on(sales_by_sku, _distinct_skus(listings), ["sku_id"], "anti")
    next_export_skus = _distinct_skus(next_export).withColumn(
        "listed_later", F.lit(True)
    )
    return unlisted_skus.join(next_export_skus, "sku_id", "left").fillna(
        False, ["listed_later"]
    )


def match_unlisted_skus(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Fuzzy-match unlisted SKUs to listed ones, ignoring case and padding and allowing one typo."""
    listed_skus = _distinct_skus(listings).filter("sku_id IS NOT NULL")
    sale_counts = (
        sales.filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(F.expr("count(*) AS sale_count"))
    )
    return nearest_codes(
        sale_counts.join(listed_skus, "sku_id", "anti"), listed_skus, "sku_id"
    ).selectExpr(
        "sku_id AS ghost_sku",
        "match AS matched_sku",
        "distance",
        "candidate_count",
        "sale_count",
    )


def catalog_conflicts(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Find SKUs with duplicate listings and the truth table revenue overstated by join fan-out."""
    listing_stats = listings.groupBy("sku_id").agg(
        *alias_columns(
            listings=F.count("*"),
            warehouse_count=F.count_distinct("warehouse"),
            min_cost=F.min("unit_cost"),
            max_cost=F.max("unit_cost"),
        )
    )
    sales_by_sku = sales.groupBy("sku_id").agg(
        *alias_columns(sales=F.count("*"), revenue=exact_sum(revenue()))
    )
    return join_on(
        listing_stats.filter("listings > 1"), sales_by_sku, ["sku_id"], "left"
    ).selectExpr(
        "* EXCEPT (sales, revenue)",
        "zeroifnull(sales) AS kept_sales",
        "(listings - 1) * zeroifnull(revenue) AS overstated_revenue",
    )


def approx_catalog_coverage(truth: DataFrame) -> DataFrame:
    """Estimate distinct counts of SKUs, unlisted SKUs and transactions per month and overall.

    Only fixed-size sketches are shuffled. The row ``all`` is the union of the monthly sketches.
    """
    id_columns = {
        "skus": F.col("sku_id"),
        "ghost_skus": F.when(F.col("is_ghost"), F.col("sku_id")),
        "transactions": F.col("transaction_id"),
    }
    sketches = {
        name: F.hll_sketch_agg(column, SKETCH_PRECISION)
        for name, column in id_columns.items()
    }
    monthly_sketches = truth.groupBy(
        month_label("sale_date", rules.UNDATED).alias("period")
    ).agg(*alias_columns(sale_count=F.count("*"), **sketches))
    # A placeholder row ensures the overall row is returned even when there are no sales.
    placeholder = truth.sparkSession.sql("SELECT string(NULL) AS period")
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name, True)) for name in id_columns
    }
    return (
        monthly_sketches.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", "explode(array(period, 'all')) AS sale_month")
        .filter("sale_month IS NOT NULL")
        .groupBy("sale_month")
        .agg(*alias_columns(sale_count=sum_or_zero("sale_count"), **estimates))
    )


def _distinct_skus(df: DataFrame) -> DataFrame:
    return df.select("sku_id").distinct()

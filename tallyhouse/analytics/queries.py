"""Query entry points that run the analyses on a directory of raw Parquet tables.

Each query cleans only the columns it needs. To run many queries on the same data, build the
processed store once and pass ``sale_facts`` of its truth table directly to the analysis functions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    catalog,
    filters,
    loyalty,
    overview,
    profit,
    replenishment,
    service,
    stock_counts,
)
from tallyhouse.analytics.facts import load_facts, sale_facts
from tallyhouse.cleaning import inventory, sales, truth
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.plans.merge import load_current_master
from tallyhouse.rules import AS_OF
from tallyhouse.sources.tables import read_raw, read_table


def executive_kpis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top-level KPIs: revenue, margin, unlisted SKU sales, NPS and ticket rate."""
    return overview.executive_kpis(
        load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN | ColumnGroup.FEEDBACK)
    )


def monthly_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return revenue and margin by calendar month."""
    return overview.monthly_trend(
        load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN)
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return pairwise correlations between the numeric truth table columns."""
    return overview.correlation_matrix(
        load_facts(spark, data_dir, as_of, ColumnGroup.ALL)
    )


def filter_domains(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date range, categories and warehouses available to dashboard filters."""
    return filters.filter_domains(load_facts(spark, data_dir, as_of, ColumnGroup.BASIC))


def slice_truth(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the sales matching each saved filter."""
    saved_filters = filters.load_filters(read_table(spark, data_dir, "saved_filters"))
    return filters.apply_filters(
        load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN | ColumnGroup.FEEDBACK),
        saved_filters,
    )


def channel_profit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return revenue and margin by sales channel."""
    return profit.channel_profit(load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN))


def loss_exposure(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the count and total loss of loss-making sales, per channel and overall."""
    return profit.loss_exposure(load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN))


def loss_causes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Break down loss-making sales by category, channel and cause."""
    return profit.loss_causes(load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN))


def discount_losses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the revenue lost on sales priced well below the SKU median, by SKU and channel."""
    return profit.discount_losses(
        truth.load_truth(spark, data_dir, as_of, ColumnGroup.MARGIN)
    )


def approx_margin_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate percentiles of per-sale margin by category and channel."""
    return profit.approx_margin_percentiles(
        load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN)
    )


def city_service(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return delivery time and NPS by city."""
    return service.city_service(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def city_nps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return NPS by city, as reported in the briefing."""
    return service.city_nps(load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK))


def zone_service(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return service metrics for each zone (city and warehouse pair)."""
    return service.zone_service(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def critical_zones(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 15 zones (city and warehouse pairs) with the lowest NPS."""
    return service.critical_zones(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def status_volume(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return order count and delivery time by shipping status."""
    return service.status_volume(load_facts(spark, data_dir, as_of, ColumnGroup.BASIC))


def warehouse_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank warehouses by ascending NPS."""
    return service.warehouse_scorecard(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def warehouse_ticket_pct(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ticket percentage by warehouse, as reported in the briefing."""
    return service.warehouse_ticket_pct(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def city_delivery_corr(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the correlation between delivery time and NPS for each city."""
    return service.city_delivery_corr(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def delivery_sla(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare delivery times with the promised lead time, by city and warehouse."""
    return service.delivery_sla(load_facts(spark, data_dir, as_of, ColumnGroup.SUPPLY))


def zone_nps_confidence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assess whether a zone's low NPS is based on a large enough sample to act on."""
    return service.zone_nps_confidence(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def rolling_warehouse_service(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return service metrics per warehouse over a trailing four-week window."""
    facts = load_facts(
        spark, data_dir, as_of, ColumnGroup.SUPPLY | ColumnGroup.FEEDBACK
    )
    return service.rolling_warehouse_service(facts)


def category_loyalty(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stock, NPS, ticket rate and margin by category."""
    return loyalty.category_loyalty(load_facts(spark, data_dir, as_of, ColumnGroup.ALL))


def category_ratings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return mean product and logistics ratings by category."""
    return loyalty.category_ratings(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def stock_threshold(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the threshold above which a category is flagged for high stock."""
    return loyalty.stock_threshold(
        load_facts(spark, data_dir, as_of, ColumnGroup.SUPPLY)
    )


def overstocked_unloved(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag categories for high stock and negative NPS."""
    facts = load_facts(
        spark, data_dir, as_of, ColumnGroup.SUPPLY | ColumnGroup.FEEDBACK
    )
    return loyalty.overstocked_unloved(facts)


def sku_alerts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Flag each listing for high stock, negative NPS and a high ticket rate."""
    column_groups = ColumnGroup.SUPPLY | ColumnGroup.FEEDBACK
    cleaned, hot_keys = truth.prepare_tables(
        read_raw(spark, data_dir), as_of, column_groups
    )
    return loyalty.sku_alerts(
        sale_facts(truth.join_tables(cleaned, hot_keys, column_groups), as_of),
        cleaned.inventory,
    )


def warehouse_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare stock count age with tickets, stock and NPS by warehouse."""
    facts = load_facts(
        spark, data_dir, as_of, ColumnGroup.SUPPLY | ColumnGroup.FEEDBACK
    )
    return stock_counts.warehouse_risk(facts)


def stale_warehouses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank warehouses by stock count age."""
    return stock_counts.stale_warehouses(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def review_ticket_corr(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the sale-level correlation between stock count age and tickets."""
    return stock_counts.review_ticket_corr(
        load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    )


def review_age_at_sale(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate tickets by stock count age as of the sale date."""
    master = read_table(spark, data_dir, "raw_inventory")
    count_history = inventory.standardise(
        master.union(read_table(spark, data_dir, "inventory_updates"))
    )
    facts = load_facts(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    return stock_counts.review_age_at_sale(facts, count_history)


def stock_count_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 50 highest-priority listings for a physical count in each warehouse."""
    listings = inventory.clean(read_table(spark, data_dir, "raw_inventory"))
    return stock_counts.stock_count_schedule(listings, as_of)


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stock status and order quantity for every product in the updated master."""
    valid_sales = sales.kept(read_table(spark, data_dir, "raw_transactions"), as_of)
    master = load_current_master(spark, data_dir, as_of)
    return replenishment.replenishment_plan(master, valid_sales, as_of)


def approx_catalog_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct counts of SKUs, unlisted SKUs and transactions per month and overall."""
    return catalog.approx_catalog_coverage(
        load_facts(spark, data_dir, as_of, ColumnGroup.BASIC)
    )


def ghost_sku_worklist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the unlisted SKUs to reconcile, flagging those listed in the next export."""
    valid_sales = sales.kept(read_table(spark, data_dir, "raw_transactions"), as_of)
    listings = inventory.standardise(read_table(spark, data_dir, "raw_inventory"))
    next_export = inventory.standardise(
        read_table(spark, data_dir, "inventory_updates")
    )
    return catalog.unlisted_sku_worklist(valid_sales, listings, next_export)


def ghost_sku_matches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fuzzy-match each unlisted SKU to the closest listed SKU."""
    valid_sales = sales.kept(read_table(spark, data_dir, "raw_transactions"), as_of)
    listings = inventory.standardise(read_table(spark, data_dir, "raw_inventory"))
    return catalog.match_unlisted_skus(valid_sales, listings)


def catalog_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return SKUs with duplicate listings and the resulting overstated revenue."""
    valid_sales = sales.kept(read_table(spark, data_dir, "raw_transactions"), as_of)
    listings = inventory.clean_costs(read_table(spark, data_dir, "raw_inventory"))
    return catalog.catalog_conflicts(valid_sales, listings)

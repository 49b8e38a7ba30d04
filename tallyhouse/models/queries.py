"""Query entry points that run the models on a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.facts import load_facts
from tallyhouse.cleaning import feedback, inventory, sales
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.models import (
    categories,
    complaints,
    delivery,
    forecast,
    ghost_cost,
    segments,
    ticket_risk,
)
from tallyhouse.operators.repair import Fences, measure_fences
from tallyhouse.rules import AS_OF
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.files import Files
from tallyhouse.sources.tables import read_table, table_path

# Number of full months before the reporting date withheld from training for scoring or forecasting.
SCORED_MONTHS = 5
FORECAST_MONTHS = 3


def delivery_effect_split(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate delivery time by city and by warehouse, each adjusted for the other."""
    facts, fences = _load_facts_and_delivery_fences(
        spark, data_dir, as_of, ColumnGroup.BASIC
    )
    return delivery.delivery_effect_split(facts, fences)


def nps_driver_regression(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Regress NPS on delivery time, price, shipping cost, stock and stock count age."""
    facts, fences = _load_facts_and_delivery_fences(
        spark, data_dir, as_of, ColumnGroup.ALL
    )
    return delivery.nps_regression(facts, fences)


def ticket_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability that each recent sale results in a support ticket."""
    facts = load_facts(
        spark, data_dir, as_of, ColumnGroup.SUPPLY | ColumnGroup.FEEDBACK
    )
    return ticket_risk.ticket_risk(
        facts, score_from=_month_start(as_of, -SCORED_MONTHS)
    )


def ghost_margin_estimate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the unit cost and margin of unlisted SKUs."""
    clean_sales = sales.clean(read_table(spark, data_dir, "raw_transactions"), as_of)
    listings = inventory.standardise(read_table(spark, data_dir, "raw_inventory"))
    return ghost_cost.ghost_margin_estimate(clean_sales, listings)


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled listing."""
    listings = inventory.clean(read_table(spark, data_dir, "raw_inventory"))
    return categories.infer_categories(listings)


def sku_segments(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster SKUs into five segments by volume, profitability, satisfaction and stock."""
    return segments.sku_segments(load_facts(spark, data_dir, as_of, ColumnGroup.ALL))


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the demand forecast against actual sales for the last three full months."""
    facts = load_facts(spark, data_dir, as_of, ColumnGroup.BASIC)
    return forecast.demand_forecast(
        facts, _month_start(as_of, -FORECAST_MONTHS), FORECAST_MONTHS
    )


def complaint_themes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Extract complaint themes from negative feedback for each category.

    Uses the ``theme_stems`` table in ``data_dir``, or built-in themes if it is missing or empty.
    """
    has_stems = Files(spark).exists(table_path(data_dir, "theme_stems"))
    stems = (
        complaints.load_stems(read_table(spark, data_dir, "theme_stems"))
        if has_stems
        else {}
    )
    responses = feedback.first_responses(read_table(spark, data_dir, "raw_feedback"))
    facts = load_facts(spark, data_dir, as_of, ColumnGroup.BASIC)
    return complaints.complaint_themes(
        responses, facts, stems or complaints.THEME_STEMS
    )


def _load_facts_and_delivery_fences(
    spark: SparkSession, data_dir: str, as_of: date, column_groups: ColumnGroup
) -> tuple[DataFrame, Fences]:
    all_sales = sales.typed(read_table(spark, data_dir, "raw_transactions"))
    facts, fences = run_concurrently(
        spark,
        lambda: load_facts(spark, data_dir, as_of, column_groups),
        lambda: measure_fences(all_sales, "delivery_days"),
    )
    return facts, fences


def _month_start(day: date, month_offset: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)

"""Stock count staleness and its correlation with support tickets."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import (
    Keys,
    count_of,
    means,
    summarise,
    partial_agg_sums,
    ticket_rate,
)
from tallyhouse.cleaning.truth import review_age
from tallyhouse.functions.arithmetic import MICROS, to_micros
from tallyhouse.functions.statistics import pearson
from tallyhouse.operators.asof import with_latest_event
from tallyhouse.operators.ranking import rank_labels, top_rows
from tallyhouse.sources.schemas import SEQUENCE

# Inclusive lower bound of each age band, in days.
AGE_BANDS = {"0-29": 0, "30-89": 30, "90-179": 90, "180-364": 180, "365+": 365}
NEVER_COUNTED = "none"


def warehouse_risk(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute the ticket rate and mean stock, NPS and stock count age per warehouse."""
    return summarise(
        facts,
        [*within, "warehouse"],
        **means("stock", "nps"),
        ticket_rate=ticket_rate(),
        **means("review_age_days"),
    )


def stale_warehouses(facts: DataFrame) -> DataFrame:
    """Rank warehouses by mean stock count age, oldest first."""
    warehouses = summarise(
        facts,
        ["warehouse"],
        **means("review_age_days"),
        ticket_pct=ticket_rate() * 100,
        **means("nps"),
    )
    return rank_labels(warehouses, [F.desc_nulls_last("review_age_days"), "warehouse"])


def review_ticket_corr(facts: DataFrame) -> DataFrame:
    """Compute the sale-level correlation between stock count age and the active ticket flag."""
    correlation = pearson(F.col("review_age_days"), F.col("ticket_active").cast("int"))
    return summarise(facts, [], pearson=correlation, pairs=F.count("review_age_days"))


def review_age_at_sale(facts: DataFrame, count_history: DataFrame) -> DataFrame:
    """Compute NPS and ticket rate by the age of the SKU's latest stock count as of the sale date.

    ``count_history`` holds past stock counts, with columns ``sku_id`` and ``last_review``.
    """
    daily = (
        facts.filter("NOT is_ghost AND sku_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("sku_id", "sale_date")
        .agg(
            count_of("sales").alias("sales"),
            *partial_agg_sums(facts, of=["sales", "tickets", "nps"]),
        )
    )
    joined = with_latest_event(
        daily, count_history, "sku_id", "sale_date", "last_review"
    )
    age = F.datediff("sale_date", "last_review")
    return summarise(
        joined.withColumn("age_band", _age_band(age)),
        ["age_band"],
        sale_count=count_of("sales"),
        mean_age_days=F.sum(age * F.col("sales")) / count_of("sales"),
        **means("nps"),
        ticket_rate=ticket_rate(),
    )


def stock_count_schedule(
    listings: DataFrame, as_of: date, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` cleaned listings most overdue for a stock count in each warehouse.

    Never-counted listings rank first, then the stalest. Ties are broken by descending stock value.
    """
    candidates = listings.filter("warehouse IS NOT NULL").select(
        "warehouse",
        SEQUENCE,
        "sku_id",
        review_age(as_of).alias("review_age_days"),
        (to_micros("stock") * to_micros("unit_cost") / MICROS**2).alias("stock_value"),
    )
    order_by = [
        F.desc_nulls_first("review_age_days"),
        F.desc_nulls_last("stock_value"),
        SEQUENCE,
    ]
    top_listings = top_rows(candidates, order_by, top_n, ["warehouse"])
    return top_listings.selectExpr("warehouse", "* EXCEPT (warehouse)")


def _age_band(age: Column) -> Column:
    band = F.lit(NEVER_COUNTED)
    for label, lower_bound in AGE_BANDS.items():
        band = F.when(age >= lower_bound, label).otherwise(band)
    return band

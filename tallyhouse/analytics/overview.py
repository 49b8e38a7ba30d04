"""Business-wide KPIs, trends and correlations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import (
    Keys,
    count_of,
    mean,
    roll_up,
    summarise,
    ticket_rate,
    total,
    totals,
    non_null_count,
)
from tallyhouse.functions.arithmetic import percentage
from tallyhouse.operators.correlation import pairwise_correlations
from tallyhouse.operators.frames import alias_columns

NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "shipping_cost",
    "delivery_days",
    "stock",
    "unit_cost",
    "reorder_point",
    "lead_time_days",
    "nps",
    "product_rating",
    "logistics_rating",
    "ticket_share",
    "revenue",
    "margin",
    "margin_pct",
    "delivery_gap_days",
)

# Maps each subtotal flag column to its cube dimension.
CUBE_DIMENSIONS = {
    "all_months": "sale_month",
    "all_categories": "category",
    "all_warehouses": "warehouse",
}


def executive_kpis(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute the top-level KPIs.

    Revenue from unlisted SKUs has no margin but is included in the ``margin_pct`` denominator.
    """
    return summarise(
        facts,
        within,
        total_revenue=total("revenue"),
        total_margin=total("margin"),
        margin_pct=percentage(total("margin"), total("revenue")),
        ghost_sales=count_of("ghosts"),
        ghost_revenue=total("ghost_revenue"),
        mean_nps=mean("nps"),
        ticket_pct=ticket_rate() * 100,
    )


def monthly_trend(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Aggregate revenue and margin by month, excluding undated sales."""
    return summarise(facts, [*within, "sale_month"], **totals("revenue", "margin"))


def kpi_cube(facts: DataFrame) -> DataFrame:
    """Compute KPIs by month, category and warehouse, with all subtotals.

    Sales are pre-aggregated to the finest grain, so the cube only expands the aggregated rows.
    """
    dimensions = list(CUBE_DIMENSIONS.values())
    flags = {
        flag: F.grouping(dimension) == 1 for flag, dimension in CUBE_DIMENSIONS.items()
    }
    measures = {
        "sale_count": count_of("sales"),
        "ghost_sales": count_of("ghosts"),
        "active_tickets": count_of("tickets"),
        **totals("revenue", "margin"),
        "nps_count": non_null_count("nps"),
        "mean_nps": mean("nps"),
    }
    cube = (
        roll_up(facts, dimensions)
        .cube(*dimensions)
        .agg(*alias_columns(**flags, **measures))
    )
    return cube.selectExpr(*flags, *dimensions, *measures)


def correlation_matrix(truth: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric truth table columns."""
    return pairwise_correlations(truth, NUMERIC_COLUMNS)

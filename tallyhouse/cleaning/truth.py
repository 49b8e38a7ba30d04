"""Build the truth table: every valid sale with its listing, feedback, revenue and margin.

A sale whose SKU is not in the product master is flagged ``is_ghost``: it has revenue but no cost
or margin. A SKU listed twice duplicates its sales; ``catalog_conflicts`` reports this join fan-out.
"""

from datetime import date
from enum import Flag, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.cleaning import feedback, inventory, sales
from tallyhouse.functions.arithmetic import MICROS, is_true, to_micros, percentage
from tallyhouse.functions.cells import text
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import apply_projections, alias_columns
from tallyhouse.operators.joins import (
    NO_SKEW,
    MAY_MATCH,
    KeySkew,
    FanOut,
    balanced_join,
    measure_skew_by_column,
    measure_fan_out,
    with_bloom_flag,
    split_by_bloom_filter,
    split_by_bloom_flag,
)
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.schemas import INVENTORY, SALES, SEQUENCE
from tallyhouse.sources.tables import Tables, read_raw

KEY = ("sale_seq", "inventory_seq")
COLUMNS = (
    *KEY,
    *SALES.columns,
    *(name for name in INVENTORY.columns if name != INVENTORY.key),
    "catalog_match",
    "nps",
    "product_rating",
    "logistics_rating",
    "ticket_share",
    "is_ghost",
    "revenue",
    "margin",
    "margin_pct",
    "delivery_gap_days",
)


class ColumnGroup(Flag):
    """Groups of truth columns that require extra scans to compute whole-table statistics."""

    BASIC = 0
    MARGIN = auto()
    SUPPLY = auto()
    FEEDBACK = auto()
    ALL = MARGIN | SUPPLY | FEEDBACK


COLUMNS_BY_GROUP = {
    ColumnGroup.MARGIN: ("unit_cost", "shipping_cost", "margin", "margin_pct"),
    ColumnGroup.SUPPLY: ("stock", "lead_time_days", "delivery_gap_days"),
    ColumnGroup.FEEDBACK: ("nps", "product_rating", "logistics_rating", "ticket_share"),
}


class HotKeys(NamedTuple):
    """Skew statistics for the truth table's join keys."""

    sold_skus: KeySkew = NO_SKEW
    listed_skus: KeySkew | FanOut = NO_SKEW
    sale_ids: KeySkew = NO_SKEW


def measure_hot_keys(tables: Tables, groups: ColumnGroup = ColumnGroup.ALL) -> HotKeys:
    """Measure join key skew in raw or cleaned tables."""
    sales_keys = tables.sales.select(
        *alias_columns(sku_id=text("sku_id"), transaction_id=text("transaction_id"))
    )
    inventory_keys = tables.inventory.select(text("sku_id").alias("sku_id"))
    key_columns = (
        ["sku_id", "transaction_id"] if ColumnGroup.FEEDBACK in groups else ["sku_id"]
    )
    sales_skew, inventory_skew = run_concurrently(
        sales_keys.sparkSession,
        lambda: measure_skew_by_column(sales_keys, key_columns, "sale_seq"),
        lambda: measure_fan_out(inventory_keys, "sku_id", "inventory_seq"),
    )
    return HotKeys(
        sales_skew["sku_id"], inventory_skew, sales_skew.get("transaction_id", NO_SKEW)
    )


def join_feedback(
    sales_df: DataFrame, responses: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join sales to the per-sale means of cleaned responses; unmatched sales get nulls."""
    return balanced_join(
        sales_df.withColumnRenamed(SEQUENCE, "sale_seq"),
        feedback.aggregate_per_sale(responses),
        "transaction_id",
        "left",
        left_crowding=hot_keys.sale_ids,
    )


def join_catalog(
    sales_df: DataFrame, listings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join each sale to every listing of its SKU, and flag unmatched sales."""
    joined = balanced_join(
        sales_df.withColumnRenamed(SEQUENCE, "sale_seq"),
        listings.withColumnRenamed(SEQUENCE, "inventory_seq"),
        "sku_id",
        "left",
        left_crowding=hot_keys.sold_skus,
        right_crowding=hot_keys.listed_skus,
        nulls_match=True,
    )
    return joined.selectExpr(
        "*",
        "if(inventory_seq IS NULL, 'left_only', 'both') AS catalog_match",
        "inventory_seq IS NULL AS is_ghost",
    )


def margin(
    unit_cost_col: str = "unit_cost", shipping_cost_col: str = "shipping_cost"
) -> Column:
    """Return a sale's revenue minus the cost of goods and shipping; exactly 0 at break-even."""
    markup = to_micros("unit_price") - to_micros(unit_cost_col)
    return (F.col("quantity") * markup - to_micros(shipping_cost_col)) / MICROS


def ticket_active() -> Column:
    """Return whether most of a sale's responses report a ticket; false for a tie or no feedback."""
    return is_true(F.col("ticket_share") > rules.ACTIVE_TICKET_SHARE)


def review_age(as_of: date) -> Column:
    """Return the days from the last stock count to ``as_of``; negative if the count is later."""
    return F.expr(f"datediff(DATE '{as_of.isoformat()}', last_review)")


@built_once
def _measure_steps() -> list[dict[str, Column]]:
    base_measures = {
        "revenue": sales.revenue(),
        "margin": margin(),
        "delivery_gap_days": (
            F.col("delivery_days") * MICROS - to_micros("lead_time_days")
        )
        / MICROS,
    }
    return [base_measures, {"margin_pct": percentage("margin", "revenue")}]


def add_measures(joined: DataFrame) -> DataFrame:
    """Add revenue, margin after goods and shipping, margin percentage and delivery delay."""
    return apply_projections(joined, _measure_steps())


def join_tables(
    cleaned: Tables, hot_keys: HotKeys, groups: ColumnGroup = ColumnGroup.ALL
) -> DataFrame:
    """Join cleaned tables into the truth table, omitting column groups that were not requested.

    When feedback is large, sales are scanned twice so that those without feedback skip that join.
    """
    sales_df = cleaned.sales.withColumnRenamed(SEQUENCE, "sale_seq")
    if ColumnGroup.FEEDBACK in groups:
        has_bloom_flag = MAY_MATCH in sales_df.columns
        candidates, unmatched = (
            split_by_bloom_flag(sales_df)
            if has_bloom_flag
            else split_by_bloom_filter(sales_df, cleaned.feedback, SALES.key)
        )
        # Join feedback first: it is narrower than the listings and causes no fan-out.
        candidates = join_feedback(candidates, cleaned.feedback, hot_keys)
        sales_df = candidates.unionByName(unmatched, allowMissingColumns=True)
    omitted_columns = {
        name
        for group, names in COLUMNS_BY_GROUP.items()
        if group not in groups
        for name in names
    }
    truth_df = add_measures(join_catalog(sales_df, cleaned.inventory, hot_keys))
    return truth_df.selectExpr(
        *(name for name in COLUMNS if name not in omitted_columns)
    )


def clean_tables(
    raw: Tables,
    as_of: date,
    groups: ColumnGroup = ColumnGroup.ALL,
    scores_only: bool = False,
) -> Tables:
    """Clean the tables concurrently, repairing only the requested column groups.

    With ``scores_only``, feedback keeps only the columns that the truth table uses.
    """
    inventory_step = {
        ColumnGroup.BASIC: inventory.standardise,
        ColumnGroup.MARGIN: inventory.clean_costs,
        ColumnGroup.SUPPLY: inventory.clean_supply,
        ColumnGroup.MARGIN | ColumnGroup.SUPPLY: inventory.clean,
    }[groups & ~ColumnGroup.FEEDBACK]
    sales_step = sales.clean if ColumnGroup.MARGIN in groups else sales.kept
    feedback_step = feedback.clean_scores if scores_only else feedback.clean
    cleaned = run_concurrently(
        raw.sales.sparkSession,
        lambda: inventory_step(raw.inventory),
        lambda: sales_step(raw.sales, as_of),
        lambda: feedback_step(raw.feedback) if ColumnGroup.FEEDBACK in groups else None,
    )
    return Tables(*cleaned)


def _flag_feedback_candidates(raw: Tables, groups: ColumnGroup) -> Tables:
    """Flag the sales that may have feedback, using a Bloom filter on the raw ids.

    This is safe before cleaning, which only sets ids to null and so cannot add matches.
    """
    if ColumnGroup.FEEDBACK not in groups:
        return raw
    return raw._replace(sales=with_bloom_flag(raw.sales, raw.feedback, SALES.key))


def prepare_tables(
    raw: Tables, as_of: date, groups: ColumnGroup = ColumnGroup.ALL
) -> tuple[Tables, HotKeys]:
    """Clean the tables and measure key skew concurrently, as inputs to ``join_tables``."""
    cleaned, hot_keys = run_concurrently(
        raw.sales.sparkSession,
        lambda: clean_tables(
            _flag_feedback_candidates(raw, groups), as_of, groups, scores_only=True
        ),
        lambda: measure_hot_keys(raw, groups),
    )
    return cleaned, hot_keys


def build_truth(
    raw: Tables, as_of: date, groups: ColumnGroup = ColumnGroup.ALL
) -> DataFrame:
    """Clean raw tables and join them into the truth table.

    Medians, outlier fences and hot keys are computed eagerly and embedded as literals in the
    returned plan. Request only the column ``groups`` you need to skip the scans for the others.
    """
    return join_tables(*prepare_tables(raw, as_of, groups), groups)


def load_truth(
    spark: SparkSession, data_dir: str, as_of: date, groups: ColumnGroup
) -> DataFrame:
    """Run ``build_truth`` on a data directory, reading only the tables that ``groups`` require."""
    return build_truth(
        read_raw(spark, data_dir, ColumnGroup.FEEDBACK in groups), as_of, groups
    )

"""Sale facts and the measures shared by all analyses.

Facts are truth rows with *partial aggregates*: internal, additive columns. Every measure is
computed from sums of these columns, so an analysis returns the same result on individual sales and
on a roll-up of them. Spark prunes the partial aggregates that a query does not use.

With no non-null values, totals are 0 and means are null. Means weight every sale equally.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.truth import ColumnGroup, load_truth, review_age, ticket_active
from tallyhouse.functions.arithmetic import MICROS, to_micros, sum_or_zero
from tallyhouse.functions.labels import month_label
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import alias_columns
from tallyhouse.runtime import materialize

Keys = Sequence[str]

_PARTIAL_AGG_PREFIX = "_tally_"

# Columns that can be summed and averaged.
_AMOUNTS = (
    "revenue",
    "ghost_revenue",
    "margin",
    "shipping_cost",
    "stock",
    "delivery_days",
    "delivery_gap_days",
    "review_age_days",
    "nps",
    "product_rating",
    "logistics_rating",
)

# Count name -> (required column, SQL expression for one sale's contribution).
_COUNTS = {
    "sales": ("sale_seq", "1"),
    "orders": ("transaction_id", "int(transaction_id IS NOT NULL)"),
    "units": ("quantity", "quantity"),
    "ghosts": ("is_ghost", "int(is_ghost)"),
    "tickets": ("ticket_active", "int(ticket_active)"),
    "late": ("delivery_gap_days", "int(delivery_gap_days > 0)"),
}


@built_once
def _derived_columns(as_of: date, has_feedback: bool) -> dict[str, Column]:
    columns = {
        "sale_month": month_label("sale_date"),
        "review_age_days": review_age(as_of),
        "ghost_revenue": F.expr("if(is_ghost, revenue, NULL)"),
    }
    if has_feedback:
        columns["ticket_active"] = ticket_active()
    return columns


@built_once
def _partial_agg_columns(columns: tuple[str, ...]) -> dict[str, Column]:
    partial_aggs = {
        name: F.expr(expr)
        for name, (required_col, expr) in _COUNTS.items()
        if required_col in columns
    }
    for name in _AMOUNTS:
        if name in columns:
            partial_aggs[f"{name}_sum"] = to_micros(name)
            partial_aggs[f"{name}_values"] = F.expr(f"int({name} IS NOT NULL)")
    return as_partial_aggs(**partial_aggs)


def as_partial_aggs(**columns: Column) -> dict[str, Column]:
    """Prefix columns as partial aggregates: counts, or ``<amount>_sum`` in micro-units."""
    return {_PARTIAL_AGG_PREFIX + name: column for name, column in columns.items()}


def sale_facts(truth: DataFrame, as_of: date) -> DataFrame:
    """Add ``sale_month``, ``review_age_days``, ``ticket_active`` and the partial aggregates."""
    derived = dict(_derived_columns(as_of, "ticket_share" in truth.columns))
    if "sale_month" in truth.columns:
        # The stored truth table is partitioned by month; partition pruning needs the stored column.
        del derived["sale_month"]
    return truth.withColumns(derived).withColumns(
        _partial_agg_columns((*truth.columns, *derived))
    )


def load_facts(
    spark: SparkSession, data_dir: str, as_of: date, parts: ColumnGroup
) -> DataFrame:
    """Load sale facts with the given column groups from a directory of raw tables."""
    return sale_facts(load_truth(spark, data_dir, as_of, parts), as_of)


@built_once
def count_of(what: str) -> Column:
    """Measure: the count of ``sales``, ``orders``, ``units``, ``ghosts``, ``tickets`` or ``late``.

    Orders are the sales that have a transaction id.
    """
    return sum_or_zero(_PARTIAL_AGG_PREFIX + what)


def non_null_count(amount: str) -> Column:
    """Measure: the count of sales with a non-null value in a column."""
    return count_of(f"{amount}_values")


@built_once
def total(amount: str) -> Column:
    """Measure: the sum of a column."""
    return sum_or_zero(f"{_PARTIAL_AGG_PREFIX}{amount}_sum") / MICROS


@built_once
def mean(amount: str) -> Column:
    """Measure: the mean of a column."""
    return F.try_divide(
        F.sum(f"{_PARTIAL_AGG_PREFIX}{amount}_sum"), non_null_count(amount) * MICROS
    )


def totals(*amounts: str) -> dict[str, Column]:
    """Map each column name to its ``total`` measure."""
    return {amount: total(amount) for amount in amounts}


def means(*amounts: str) -> dict[str, Column]:
    """Map each column name to its ``mean`` measure."""
    return {amount: mean(amount) for amount in amounts}


@built_once
def ticket_rate() -> Column:
    """Measure: the share of all sales, with or without feedback, that have an active ticket."""
    return F.try_divide(count_of("tickets"), count_of("sales"))


def summarise(facts: DataFrame, keys: Keys, **measures: Column) -> DataFrame:
    """Group by ``keys`` and compute the measures, excluding sales where any key is null."""
    if keys:
        facts = facts.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return facts.groupBy(*keys).agg(*alias_columns(**measures))


def partial_agg_names(facts: DataFrame, of: Sequence[str] | None = None) -> list[str]:
    """List the partial aggregate columns for the counts and amounts in ``of`` (default: all)."""
    names = [name for name in facts.columns if name.startswith(_PARTIAL_AGG_PREFIX)]
    if of is None:
        return names
    requested = {
        f"{_PARTIAL_AGG_PREFIX}{measure}{suffix}"
        for measure in of
        for suffix in ("", "_sum", "_values")
    }
    return [name for name in names if name in requested]


def partial_agg_sums(facts: DataFrame, of: Sequence[str] | None = None) -> list[Column]:
    """Build the sum expressions that roll partial aggregates up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in partial_agg_names(facts, of)]


def roll_up(facts: DataFrame, keys: Keys, of: Sequence[str] | None = None) -> DataFrame:
    """Aggregate facts to one row per key combination, keeping groups with null keys."""
    return facts.groupBy(*keys).agg(*partial_agg_sums(facts, of))


def roll_up_many(
    facts: DataFrame, grains: Sequence[Keys], of: Sequence[str] | None = None
) -> list[DataFrame]:
    """Return one materialized ``roll_up`` per grain, computed in a single pass over the facts."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    aggregated = materialize(
        facts.groupingSets([list(grain) for grain in grains], *keys).agg(
            F.grouping_id().alias("_grain"), *partial_agg_sums(facts, of)
        )
    )

    def select_grain(grain: Keys) -> DataFrame:
        excluded_keys = [key for key in keys if key not in grain]
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key in excluded_keys
        )
        return aggregated.filter(f"_grain = {grouping_id}").drop(
            "_grain", *excluded_keys
        )

    return [select_grain(grain) for grain in grains]

"""Standardise product master labels and repair stock, lead time and cost. No rows are dropped."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.arithmetic import lerp, clamp, is_true
from tallyhouse.functions.cells import parse_date, number, strip, text, whole_number
from tallyhouse.functions.labels import canonical_code, canonical_label, resolve_alias
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import apply_projections
from tallyhouse.operators.repair import (
    Fences,
    Median,
    impute_medians,
    measure_fences,
    measure_fences_and_medians,
    measure_medians,
)

PARSED_COLUMNS = (
    "stock",
    "unit_cost",
    "reorder_point",
    "lead_time_days",
    "last_review",
)
SUPPLY_COLUMNS = ("stock", "lead_time_days")


@dataclass(frozen=True)
class CostStats:
    """Outlier fences computed over all unit costs, and the median of the inliers."""

    fences: Fences
    median: Median


@built_once
def _column_parsers() -> dict[str, Column]:
    return {
        "sku_id": text("sku_id"),
        "category": text("category"),
        "stock": number(F.col("stock")),
        "unit_cost": number(F.col("unit_cost")),
        "reorder_point": whole_number(F.col("reorder_point")),
        "warehouse": text("warehouse"),
        "last_review": parse_date(F.col("last_review"), day_first=False),
    }


@built_once
def label_steps() -> list[dict[str, Column]]:
    """Return projections that standardise labels. Missing values must already be null."""
    category = F.col("category")
    return [
        {
            "category": canonical_label(category),
            "warehouse": canonical_code(F.col("warehouse")),
        },
        {
            "category": resolve_alias(
                category, rules.CATEGORY_ALIASES, rules.MISSING_LABEL
            )
        },
    ]


@built_once
def _lead_time_steps() -> list[dict[str, Column]]:
    """Return projections that parse text into days. A single number serves as both range bounds."""
    lead_time = F.col("lead_time_days")
    normalised = strip(F.replace(F.lower(lead_time), F.lit(rules.LEAD_TIME_UNIT)))
    bounds = {
        "_shortest": number(F.substring_index(lead_time, "-", 1)),
        "_longest": number(F.substr(lead_time, F.instr(lead_time, "-") + 1)),
    }
    midpoint = lerp(F.col("_shortest"), F.col("_longest"), 0.5)
    days = F.when(lead_time == rules.LEAD_TIME_IMMEDIATE, 0.0).otherwise(midpoint)
    return [{"lead_time_days": normalised}, bounds, {"lead_time_days": days}]


def parse_lead_time(frame: DataFrame) -> DataFrame:
    """Parse ``lead_time_days`` such as ``4-8 días`` or ``Inmediato`` into days; null if invalid."""
    return apply_projections(frame, _lead_time_steps()).drop("_shortest", "_longest")


def standardise(raw: DataFrame) -> DataFrame:
    """Parse every column and standardise the labels, without repairing any values."""
    return apply_projections(
        parse_lead_time(raw.withColumns(_column_parsers())), label_steps()
    )


def compute_cost_stats(listings: DataFrame, fences: Fences | None = None) -> CostStats:
    """Compute the cost outlier fences, unless provided, and the inlier median for imputation."""
    fences = fences or measure_fences(listings, "unit_cost")
    inliers = fences.blank_outliers(listings, "unit_cost")
    return CostStats(fences, measure_medians(inliers, ["unit_cost"])["unit_cost"])


def compute_supply_medians(listings: DataFrame) -> dict[str, Median]:
    """Compute the median stock (including negative values) and median lead time."""
    return measure_medians(listings, SUPPLY_COLUMNS)


def measure(listings: DataFrame) -> tuple[CostStats, dict[str, Median]]:
    """Compute all the statistics that ``repair`` needs."""
    fences, supply_medians = measure_fences_and_medians(
        listings, "unit_cost", SUPPLY_COLUMNS
    )
    return compute_cost_stats(listings, fences), supply_medians


def repair_costs(listings: DataFrame, stats: CostStats) -> DataFrame:
    """Impute outlier and missing costs. Zero and negative costs within the fences are preserved."""
    return impute_medians(
        stats.fences.blank_outliers(listings, "unit_cost"), {"unit_cost": stats.median}
    )


def clamp_stock(listings: DataFrame) -> DataFrame:
    """Clamp negative stock to zero."""
    return listings.withColumn("stock", clamp(F.col("stock"), lower=0))


def repair_supply(listings: DataFrame, medians: dict[str, Median]) -> DataFrame:
    """Impute missing stock and lead time before clamping negative stock to zero."""
    return clamp_stock(impute_medians(listings, medians))


def repair(
    listings: DataFrame, cost_stats: CostStats, supply_medians: dict[str, Median]
) -> DataFrame:
    """Apply all repairs to standardised listings."""
    return repair_supply(repair_costs(listings, cost_stats), supply_medians)


def is_cost_exception(fences: Fences) -> Column:
    """Return whether a standardised listing has an outlier or non-positive cost."""
    return fences.is_outlier("unit_cost") | is_true(F.col("unit_cost") <= 0)


def clean(raw: DataFrame) -> DataFrame:
    """Standardise and repair the product master."""
    listings = standardise(raw)
    return repair(listings, *measure(listings))


def clean_costs(raw: DataFrame) -> DataFrame:
    """Standardise the product master and repair only its costs."""
    listings = standardise(raw)
    return repair_costs(listings, compute_cost_stats(listings))


def clean_supply(raw: DataFrame) -> DataFrame:
    """Standardise the product master and repair only its stock and lead times."""
    listings = standardise(raw)
    return repair_supply(listings, compute_supply_medians(listings))


def cost_exceptions(raw: DataFrame) -> DataFrame:
    """Return the listings with an outlier or non-positive cost, before repair."""
    listings = standardise(raw)
    return listings.filter(is_cost_exception(measure_fences(listings, "unit_cost")))


def split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``clean`` and ``cost_exceptions``, computing cost statistics once."""
    listings = standardise(raw)
    cost_stats, supply_medians = measure(listings)
    return repair(listings, cost_stats, supply_medians), listings.filter(
        is_cost_exception(cost_stats.fences)
    )

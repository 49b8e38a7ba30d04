"""Clean sales: exclude future dates and non-positive quantities, then standardise and impute."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.arithmetic import MICROS, to_micros
from tallyhouse.functions.cells import (
    parse_date,
    is_after,
    is_zero_or_less,
    number,
    text,
    whole_number,
)
from tallyhouse.functions.labels import canonical_label, resolve_alias
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import apply_projections
from tallyhouse.operators.repair import Median, impute_medians, measure_medians

PARSED_COLUMNS = (
    "sale_date",
    "quantity",
    "unit_price",
    "shipping_cost",
    "delivery_days",
)
EXCLUSION_FLAGS = ("is_future", "bad_quantity")
IS_EXCLUDED = f"({' OR '.join(EXCLUSION_FLAGS)})"


@built_once
def _column_parsers() -> dict[str, Column]:
    return {
        "transaction_id": text("transaction_id"),
        "sku_id": text("sku_id"),
        "sale_date": parse_date(F.col("sale_date"), day_first=True),
        "quantity": whole_number(F.col("quantity")),
        "unit_price": number(F.col("unit_price")),
        "shipping_cost": number(F.col("shipping_cost")),
        "delivery_days": whole_number(F.col("delivery_days")),
        "shipping_status": text("shipping_status"),
        "city": text("city"),
        "channel": text("channel"),
    }


@built_once
def _exclusion_flags(as_of: date) -> dict[str, Column]:
    """Build the flags from raw values, so queries that need no dates skip most date parsing."""
    return {
        "is_future": is_after(F.col("sale_date"), as_of, day_first=True),
        "bad_quantity": is_zero_or_less(F.col("quantity")),
    }


@built_once
def label_steps() -> list[dict[str, Column]]:
    """Return projections that standardise labels. A missing status defaults to unknown."""
    status = F.col("shipping_status")
    city = F.col("city")
    return [
        {"shipping_status": canonical_label(status), "city": canonical_label(city)},
        {
            "shipping_status": F.coalesce(status, F.lit(rules.UNKNOWN_STATUS)),
            "city": resolve_alias(city, rules.CITY_ALIASES, rules.MISSING_LABEL),
        },
    ]


@built_once
def revenue() -> Column:
    """Return quantity times unit price for a parsed sale."""
    return F.col("quantity") * to_micros("unit_price") / MICROS


def typed(raw: DataFrame) -> DataFrame:
    """Parse the date and numeric columns; text is not standardised."""
    return raw.withColumns(_column_parsers())


def validated(raw: DataFrame, as_of: date) -> DataFrame:
    """Parse all sales and add ``is_future`` and ``bad_quantity`` flags; nulls pass both checks."""
    return raw.withColumns(_column_parsers() | _exclusion_flags(as_of))


def excluded(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the sales that fail validation, parsed but not cleaned, with their exclusion flags."""
    return validated(raw, as_of).filter(IS_EXCLUDED)


def kept(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the valid sales with standardised labels. Stateless, so it also works on streams."""
    return apply_projections(
        validated(raw, as_of).filter(f"NOT {IS_EXCLUDED}").drop(*EXCLUSION_FLAGS),
        label_steps(),
    )


def measure(valid_sales: DataFrame) -> dict[str, Median]:
    """Compute the median shipping cost of the valid sales."""
    return measure_medians(valid_sales, ["shipping_cost"])


def clean(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the valid sales with standardised labels and imputed shipping costs."""
    valid_sales = kept(raw, as_of)
    return impute_medians(valid_sales, measure(valid_sales))

"""Lineage and reconciliation of rows, values and revenue from the raw tables to the truth table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.cleaning import feedback, inventory, sales, truth
from tallyhouse.functions.arithmetic import (
    MICROS,
    exact_mean,
    exact_sum,
    to_micros,
    sum_or_zero,
)
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import alias_columns, union_all, explode_records
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.repair import impute_medians
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.schemas import FEEDBACK, SEQUENCE
from tallyhouse.sources.tables import Tables, with_raw_text


def repair_log(raw: Tables, as_of: date) -> DataFrame:
    """Return every imputed, replaced or clamped numeric value with its raw text and reason."""
    logs = run_concurrently(
        raw.sales.sparkSession,
        lambda: _inventory_repairs(raw.inventory),
        lambda: _sales_repairs(raw.sales, as_of),
        lambda: _feedback_repairs(raw.feedback),
    )
    return union_all(logs)


def cleaning_impact(raw: Tables, as_of: date) -> DataFrame:
    """Break down reported margin by whether costs were imputed, replaced or used as recorded."""
    inventory_df = _with_original_values(
        inventory.standardise(raw.inventory), "unit_cost"
    )
    sales_df = _with_original_values(sales.kept(raw.sales, as_of), "shipping_cost")
    cost_stats, shipping_medians, hot_keys = run_concurrently(
        sales_df.sparkSession,
        lambda: inventory.compute_cost_stats(inventory_df),
        lambda: sales.measure(sales_df),
        lambda: truth.measure_hot_keys(raw, truth.ColumnGroup.MARGIN),
    )
    joined_df = truth.join_catalog(
        impute_medians(sales_df, shipping_medians),
        inventory.repair_costs(inventory_df, cost_stats),
        hot_keys,
    )
    cost_basis = (
        F.when(F.col("is_ghost"), "ghost")
        .when(F.col("unit_cost_read").isNull(), "filled")
        .when(cost_stats.fences.is_outlier("unit_cost_read"), "replaced")
        .otherwise("recorded")
    )
    return (
        truth.add_measures(joined_df)
        .withColumn("raw_margin", truth.margin("unit_cost_read", "shipping_cost_read"))
        .groupBy(
            *alias_columns(
                cost_basis=cost_basis, shipping_filled=F.isnull("shipping_cost_read")
            )
        )
        .agg(
            *alias_columns(
                sale_count=F.count("*"),
                loss_count=F.count_if(F.col("margin") < 0),
                **{
                    name: exact_sum(name)
                    for name in ("revenue", "margin", "raw_margin")
                },
            )
        )
    )


def revenue_reconciliation(raw: Tables, as_of: date) -> DataFrame:
    """Reconcile raw sales with the truth table by month: raw - excluded + join fan-out = truth.

    The truth table is never built: each valid sale counts once per matching inventory row, or
    once if its SKU is unmatched (``ghost``).
    """
    sales_totals = (
        sales.validated(raw.sales, as_of)
        .withColumn("revenue", sales.revenue())
        .groupBy(
            "sku_id",
            month_label("sale_date", rules.UNDATED).alias("sale_month"),
            F.expr(f"{sales.IS_EXCLUDED} AS is_excluded"),
        )
        .agg(
            *alias_columns(rows=F.count("*"), revenue=sum_or_zero(to_micros("revenue")))
        )
    )
    inventory_by_sku = inventory.standardise(raw.inventory).groupBy("sku_id")
    joined_df = join_on(
        sales_totals,
        inventory_by_sku.agg(F.expr("count(*) AS listings")),
        ["sku_id"],
        "left",
    )
    multipliers = {
        "raw": "1",
        "excluded": "int(is_excluded)",
        "extra": "if(is_excluded, 0, coalesce(listings, 1) - 1)",
        "truth": "if(is_excluded, 0, coalesce(listings, 1))",
        "ghost": "int(NOT is_excluded AND listings IS NULL)",
    }
    agg_exprs = []
    for name, multiplier in multipliers.items():
        agg_exprs.append(F.expr(f"sum(rows * {multiplier})").alias(f"{name}_rows"))
        agg_exprs.append(
            (F.expr(f"sum(revenue * {multiplier})") / MICROS).alias(f"{name}_revenue")
        )
    return joined_df.groupBy("sale_month").agg(*agg_exprs).drop("ghost_rows")


def feedback_coverage(validated_sales: DataFrame, feedback_df: DataFrame) -> DataFrame:
    """Group clean feedback by whether its transaction id is matched, excluded, unknown or null.

    Both sides are pre-aggregated to one row per id, so a placeholder id cannot cause join skew
    or fan-out.
    """
    sale_ids = validated_sales.groupBy("transaction_id").agg(
        F.expr(f"bool_or(NOT {sales.IS_EXCLUDED}) AS is_kept")
    )
    feedback_by_sale = feedback_df.groupBy("transaction_id").agg(
        *alias_columns(
            responses=F.count("*"),
            tickets=F.count_if("has_ticket"),
            nps=exact_mean("nps"),
        )
    )
    outcome = (
        F.when(F.isnull("transaction_id"), "no_sale_id")
        .when(F.isnull("is_kept"), "unknown_sale")
        .when(F.col("is_kept"), "matched")
        .otherwise("excluded_sale")
    )
    return (
        feedback_by_sale.join(sale_ids, "transaction_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.expr("sum(responses) AS responses"),
            F.expr("count(transaction_id) AS sale_ids"),
            F.expr("sum(tickets) AS tickets"),
            F.expr("sum(nps * responses) / sum(responses) AS nps"),
        )
    )


def _with_original_values(typed_df: DataFrame, *columns: str) -> DataFrame:
    """Copy each column to ``<column>_read`` to preserve its parsed value before repairs."""
    return typed_df.selectExpr("*", *(f"{name} AS {name}_read" for name in columns))


def _inventory_repairs(raw_df: DataFrame) -> DataFrame:
    columns = ("unit_cost", *inventory.SUPPLY_COLUMNS)
    inventory_df = _with_original_values(
        inventory.standardise(with_raw_text(raw_df, columns)), *columns
    )
    repaired_df = inventory.repair(inventory_df, *inventory.measure(inventory_df))
    return _build_repair_log(
        repaired_df,
        {"unit_cost": "outlier", "stock": "clamped", "lead_time_days": None},
    )


def _sales_repairs(raw_df: DataFrame, as_of: date) -> DataFrame:
    sales_df = _with_original_values(
        sales.kept(with_raw_text(raw_df, ["shipping_cost"]), as_of), "shipping_cost"
    )
    return _build_repair_log(
        impute_medians(sales_df, sales.measure(sales_df)), {"shipping_cost": None}
    )


def _feedback_repairs(raw_df: DataFrame) -> DataFrame:
    typed_df = feedback.typed(with_raw_text(raw_df, feedback.FILLED_COLUMNS))
    deduped_df = _with_original_values(
        keep_first(typed_df, FEEDBACK.key, SEQUENCE), *feedback.FILLED_COLUMNS
    )
    feedback_df = feedback.apply_limits(deduped_df)
    reasons = {
        "product_rating": "out_of_range",
        "age": "out_of_range",
        "nps": "clamped",
    }
    return _build_repair_log(
        impute_medians(feedback_df, feedback.measure(feedback_df)), reasons
    )


def _build_repair_log(
    repaired_df: DataFrame, reasons: Mapping[str, str | None]
) -> DataFrame:
    """Return one row per repaired value.

    ``reasons`` maps each column to the reason logged when a successfully parsed value changes.
    """

    def repair_reason(name: str) -> Column:
        return (
            F.when(F.isnull(f"{name}_text"), "missing")
            .when(F.isnull(f"{name}_read"), "unreadable")
            .when(F.expr(f"{name}_read IS DISTINCT FROM {name}"), reasons[name])
        )

    records = (
        {
            "column_name": name,
            SEQUENCE: F.col(SEQUENCE),
            "reason": repair_reason(name),
            "raw_text": F.col(f"{name}_text"),
            "clean_value": F.col(name),
        }
        for name in reasons
    )
    return repaired_df.select(explode_records(records)).filter("reason IS NOT NULL")

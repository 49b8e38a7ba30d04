"""Detect distribution drift between incoming exports and the stored source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import inventory, sales
from tallyhouse.operators.frames import (
    apply_projections,
    alias_columns,
    create_local_frame,
    union_all,
)
from tallyhouse.operators.ranking import rank_all
from tallyhouse.runtime import materialize
from tallyhouse.sources.tables import with_raw_text

INVENTORY_NUMBERS = ("stock", "unit_cost", "reorder_point", "lead_time_days")
INVENTORY_LABELS = ("category", "warehouse")
SALES_NUMBERS = ("quantity", "unit_price", "shipping_cost", "delivery_days")
SALES_LABELS = ("shipping_status", "city", "channel")


def export_drift(
    stored_inventory: DataFrame,
    new_inventory: DataFrame,
    stored_sales: DataFrame,
    new_sales: DataFrame,
) -> DataFrame:
    """Measure per-column drift between raw tables, ignoring missing and unparseable values.

    ``distance`` ranges from 0 (identical distributions) to 1. It is the exact Kolmogorov-Smirnov
    statistic for numeric columns and the total variation distance for standardised categorical
    columns. ``unseen_values`` counts new values that fall outside the stored numeric range or
    whose category is absent from the stored data.
    """
    all_inventory = with_raw_text(
        _union_stored_and_new(stored_inventory, new_inventory), INVENTORY_LABELS
    )
    all_sales = sales.typed(
        with_raw_text(_union_stored_and_new(stored_sales, new_sales), SALES_LABELS)
    )
    unpivoted = [
        _unpivot_cells(
            inventory.standardise(all_inventory), INVENTORY_NUMBERS, INVENTORY_LABELS
        ),
        _unpivot_cells(
            apply_projections(all_sales, sales.label_steps()),
            SALES_NUMBERS,
            SALES_LABELS,
        ),
    ]
    value_counts = materialize(
        union_all(unpivoted)
        .groupBy("column_name", "number", "label")
        .agg(
            F.expr("count_if(NOT is_new) AS stored"), F.expr("count_if(is_new) AS new")
        )
    )
    cumulative_counts = rank_all(
        value_counts, ["column_name", "number", "label"], accumulate=["stored", "new"]
    )

    # One row per column, including the cumulative count offsets from preceding columns.
    window_clause = "OVER (ORDER BY column_name)"
    column_stats = (
        value_counts.groupBy("column_name")
        .agg(
            F.expr("sum(stored) AS stored_values"),
            F.expr("sum(new) AS new_values"),
            F.expr("min(number) FILTER (WHERE stored > 0) AS lowest"),
            F.expr("max(number) FILTER (WHERE stored > 0) AS highest"),
        )
        .selectExpr(
            "*",
            f"sum(stored_values) {window_clause} - stored_values AS stored_before",
            f"sum(new_values) {window_clause} - new_values AS new_before",
        )
    )
    build_diff_expr = (
        "abs(try_divide({}, stored_values) - try_divide({}, new_values))".format
    )
    ks_statistic = f"max({build_diff_expr('stored_running - stored_before', 'new_running - new_before')})"
    is_seen = "coalesce(number BETWEEN lowest AND highest, stored > 0)"
    drift_metrics = (
        cumulative_counts.join(F.broadcast(column_stats), "column_name")
        .groupBy("column_name", "stored_values", "new_values")
        .agg(
            *alias_columns(
                distance=F.expr(
                    f"if(count(number) > 0, {ks_statistic}, sum({build_diff_expr('stored', 'new')}) / 2)"
                ),
                unseen_values=F.expr(f"sum(if({is_seen}, 0, new))"),
            )
        )
    )
    column_names = [
        *INVENTORY_NUMBERS,
        *INVENTORY_LABELS,
        *SALES_NUMBERS,
        *SALES_LABELS,
    ]
    all_columns = create_local_frame(
        value_counts.sparkSession, zip(column_names), "column_name string"
    )
    return all_columns.join(drift_metrics, "column_name", "left").fillna(
        0, ["stored_values", "new_values", "unseen_values"]
    )


def _union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.selectExpr(*new.columns, "false AS is_new").union(
        new.selectExpr("*", "true")
    )


def _unpivot_cells(
    df: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``column_name`` and ``number`` or ``label``."""
    entries = [f"'{name}', double({name}), string(NULL)" for name in numeric_columns]
    entries += [
        f"'{name}', double(NULL), nvl2({name}_text, {name}, NULL)"
        for name in categorical_columns
    ]
    stack_expr = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, number, label)"
    )
    return df.selectExpr("is_new", stack_expr).filter(
        "number IS NOT NULL OR label IS NOT NULL"
    )

"""Profiling of raw values: label variants, parse failures and data quality trends."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.cleaning import feedback, inventory, sales
from tallyhouse.functions.cells import text
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.frames import apply_projections, alias_columns, union_all
from tallyhouse.operators.joins import join_on
from tallyhouse.sources.schemas import SALES, SEQUENCE
from tallyhouse.sources.tables import Tables, with_raw_text


def label_mapping(raw: Tables) -> DataFrame:
    """Return each raw label variant with its standardised value and row count.

    Variants are aggregated first, so each is standardised once instead of once per row.
    """
    label_rules = [
        (raw.inventory, inventory.label_steps()),
        (raw.sales, sales.label_steps()),
        (raw.feedback, [{"ticket_text": feedback.has_ticket().cast("string")}]),
    ]
    return union_all(
        _spellings(df, name, steps) for df, steps in label_rules for name in steps[0]
    )


def parse_failures(raw: Tables) -> DataFrame:
    """Count missing, parsed and unparseable values in each numeric and date column.

    The result also includes each column's most frequent unparseable value.
    """
    outcomes = union_all(
        [
            _count_parse_outcomes(
                raw.inventory, inventory.standardise, inventory.PARSED_COLUMNS
            ),
            _count_parse_outcomes(raw.sales, sales.typed, sales.PARSED_COLUMNS),
            _count_parse_outcomes(
                raw.feedback, feedback.typed, feedback.PARSED_COLUMNS
            ),
        ]
    )
    agg_exprs = [
        "sum(if(NOT is_read AND bad_text IS NULL, count, 0)) AS missing_cells",
        "sum(if(is_read, count, 0)) AS readable_cells",
        "sum(if(bad_text IS NOT NULL, count, 0)) AS unreadable_cells",
        "min_by(bad_text, (-count, bad_text)) FILTER (WHERE bad_text IS NOT NULL)"
        " AS top_unreadable",
    ]
    return outcomes.groupBy("column_name").agg(*map(F.expr, agg_exprs))


def quality_trend(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Report missing values, rule violations and duplicate ids in raw sales by month and channel."""
    group_keys = ["month", "channel"]
    missing_count = sum(text(name).isNull().cast("int") for name in SALES.columns)
    sales_df = sales.validated(raw_sales.withColumn("gaps", missing_count), as_of)
    sales_df = sales_df.withColumn("month", F.trunc("sale_date", "month"))
    counts = sales_df.groupBy(*group_keys).agg(
        *alias_columns(
            row_count=F.count("*"),
            future_count=F.count_if("is_future"),
            bad_quantity_count=F.count_if("bad_quantity"),
            with_id=F.count("transaction_id"),
            null_pct=F.sum("gaps") * 100 / (F.count("*") * len(SALES.columns)),
        )
    )
    # Count duplicates as rows with an id minus first occurrences, which avoids a row-level join.
    first_occurrences = (
        sales_df.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(*(F.min_by(name, SEQUENCE).alias(name) for name in group_keys))
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS first_uses"))
    )
    over_clause = "OVER (PARTITION BY channel ORDER BY month)"
    return (
        join_on(counts, first_occurrences, group_keys, "left")
        .withColumn("sale_month", month_label("month", rules.UNDATED))
        .selectExpr(
            "sale_month",
            "channel",
            "row_count",
            "future_count",
            "bad_quantity_count",
            "with_id - zeroifnull(first_uses) AS repeated_count",
            "null_pct",
            f"if(lag(month) {over_clause} = add_months(month, -1), lag(null_pct) {over_clause}, NULL)"
            " AS previous_null_pct",
        )
    )


def _spellings(
    raw_df: DataFrame, name: str, steps: list[dict[str, Column]]
) -> DataFrame:
    counts = (
        raw_df.groupBy(text(name).alias(name))
        .count()
        .withColumn("raw_value", F.col(name))
    )
    cleaned_df = apply_projections(
        counts, ({name: step[name]} for step in steps if name in step)
    )
    return cleaned_df.selectExpr(
        f"'{name}' AS column_name",
        "raw_value",
        f"{name} AS clean_value",
        "count AS row_count",
    )


def _count_parse_outcomes(
    raw_df: DataFrame, parse: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count each column's values by parse status, grouping failures by their raw text."""
    stack_args = ", ".join(
        f"'{name}', {name} IS NOT NULL, if({name} IS NULL, {name}_text, NULL)"
        for name in columns
    )
    group_keys = ["column_name", "is_read", "bad_text"]
    counts = (
        parse(with_raw_text(raw_df, columns))
        .selectExpr(f"stack({len(columns)}, {stack_args}) AS ({', '.join(group_keys)})")
        .groupBy(*group_keys)
        .count()
    )
    # Add a zero-count row per column so an empty table's columns still appear in the report.
    quoted_names = ", ".join(f"'{name}'" for name in columns)
    return counts.union(
        raw_df.sparkSession.sql(f"SELECT explode(array({quoted_names})), true, NULL, 0")
    )

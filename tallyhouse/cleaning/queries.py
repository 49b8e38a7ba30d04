"""Queries over a data directory that return excluded rows or run a single cleaning step.

The single-step queries help debug unexpected values. Most return one row per cell as
``(column_name, ingest_seq, raw_text, clean_value)``, where ``clean_value`` is that step's output.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning import feedback, inventory, sales, truth
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.operators.frames import apply_projections, union_all, explode_records
from tallyhouse.operators.repair import impute_medians
from tallyhouse.rules import AS_OF
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES, SEQUENCE
from tallyhouse.sources.tables import read_raw, read_table, with_raw_text


def cost_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with an outlier or non-positive cost, before repair."""
    return inventory.cost_exceptions(read_table(spark, data_dir, INVENTORY.table))


def excluded_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales excluded for a future date or non-positive quantity, with exclusion flags."""
    return sales.excluded(read_table(spark, data_dir, SALES.table), as_of)


def excluded_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses dropped as duplicates, with the sequence number of the retained row."""
    return feedback.excluded(read_table(spark, data_dir, FEEDBACK.table))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace numeric parsing of stock, cost, rating, age and NPS, before any repair."""
    raw = read_raw(spark, data_dir)
    return _trace_cleaning_step(
        raw.inventory, inventory.standardise, "stock", "unit_cost"
    ).union(
        _trace_cleaning_step(raw.feedback, feedback.typed, *feedback.FILLED_COLUMNS)
    )


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace parsing of sale dates (day first) and stock count dates (month first)."""
    raw = read_raw(spark, data_dir, with_feedback=False)
    return _trace_cleaning_step(raw.sales, sales.typed, "sale_date").union(
        _trace_cleaning_step(raw.inventory, inventory.standardise, "last_review")
    )


def canonical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace category standardisation for every listing."""
    return _trace_cleaning_step(
        read_table(spark, data_dir, INVENTORY.table), inventory.standardise, "category"
    )


def canonical_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace warehouse code standardisation for every listing."""
    return _trace_cleaning_step(
        read_table(spark, data_dir, INVENTORY.table), inventory.standardise, "warehouse"
    )


def canonical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace city standardisation for every raw sale."""
    return _trace_cleaning_step(
        read_table(spark, data_dir, SALES.table), _standardise_sales_labels, "city"
    )


def fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace shipping status standardisation for every raw sale; nulls default to unknown."""
    return _trace_cleaning_step(
        read_table(spark, data_dir, SALES.table),
        _standardise_sales_labels,
        "shipping_status",
    )


def lead_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace parsing of free-text lead times into days, before imputation."""
    raw = read_table(spark, data_dir, INVENTORY.table)
    return _trace_cleaning_step(raw, inventory.parse_lead_time, "lead_time_days")


def ticket_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each raw response reports a support ticket."""
    responses = feedback.typed(read_table(spark, data_dir, FEEDBACK.table))
    return responses.select(SEQUENCE, "ticket_text", "has_ticket")


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every raw rating and age, with out-of-range values set to null."""
    raw = read_table(spark, data_dir, FEEDBACK.table)
    return _trace_cleaning_step(raw, _apply_feedback_limits, "product_rating", "age")


def clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace clamping of negative stock to zero and of NPS to its valid range."""
    raw = read_raw(spark, data_dir)
    stock_trace = _trace_cleaning_step(raw.inventory, _clamp_stock, "stock")
    return stock_trace.union(
        _trace_cleaning_step(raw.feedback, _apply_feedback_limits, "nps")
    )


def impute_median(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Trace the six median-imputed columns for the retained rows."""
    raw = read_raw(spark, data_dir)
    traces = run_concurrently(
        spark,
        lambda: _trace_cleaning_step(
            raw.inventory, _impute_supply, *inventory.SUPPLY_COLUMNS
        ),
        lambda: _trace_cleaning_step(
            raw.sales, lambda df: sales.clean(df, as_of), "shipping_cost"
        ),
        lambda: _trace_cleaning_step(
            raw.feedback, feedback.clean, *feedback.FILLED_COLUMNS
        ),
    )
    return union_all(traces)


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every unit cost, with outliers and nulls replaced by the inlier median."""
    return _trace_cleaning_step(
        read_table(spark, data_dir, INVENTORY.table), inventory.clean_costs, "unit_cost"
    )


def split_invalid_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Label each raw sale as kept or excluded, with the date and quantity used to validate it."""
    return sales.validated(read_table(spark, data_dir, SALES.table), as_of).selectExpr(
        SEQUENCE,
        "sale_date",
        "quantity",
        f"if({sales.IS_EXCLUDED}, 'excluded', 'kept') AS disposition",
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained row's sequence number and the duplicate count per feedback id."""
    responses = feedback.first_responses(read_table(spark, data_dir, FEEDBACK.table))
    return responses.select(FEEDBACK.key, SEQUENCE, "repeats")


def feedback_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cleaned responses per transaction id."""
    return feedback.aggregate_per_sale(
        feedback.clean(read_table(spark, data_dir, FEEDBACK.table))
    )


def join_catalog(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the listings matching each valid sale, flagging unmatched sales with ``is_ghost``."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.BASIC)
    return truth_df.select(*truth.KEY, "sku_id", "catalog_match", "is_ghost")


def join_feedback(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the feedback columns of each truth row, null for sales without feedback."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    return truth_df.select(
        *truth.KEY, "transaction_id", *truth.COLUMNS_BY_GROUP[ColumnGroup.FEEDBACK]
    )


def sale_financials(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the revenue and margin of each truth row, along with their input columns."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.MARGIN)
    return truth_df.select(
        *truth.KEY,
        "quantity",
        "unit_price",
        "revenue",
        *truth.COLUMNS_BY_GROUP[ColumnGroup.MARGIN],
    )


def delivery_gap(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each truth row's delivery delay in days against the promised lead time."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.SUPPLY)
    return truth_df.select(
        *truth.KEY, "delivery_days", "lead_time_days", "delivery_gap_days"
    )


def active_ticket(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return whether a majority of each truth row's responses report a ticket."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.FEEDBACK)
    return truth_df.select(
        *truth.KEY, "ticket_share", truth.ticket_active().alias("ticket_active")
    )


def review_age(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each truth row's stock count age in days as of the reporting date."""
    truth_df = truth.load_truth(spark, data_dir, as_of, ColumnGroup.BASIC)
    return truth_df.select(
        *truth.KEY, "last_review", truth.review_age(as_of).alias("review_age_days")
    )


def _trace_cleaning_step(
    raw: DataFrame, step: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    trace_records = (
        {
            "column_name": name,
            SEQUENCE: F.col(SEQUENCE),
            "raw_text": F.col(f"{name}_text"),
            "clean_value": F.col(name),
        }
        for name in columns
    )
    return step(with_raw_text(raw, columns)).select(explode_records(trace_records))


def _standardise_sales_labels(raw: DataFrame) -> DataFrame:
    return apply_projections(sales.typed(raw), sales.label_steps())


def _apply_feedback_limits(raw: DataFrame) -> DataFrame:
    return feedback.apply_limits(feedback.typed(raw))


def _clamp_stock(raw: DataFrame) -> DataFrame:
    return inventory.clamp_stock(inventory.standardise(raw))


def _impute_supply(raw: DataFrame) -> DataFrame:
    listings = inventory.standardise(raw)
    return impute_medians(listings, inventory.compute_supply_medians(listings))

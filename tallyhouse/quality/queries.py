"""Data quality queries over a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning import feedback, inventory, sales
from tallyhouse.cleaning.truth import clean_tables
from tallyhouse.quality import drift, ledger, lineage, profile, raw_cells, thresholds
from tallyhouse.rules import AS_OF
from tallyhouse.sources.tables import read_raw, read_table


def table_profile(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each table's row count, column count and null percentage before and after cleaning."""
    raw = read_raw(spark, data_dir)
    return profile.table_profile(raw, clean_tables(raw, as_of))


def cleaning_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return table profiles with the overall health score of each stage."""
    raw = read_raw(spark, data_dir)
    return profile.cleaning_audit(raw, clean_tables(raw, as_of))


def overall_health(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the combined health score of all tables before and after cleaning."""
    raw = read_raw(spark, data_dir)
    return profile.overall_health(raw, clean_tables(raw, as_of))


def column_nulls(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count missing values per column before and after cleaning."""
    raw = read_raw(spark, data_dir)
    return profile.column_nulls(raw, clean_tables(raw, as_of))


def duplicate_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count duplicate ids and full-row duplicates in each raw and clean table."""
    raw = read_raw(spark, data_dir)
    return profile.duplicate_counts(raw, clean_tables(raw, as_of))


def dataset_health(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the health score of each raw and clean table with its underlying metrics."""
    raw = read_raw(spark, data_dir)
    return profile.dataset_health(raw, clean_tables(raw, as_of))


def health_by_stage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the health score of each raw and clean table in long format."""
    raw = read_raw(spark, data_dir)
    return profile.health_by_stage(raw, clean_tables(raw, as_of))


def cleaning_ledger(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each cleaning decision with its affected raw record count and rationale."""
    return ledger.cleaning_ledger(read_raw(spark, data_dir), as_of)


def decision_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count flagged, removed and imputed records by decision type."""
    return ledger.decision_totals(cleaning_ledger(spark, data_dir, as_of))


def exclusion_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the violations of each cleaning rule and the rows actually removed."""
    return ledger.exclusion_counts(read_raw(spark, data_dir), as_of)


def skew_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of raw stock, unit cost and shipping cost."""
    return ledger.skew_diagnosis(read_raw(spark, data_dir, with_feedback=False))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit cost and delivery time outliers with their IQR fences."""
    return thresholds.iqr_outliers(read_raw(spark, data_dir, with_feedback=False))


def imputation_values(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the medians used for imputation and the number of values each one fills."""
    return thresholds.imputation_values(read_raw(spark, data_dir), as_of)


def approx_cleaning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR fences of the raw numeric columns."""
    return thresholds.approx_cleaning_thresholds(read_raw(spark, data_dir))


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw label variant to its standardised value."""
    return raw_cells.label_mapping(read_raw(spark, data_dir))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable values in each numeric and date column."""
    return raw_cells.parse_failures(read_raw(spark, data_dir))


def repair_log(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return every numeric value changed by cleaning, with its raw text and reason."""
    return lineage.repair_log(read_raw(spark, data_dir), as_of)


def cleaning_impact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how much reported margin depends on imputed or replaced costs."""
    return lineage.cleaning_impact(
        read_raw(spark, data_dir, with_feedback=False), as_of
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile raw sales with the truth table by month."""
    return lineage.revenue_reconciliation(
        read_raw(spark, data_dir, with_feedback=False), as_of
    )


def iterative_cost_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost bounds per category by trimming IQR outliers until convergence."""
    inventory_df = inventory.standardise(read_table(spark, data_dir, "raw_inventory"))
    return thresholds.iterative_cost_trim(inventory_df)


def quality_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report missing values and rule violations in raw sales by month and channel."""
    return raw_cells.quality_trend(
        read_table(spark, data_dir, "raw_transactions"), as_of
    )


def feedback_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the responses that join to the truth table, and the unmatched ones by reason."""
    sales_df = sales.validated(read_table(spark, data_dir, "raw_transactions"), as_of)
    feedback_df = feedback.clean(read_table(spark, data_dir, "raw_feedback"))
    return lineage.feedback_coverage(sales_df, feedback_df)


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between incoming exports and the stored source tables."""
    tables = (
        "raw_inventory",
        "inventory_updates",
        "raw_transactions",
        "transaction_updates",
    )
    return drift.export_drift(*(read_table(spark, data_dir, table) for table in tables))

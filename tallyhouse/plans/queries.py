"""Batch jobs exposed as queries over a directory of raw Parquet tables.

Each job publishes its tables under ``output_dir`` and returns the persisted result. The default
is a new directory in the cluster's shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import overview
from tallyhouse.analytics.facts import load_facts
from tallyhouse.analytics.filters import load_filters
from tallyhouse.cleaning import inventory, sales
from tallyhouse.cleaning.truth import ColumnGroup, build_truth
from tallyhouse.plans import (
    audit,
    dashboard,
    ingest,
    merge,
    processed,
    reconcile,
    refresh,
    report,
)
from tallyhouse.quality import profile
from tallyhouse.rules import AS_OF
from tallyhouse.runtime import scratch_folder, repartition_to_cores
from tallyhouse.sources.schemas import SALES, SEQUENCE, Source
from tallyhouse.sources.store import Store, open_store
from tallyhouse.sources.tables import read_raw, read_table


def clean_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise and repair the product master, and copy cost exceptions to a separate table."""
    with open_store(spark, output_dir).draft() as draft:
        return processed.write_inventory(
            draft, read_table(spark, data_dir, "raw_inventory")
        )


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and standardise valid sales, and write invalid sales to the excluded table."""
    with open_store(spark, output_dir).draft() as draft:
        return processed.write_sales(
            draft, read_table(spark, data_dir, "raw_transactions"), as_of
        )


def clean_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the first response for each ID, and write duplicates to the excluded table."""
    with open_store(spark, output_dir).draft() as draft:
        return processed.write_feedback(
            draft, read_table(spark, data_dir, "raw_feedback")
        )


def truth_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each valid sale with product attributes, feedback, revenue, margin and ghost flag."""
    raw = read_raw(spark, data_dir)
    truth = build_truth(
        raw._replace(sales=repartition_to_cores(raw.sales, SEQUENCE)), as_of
    )
    with open_store(spark, output_dir).draft() as draft:
        return processed.write_truth(draft, truth, as_of)


def build_with_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the clean, excluded, truth and audit tables in one run."""
    return audit.build_with_audit(
        read_raw(spark, data_dir), open_store(spark, output_dir), as_of
    )


def quality_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the clean and excluded tables and compare them with the raw tables."""
    raw = read_raw(spark, data_dir)
    with open_store(spark, output_dir).draft() as draft:
        clean, excluded = processed.write_cleaned(draft, raw, as_of)
    return profile.quality_comparison(raw, clean, excluded)


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse point-of-sale files by header name, and quarantine invalid files and lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return ingest.ingest_lines(lines, open_store(spark, output_dir))


def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write KPIs by month, category and warehouse, including all subtotals."""
    cube = overview.kpi_cube(
        load_facts(spark, data_dir, as_of, ColumnGroup.MARGIN | ColumnGroup.FEEDBACK)
    )
    with open_store(spark, output_dir).draft() as draft:
        return draft.write("kpi_cube", cube)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Persist the truth table and use it to compute dashboard panels for every saved filter."""
    store = open_store(spark)
    output_store = open_store(spark, output_dir)
    truth_table(spark, data_dir, as_of, store.root)
    filters = load_filters(read_table(spark, data_dir, "saved_filters"))
    return dashboard.refresh_dashboard(
        spark, store.root, filters, output_store.root
    ).panels


def summary_document(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the aggregates-only JSON summary and return its metrics."""
    truth = build_truth(
        read_raw(spark, data_dir), as_of, ColumnGroup.MARGIN | ColumnGroup.FEEDBACK
    )
    return report.write_summary(truth, as_of, open_store(spark, output_dir))


def filter_summaries(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Persist the truth table and use it to write a JSON summary for every saved filter."""
    store = open_store(spark)
    truth_table(spark, data_dir, as_of, store.root)
    filters = load_filters(read_table(spark, data_dir, "saved_filters"))
    return report.write_filter_summaries(store, filters, open_store(spark, output_dir))


def reconcile_ghost_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill ghost sale margins from the updated master, and flag unresolved sales for review."""
    return reconcile.reconcile_ghost_sales(
        sales.clean(read_table(spark, data_dir, "raw_transactions"), as_of),
        inventory.standardise(read_table(spark, data_dir, "raw_inventory")),
        merge.load_current_master(spark, data_dir, as_of),
        open_store(spark, output_dir),
    )


def findings_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer the five business questions and write the supporting table for each answer."""
    truth = truth_table(spark, data_dir, as_of)
    return report.write_findings(truth, as_of, open_store(spark, output_dir))


def inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert stock recounts and new products into the stored master, keeping one row per SKU."""
    store = _open_seeded_store(spark, data_dir, "raw_inventory", output_dir)
    return merge.upsert_inventory(
        store, read_table(spark, data_dir, "inventory_updates"), as_of
    )


def transactions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving sales into the stored raw sales."""
    store = _open_seeded_store(spark, data_dir, "raw_transactions", output_dir)
    return merge.upsert_sales(store, read_table(spark, data_dir, "transaction_updates"))


def truth_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply incremental exports to the processed store and return the monthly restatement."""
    store = open_store(spark, output_dir)
    if processed.TRUTH not in store.current().tables:
        processed.build(read_raw(spark, data_dir), store, as_of)
    return refresh.refresh_truth(
        store,
        read_table(spark, data_dir, "inventory_updates"),
        read_table(spark, data_dir, "transaction_updates"),
        as_of,
    )


def _open_seeded_store(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str | None
) -> Store:
    """Open a store and seed it with the raw table if that table does not exist yet."""
    store = open_store(spark, output_dir)
    if table_name not in store.current().tables:
        store.publish({table_name: read_table(spark, data_dir, table_name)})
    return store

"""Build the findings report and JSON summary, each from a single truth table and as-of date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.analytics import (
    catalog,
    loyalty,
    profit,
    service,
    stock_counts,
    summary,
)
from tallyhouse.analytics.facts import sale_facts
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.operators.frames import prepend_literals, union_all
from tallyhouse.operators.ranking import top_rows
from tallyhouse.plans import processed
from tallyhouse.sources.store import Store

FINDINGS = "findings"
SUMMARY_ENTRIES = "summary_entries"
SUMMARY_DOCUMENT = "summary_document"
FILTER_ENTRIES = "filter_summary_entries"
FILTER_DOCUMENTS = "filter_summaries"

# Analyses that support the findings. Each is published as a table named after its function.
ANALYSES = (
    profit.worst_sku_detail,
    profit.loss_exposure,
    service.warehouse_scorecard,
    service.critical_zones,
    service.city_delivery_corr,
    catalog.ghost_share,
    loyalty.overstocked_unloved,
    stock_counts.stale_warehouses,
    stock_counts.review_ticket_corr,
)


def write_findings(truth: DataFrame, as_of: date, store: Store) -> DataFrame:
    """Publish the key findings for the five business questions and their supporting tables.

    ``truth`` is scanned once per analysis, so it should be a persisted table.
    """
    facts = sale_facts(truth, as_of)
    with store.draft() as draft:
        draft.notes["as_of"] = as_of.isoformat()
        tables = draft.write_all(
            {analysis.__name__: analysis(facts) for analysis in ANALYSES}
        )
        return draft.write(FINDINGS, _build_headlines(tables))


def write_summary(truth: DataFrame, as_of: date, store: Store) -> DataFrame:
    """Publish the summary as a JSON document and a metrics table, and return the table."""
    with store.draft() as draft:
        draft.notes["as_of"] = as_of.isoformat()
        entries = draft.write(
            SUMMARY_ENTRIES, summary.summary_entries(sale_facts(truth, as_of))
        )
        draft.write(SUMMARY_DOCUMENT, summary.build_summary_document(entries), "json")
        return entries


def write_filter_summaries(
    store: Store, filters: Mapping[int, SaleFilter], output_store: Store
) -> DataFrame:
    """Publish a summary per filter from the persisted truth table, partitioned by ``filter_id``."""
    truth, as_of = processed.read_truth(store.current())
    with output_store.draft() as draft:
        draft.notes["as_of"] = as_of.isoformat()
        entries = summary.summary_entries_per_filter(sale_facts(truth, as_of), filters)
        entries = draft.write(FILTER_ENTRIES, entries)
        documents = summary.build_summary_document(entries, ["filter_id"])
        draft.write(FILTER_DOCUMENTS, documents, "json", partitions=["filter_id"])
        return entries


def _build_headlines(tables: dict[str, DataFrame]) -> DataFrame:
    def get_top_row(table_name: str) -> DataFrame:
        return tables[table_name].filter("sort_order = 1")

    worst_channel = top_rows(
        tables["loss_exposure"].filter("NOT is_total"), ["loss", "channel"], 1
    )
    overstocked_low_nps = tables["overstocked_unloved"].filter("high_stock AND low_nps")
    headlines = [
        (1, "worst_sku", get_top_row("worst_sku_detail"), "sku_id", "margin"),
        (1, "worst_channel", worst_channel, "channel", "loss"),
        (2, "worst_warehouse", get_top_row("warehouse_scorecard"), "warehouse", "nps"),
        (2, "worst_zone", get_top_row("critical_zones"), "zone", "nps"),
        (2, "strongest_city", get_top_row("city_delivery_corr"), "city", "pearson"),
        (3, "ghost_share", tables["ghost_share"], "'all'", "share_pct"),
        (4, "overstocked_unloved", overstocked_low_nps, "category", "nps"),
        (
            5,
            "stalest_warehouse",
            get_top_row("stale_warehouses"),
            "warehouse",
            "review_age_days",
        ),
        (5, "review_ticket_corr", tables["review_ticket_corr"], "'all'", "pearson"),
    ]
    return union_all(
        prepend_literals(
            df.selectExpr(f"{subject_expr} AS subject", f"{amount_expr} AS amount"),
            question=question,
            finding=finding,
        )
        for question, finding, df, subject_expr, amount_expr in headlines
    )

"""Build the summary used for written recommendations: aggregates only, with no sale-level data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import overview, profit, service
from tallyhouse.analytics.facts import Keys, roll_up_many
from tallyhouse.analytics.filters import (
    SaleFilter,
    roll_up_per_filter,
    pad_missing_filters,
)
from tallyhouse.operators.frames import union_all, explode_records
from tallyhouse.runtime import run_concurrently

# JSON keys of the summary document: one per KPI, and one for each of the three maps.
KPI_KEYS = {
    "total_revenue": "ingreso_total",
    "total_margin": "margen_total",
    "margin_pct": "margen_pct",
    "ghost_sales": "ventas_fantasma",
    "ghost_revenue": "ingreso_fantasma",
    "mean_nps": "nps_promedio",
    "ticket_pct": "tickets_pct",
}
LOWEST_MARGINS = "top_margenes_negativos"
CITY_SCORES = "ciudades_nps"
WAREHOUSE_TICKETS = "bodegas_tickets"

KPI_SECTION = "kpi"

_SKU = ("sku_id",)
_GRAINS = (_SKU, service.ZONE)
_METRICS = ("sales", "ghosts", "tickets", "revenue", "ghost_revenue", "margin", "nps")


def summary_entries(facts: DataFrame) -> DataFrame:
    """Compute all summary metrics as ``(section, entry, amount)`` rows in a single scan."""
    return _build_entries(*roll_up_many(facts, _GRAINS, _METRICS), within=())


def summary_entries_per_filter(
    facts: DataFrame, filters: Mapping[int, SaleFilter]
) -> DataFrame:
    """Compute ``summary_entries`` for the sales matching each filter.

    SKUs have high cardinality and need only margin and revenue, so they are rolled up separately
    from zones. ``facts`` is scanned once per rollup and should come from a stored table.
    """
    (by_sku,), (by_zone,) = run_concurrently(
        facts.sparkSession,
        lambda: roll_up_per_filter(
            facts, filters, [_SKU], ["margin", "revenue"], gather_by=_SKU
        ),
        lambda: roll_up_per_filter(facts, filters, [service.ZONE], _METRICS),
    )
    return _build_entries(
        by_sku, pad_missing_filters(by_zone, filters), within=("filter_id",)
    )


def build_summary_document(entries: DataFrame, within: Keys = ()) -> DataFrame:
    """Pivot the entries into a row of seven KPIs and three maps, to be written as JSON.

    A document has one entry per city and per warehouse, so it does not grow with sales volume.
    """
    kpi_columns = [
        F.expr(
            f"max(amount) FILTER (WHERE section = '{KPI_SECTION}' AND entry = '{key}')"
        )
        .cast("bigint" if name == "ghost_sales" else "double")
        .alias(key)
        for name, key in KPI_KEYS.items()
    ]
    return entries.groupBy(*within).agg(
        *kpi_columns,
        _section_map(LOWEST_MARGINS, ordered_by="amount"),
        _section_map(CITY_SCORES, ordered_by="entry"),
        _section_map(WAREHOUSE_TICKETS, ordered_by="entry"),
    )


def _build_entries(by_sku: DataFrame, by_zone: DataFrame, within: Keys) -> DataFrame:
    kpis = explode_records(
        {"entry": key, "amount": F.expr(f"double({name})")}
        for name, key in KPI_KEYS.items()
    )
    sections = {
        KPI_SECTION: overview.executive_kpis(by_zone, within).select(*within, kpis),
        LOWEST_MARGINS: profit.lowest_margin_skus(by_sku, within).drop("sort_order"),
        CITY_SCORES: service.city_nps(by_zone, within),
        WAREHOUSE_TICKETS: service.warehouse_ticket_pct(by_zone, within),
    }
    return union_all(
        section_df.toDF(*within, "entry", "amount").selectExpr(
            *within, f"'{name}' AS section", "entry", "amount"
        )
        for name, section_df in sections.items()
    )


def _section_map(section: str, ordered_by: str) -> Column:
    collect_sql = f"collect_list(struct({ordered_by} AS place, entry, amount))"
    sorted_entries = F.sort_array(
        F.expr(f"{collect_sql} FILTER (WHERE section = '{section}')")
    )
    return F.map_from_arrays(sorted_entries["entry"], sorted_entries["amount"]).alias(
        section
    )

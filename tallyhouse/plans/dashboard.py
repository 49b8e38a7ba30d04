"""Compute dashboard metrics for all saved filters at once from the persisted truth table.

One scan pre-aggregates the truth table into small rollups by dimension. A second, column-pruned
scan aggregates it by SKU. All panels for all filters are computed from these rollups.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import (
    catalog,
    loyalty,
    overview,
    profit,
    service,
    stock_counts,
)
from tallyhouse.analytics.facts import Keys, sale_facts
from tallyhouse.analytics.filters import (
    SaleFilter,
    filter_domains,
    roll_up_per_filter,
    pad_missing_filters,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import processed
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.store import Store

Analysis = Callable[[DataFrame, Keys], DataFrame]

# Maps each analysis to its grouping keys. The function name is used as the panel name.
LABEL_PANELS: dict[Analysis, tuple[str, ...]] = {
    overview.executive_kpis: (),
    overview.monthly_trend: ("sale_month",),
    service.city_service: ("city",),
    service.critical_zones: ("city", "warehouse"),
    catalog.ghost_revenue: ("is_ghost",),
    profit.channel_profit: ("channel",),
    service.status_volume: ("shipping_status",),
    service.warehouse_scorecard: ("warehouse",),
    loyalty.category_loyalty: ("category",),
    loyalty.category_ratings: ("category",),
    stock_counts.warehouse_risk: ("warehouse",),
}
SKU_PANELS: tuple[Analysis, ...] = (profit.loss_making_skus, profit.online_loss_skus)

# Rollup grains that together cover the grouping keys of every panel in LABEL_PANELS.
GRAINS = (
    ("channel", "shipping_status", "is_ghost"),
    ("sale_month", "category"),
    ("city", "warehouse"),
)

_FILTER_KEYS = ("filter_id",)


class Dashboard(NamedTuple):
    """Per-filter panel metrics and the two filter-independent tables."""

    panels: DataFrame
    correlation_matrix: DataFrame
    filter_domains: DataFrame


def refresh_dashboard(
    spark: SparkSession,
    processed_dir: str,
    filters: Mapping[int, SaleFilter],
    output_dir: str,
) -> Dashboard:
    """Compute and publish the dashboard from a processed store without rerunning cleaning."""
    truth, as_of = processed.read_truth(Store(spark, processed_dir).current())
    with Store(spark, output_dir).draft() as draft:
        tables = run_concurrently(
            spark,
            lambda: draft.write("panels", panels(sale_facts(truth, as_of), filters)),
            lambda: draft.write(
                "correlation_matrix", overview.correlation_matrix(truth)
            ),
            lambda: draft.write("filter_domains", filter_domains(truth)),
        )
    return Dashboard(*tables)


def panels(facts: DataFrame, filters: Mapping[int, SaleFilter]) -> DataFrame:
    """Return all panel metrics as ``(filter_id, panel, group_1, group_2, measure, amount)``."""
    sku_facts = facts.withColumn(
        "channel", F.expr(f"if({profit.IS_ONLINE}, channel, NULL)")
    )
    sku_grain = ("sku_id", "channel")
    sku_measures = ["margin", "revenue", "units"]
    label_rollups, (sku_rollup,) = run_concurrently(
        facts.sparkSession,
        lambda: roll_up_per_filter(facts, filters, GRAINS),
        lambda: roll_up_per_filter(
            sku_facts, filters, [sku_grain], sku_measures, ["sku_id"]
        ),
    )

    def get_rollup(keys: Keys) -> DataFrame:
        grain = next(grain for grain in GRAINS if set(keys) <= set(grain))
        rollup = label_rollups[GRAINS.index(grain)]
        return rollup if keys else pad_missing_filters(rollup, filters)

    return union_all(
        [
            *(
                _unpivot_panel(panel, get_rollup(keys), keys)
                for panel, keys in LABEL_PANELS.items()
            ),
            *(_unpivot_panel(panel, sku_rollup, ("sku_id",)) for panel in SKU_PANELS),
        ]
    )


def _unpivot_panel(analysis: Analysis, facts: DataFrame, keys: Keys) -> DataFrame:
    panel = analysis(facts, _FILTER_KEYS)
    measure_columns = [
        name
        for name, dtype in panel.dtypes
        if dtype in ("int", "bigint", "double") and name not in _FILTER_KEYS
    ]
    first_key, second_key, *_ = (*keys, "NULL", "NULL")
    map_entries = ", ".join(f"'{name}', double({name})" for name in measure_columns)
    return panel.selectExpr(
        "filter_id",
        f"'{analysis.__name__}' AS panel",
        f"string({first_key}) AS group_1",
        f"string({second_key}) AS group_2",
        f"explode(map({map_entries})) AS (measure, amount)",
    )

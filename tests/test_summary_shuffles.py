"""Test that per-filter summaries shuffle only margin and revenue by SKU, once for all filters."""

import re

from tallyhouse import runtime
from tallyhouse.analytics import facts, summary
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.rules import AS_OF


def test_sku_shuffle_has_only_totals_and_no_filter_id(
    spark, awkward_dir, monkeypatch, capsys
):
    rollups = []

    def materialize(df):
        rollups.append(df)
        return runtime.materialize(df)

    monkeypatch.setattr(facts, "materialize", materialize)
    sales = facts.load_facts(
        spark, awkward_dir, AS_OF, ColumnGroup.MARGIN | ColumnGroup.FEEDBACK
    )
    filters = {1: SaleFilter(), 2: SaleFilter(categories=("Laptops",))}
    summary.summary_entries_per_filter(sales, filters).explain()

    (sku_df,) = (df for df in rollups if "sku_id" in df.columns)
    assert facts.partial_agg_names(sku_df) == facts.partial_agg_names(
        sales, ["margin", "revenue"]
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    sku_shuffle_keys = [keys for keys in shuffle_keys if "sku_id" in keys]
    assert sku_shuffle_keys and not any(
        "filter_id" in keys for keys in sku_shuffle_keys
    )

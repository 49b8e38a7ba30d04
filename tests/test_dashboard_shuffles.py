"""Test that SKU panel shuffle volume does not grow with the number of filters."""

import re

from tallyhouse.analytics.facts import load_facts
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.plans import dashboard
from tallyhouse.rules import AS_OF


def test_skus_are_not_shuffled_once_per_filter(spark, awkward_dir, capsys):
    facts = load_facts(spark, awkward_dir, AS_OF, ColumnGroup.ALL)
    dashboard.panels(
        facts, {1: SaleFilter(), 2: SaleFilter(categories=("Laptops",))}
    ).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    sku_shuffle_keys = [keys for keys in shuffle_keys if "sku_id" in keys]
    assert sku_shuffle_keys and not any(
        "filter_id" in keys for keys in sku_shuffle_keys
    )

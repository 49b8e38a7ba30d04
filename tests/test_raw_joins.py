"""Test that joining raw tables into the truth table shuffles only sales that may have feedback."""

from tallyhouse.cleaning import truth
from tallyhouse.operators import joins
from tallyhouse.plans import queries
from tallyhouse.rules import AS_OF
from tallyhouse.sources.tables import read_raw


def test_sales_are_parsed_only_after_bloom_filter_split(
    spark, awkward_dir, large_lookups, capsys
):
    cleaned, _ = truth.prepare_tables(read_raw(spark, awkward_dir), AS_OF)
    for split_df in joins.split_by_bloom_flag(cleaned.sales):
        split_df.explain()
        above_filter, below_filter = capsys.readouterr().out.split("Filter", 1)
        assert "AS unit_price" in above_filter and "AS unit_price" not in below_filter

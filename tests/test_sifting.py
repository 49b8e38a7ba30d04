"""Test that Bloom filtering avoids shuffling rows that cannot match a large lookup table."""

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans import merge
from tallyhouse.sources.schemas import SALES
from tests.comparing import assert_same_rows
from tests.made_up import create_raw_df


@pytest.mark.parametrize(("blocks", "most"), [(joins.MAX_BLOCKS, 800), (4, 4000)])
def test_bloom_filter_preserves_rows_and_matches(
    spark, large_lookups, monkeypatch, blocks, most
):
    monkeypatch.setattr(joins, "MAX_BLOCKS", blocks)
    df = spark.range(5000).selectExpr("id", "string(nullif(id, 0)) AS code")
    candidates, unmatched = joins.split_by_bloom_filter(
        df, df.filter("id % 10 = 0"), "code"
    )
    assert_same_rows(candidates.union(unmatched).collect(), df.collect())
    assert unmatched.filter("id % 10 = 0").isEmpty()
    assert candidates.count() < most


def test_merge_excludes_most_unchanged_sales_from_join(
    spark, large_lookups, rows_given_to
):
    join_input_counts = rows_given_to(merge, "lookup_join")
    ids = [None, "T7", *(f"T{i}" for i in range(500))]
    existing = create_raw_df(spark, SALES, *({"transaction_id": key} for key in ids))
    updates = create_raw_df(
        spark, SALES, {"transaction_id": "T7"}, {"transaction_id": "new"}, {}
    )
    merged = merge.merge_sales(existing, updates).select("transaction_id", "outcome")
    unchanged = [(key, "unchanged") for key in ids if key != "T7"]
    assert_same_rows(
        merged.collect(), [*unchanged, ("T7", "updated"), ("new", "inserted")]
    )
    assert max(join_input_counts) < 20

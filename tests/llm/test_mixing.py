from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "huge": 1.0,
    "small": 5.0,
    "middle": 2.0,
    None: 1.0,
    "wordless": 1.0,
    "negative": -1.0,
}


def weights_table(spark, weights):
    return table(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes, weights, scale, max_epochs):
    targets, remaining_budget = dict.fromkeys(sizes, 0), scale * sum(sizes.values())
    active_sources = {source for source in sizes if weights.get(source, 0) > 0}
    while active_sources:
        words_per_weight = remaining_budget / sum(
            weights[source] for source in active_sources
        )
        targets |= {
            s: min(words_per_weight * weights[s], max_epochs * sizes[s])
            for s in active_sources
        }
        capped_sources = {
            source
            for source in active_sources
            if targets[source] < words_per_weight * weights[source]
        }
        if not capped_sources:
            break
        remaining_budget -= sum(targets[source] for source in capped_sources)
        active_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["huge"] * 300 + ["small"] * 5 + ["middle"] * 120 + ["unlisted", "negative"]
    )
    rows = [
        (n, source, generate_text(n, 1 + n % 40)) for n, source in enumerate(sources)
    ]
    rows += [(None, None, text) for text in EDGE_CASE_TEXTS]
    return [*rows, (1000, "wordless", None), (1001, "huge", generate_text(5, 20_000))]


@pytest.mark.parametrize(("scale", "max_epochs"), [(0.2, 1), (1.5, 2.5), (9, 2)])
def test_allocates_exact_word_budget_per_source(spark, rows, scale, max_epochs):
    docs = table(spark, rows, SCHEMA).withColumn(
        "draw", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    actual = mixing.allocate_word_budgets(
        docs, weights_table(spark, WEIGHTS), scale, max_epochs
    ).collect()
    assert len(actual) == len(rows)

    by_source = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.draw):
        assert row.size == len(split_words(row.text))
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, WEIGHTS, scale, max_epochs
    ).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        remaining_budget = min(int(target + 0.5), int(max_epochs * sizes[source]))
        expected = [0] * len(source_rows)
        while remaining_budget:
            for index, row in enumerate(source_rows):
                expected[index] += min(row.size, remaining_budget)
                remaining_budget -= min(row.size, remaining_budget)
        assert [row.taken for row in source_rows] == expected


def test_mixed_word_counts_match_allocations(spark, rows):
    docs = add_conflicting_columns(table(spark, rows, SCHEMA))
    weights = weights_table(spark, WEIGHTS)
    mixed_rows = mixing.mix(docs, weights, 1.5, 2).collect()
    allocations = (
        mixing.allocate_word_budgets(docs.repartition(7), weights, 1.5, 2)
        .filter("doc_id >= 0")
        .collect()
    )
    original_texts = {row.doc_id: row.text for row in allocations}
    word_counts = Counter()
    for row in mixed_rows:
        assert (row["size"], row["row"]) == ("mine", "mine") and row.epoch in (0, 1)
        if row.doc_id is not None:
            assert original_texts[row.doc_id].startswith(row.text)
            word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {row.doc_id: row.taken for row in allocations if row.taken}


def test_duplicate_rows_are_truncated_equally(spark):
    docs = table(spark, [(1, "only", "a b\nc d e")] * 4, SCHEMA).withColumn(
        "n_chars", F.lit(9)
    )
    mixed_df = mixing.mix(docs, weights_table(spark, {"only": 1.0}), scale=0.7)
    assert [(row.text, row.n_chars) for row in mixed_df.collect()] == [
        ("a b\nc", 5)
    ] * 4


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], SCHEMA)
    assert mixing.mix(docs, mixing.round_robin_weights(docs, [1])).collect() == []


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "s10", "s2", "\uffff", "\U00010000", None]
    docs = table(spark, [(1, source, "") for source in sources * 2], SCHEMA)
    actual = dict(mixing.round_robin_weights(docs, [3, 1, 2]).collect())
    assert [actual[source] for source in sources] == [3, 1, 2, 3, 1, 2, 3]


def test_source_mix_query_increases_word_count_by_half_without_python_udfs(
    spark, small_dir
):
    result_df = queries.source_mix(spark, small_dir)
    actual = result_df.collect()
    assert sum(r.taken for r in actual) == pytest.approx(
        1.5 * sum(r.size for r in actual), abs=10
    )
    assert all(row.taken <= 2 * row.size for row in actual)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

"""Data skew tests: one source, host, payload or text dominates, and no lookup can be broadcast."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, warc
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.quality_rules import evaluate_documents
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.url_filter import filter_urls
from tallyhouse.operators import joins

HOT = joins.MIN_SKEWED_ROWS + 10_000
OTHERS = 2_000


@pytest.fixture
def docs(spark, monkeypatch):
    """Return synthetic documents, also usable as pages. Hot-key rows share one three-word text."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    unique_text_expr = (
        "concat_ws(' ', transform(sequence(1, 12), n -> 'w' || id || 'x' || n))"
    )
    return spark.range(HOT + OTHERS).selectExpr(
        "id AS doc_id",
        "id AS page_id",
        f"if(id < {HOT}, 'hot', 'site' || id % 20) AS source",
        "'http://' || source || '.org/' || id AS url",
        f"if(id < {HOT}, 'buy it now', {unique_text_expr}) AS text",
        "text AS html",
    )


@pytest.fixture
def always_shuffling(spark):
    """Disable AQE partition coalescing and automatic broadcast joins for these small tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def count_by(df, *columns):
    return {tuple(row[:-1]): row[-1] for row in df.groupBy(*columns).count().collect()}


def test_skewed_source_gets_exact_budget_across_partitions(docs, always_shuffling):
    allocated_df = mixing.allocate_word_budgets(
        docs, mixing.round_robin_weights(docs, [1]), scale=0.5
    )
    by_partition = allocated_df.filter("source = 'hot'").groupBy(F.spark_partition_id())
    _, row_counts, word_counts = zip(
        *by_partition.agg(F.count("*"), F.sum("taken")).collect(), strict=True
    )
    assert sum(word_counts) == (3 * HOT + 12 * OTHERS) / 2 - 12 * OTHERS
    assert sum(row_counts) == HOT and max(row_counts) < 0.7 * HOT


def test_quality_and_url_filters_handle_skewed_host(docs):
    assert count_by(evaluate_documents(docs), "host_blocked", "kept") == {
        (True, False): HOT,
        (False, True): OTHERS,
    }
    verdicts_df = filter_urls(docs, docs.selectExpr("url", "source = 'hot' AS is_bad"))
    assert count_by(verdicts_df, "verdict") == {("block",): HOT, ("allow",): OTHERS}


def test_skewed_payload_is_archived_once(spark, docs, tmp_path):
    warc.write_warc(docs, f"{tmp_path}/crawl")
    index_df = warc.index_pages(warc.read_warc(spark, f"{tmp_path}/crawl"))
    assert count_by(index_df, "refers_to") == {(HOT - 1,): HOT - 1, (None,): OTHERS + 1}


def test_counts_exact_duplicates_without_pairwise_comparison(docs):
    assert count_by(jaccard_join(docs), "n_links") == {(HOT - 1,): HOT, (0,): OTHERS}


def test_skewed_passage_is_retained_only_in_first_document(docs):
    assert count_by(remove_repeats(docs, 3), "n_removed") == {
        (3,): HOT - 1,
        (0,): OTHERS + 1,
    }

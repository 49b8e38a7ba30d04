import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import importance, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs, labels = (
        queries.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    predictions_df = importance.select_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = predictions_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    counts = Counter(map(tuple, held_out_df.select("quality", "kept").collect()))
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts[1, False])
    assert counts[1, True] + counts[0, False] >= 0.93 * counts.total()


def test_samples_documents_in_proportion_to_weight(spark):
    # One unigram gives a document three times the importance weight of the others.
    (unigram,), _, _ = importance._extract_features(
        pa.array(["heavy"]), importance.BUCKETS
    )
    log_ratios = np.zeros(importance.BUCKETS)
    log_ratios[unigram] = math.log(3) / importance.PASSAGE_TOKENS
    docs = table(spark, enumerate(["heavy", "light"] * 20_000))
    actual = importance.resample(
        docs, importance.ImportanceModel(log_ratios), 1000
    ).collect()

    sample_counts = Counter(row.text for row in actual if row.kept)
    assert sample_counts.total() == 1000 and sample_counts["heavy"] == pytest.approx(
        750, abs=45
    )
    actual.sort(key=lambda row: -row.sample_key)
    assert all(row.kept for row in actual[:1000])


def test_weights_are_independent_of_partitioning(spark):
    docs = table(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, 50, 30 + n) for n in range(40))]
        ),
    )
    model = importance.fit(docs.filter("doc_id > 30"), docs)
    single_partition, multi_partition = (
        importance.add_importance_weights(docs.repartition(n), model).collect()
        for n in (1, 7)
    )
    assert set(single_partition) == set(multi_partition)


def test_keeps_edge_case_rows_with_tokens_when_labels_are_unusable(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 80_000)),
        (50, "twice"),
        (50, "twice"),
    ]
    labels = table(spark, [(None, 0), (3, None), (999, 0)], LABELS_SCHEMA)
    actual = importance.select_quality(
        add_conflicting_columns(table(spark, rows)), labels
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.kept == bool(split_words(row.text)) and row["row"] == "mine"
        for row in actual
    )


def test_conflicting_labels_resolve_to_low_quality(spark):
    labels = table(spark, [(1, 1), (1, 0), (1, 1)], LABELS_SCHEMA)
    assert (
        not importance.select_quality(table(spark, [(1, "a text")]), labels)
        .first()
        .kept
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        importance.select_quality(
            table(spark, []), table(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )

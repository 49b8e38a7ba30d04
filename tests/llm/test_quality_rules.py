import random
import re
from collections import Counter

import pytest

from tallyhouse.llm import queries, shrinkage
from tallyhouse.llm.quality_rules import MEASURES, apply_rules, evaluate_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def compute_expected_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [generate_text(seed, seed, vocabulary=2 + seed % 3) for seed in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \na\r\n\n#<b>&",
        "a a a a a",
        "a a a a a a",
    ]
    texts.append(generate_text(1, 60_000, vocabulary=12))
    actual = apply_rules(
        add_conflicting_columns(table(spark, enumerate(texts)))
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected = compute_expected_metrics(row.text)
        assert tuple(row[name] for name in MEASURES) == expected
        assert row.base_failed == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert row["row"] == "mine"


def test_blocks_host_only_with_sufficient_evidence(spark):
    # Map each host to its (failing, passing) document counts.
    host_counts = {f"usual{n}": (2 + n % 5, 30) for n in range(40)}
    host_counts |= {"farm": (32, 8), "unlucky": (2, 1), None: (20, 1)}
    rows = [
        (None, host, text)
        for host, (n_failing, n_passing) in host_counts.items()
        for text in ["buy $$$ now"] * n_failing + [generate_text(1, 30)] * n_passing
    ]
    actual = evaluate_documents(
        add_conflicting_columns(table(spark, rows, SCHEMA))
    ).collect()
    assert len(actual) == len(rows)
    assert Counter(row.host for row in actual if row.kept) == {
        host: n_passing
        for host, (_, n_passing) in host_counts.items()
        if host != "farm"
    }
    rates = {row.host: row.host_failure_rate for row in actual}
    assert (
        rates["usual0"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.8
        and rates[None] is None
    )


def test_fitted_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 80) for _ in range(4000)]
    rows = [(n, rng.binomialvariate(n, rng.betavariate(4, 16))) for n in sizes]
    groups_df = table(spark, rows, "trials long, failures long")
    assert shrinkage.fit_prior_strength(groups_df) == pytest.approx(20, rel=0.15)
    skewed_df = table(spark, [*rows, (10**7, 10**7)], "trials long, failures long")
    assert shrinkage.overall_rate(skewed_df, 20) == pytest.approx(0.2, abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, "alone", generate_text(1, 30))]])
def test_handles_input_too_small_to_fit_prior(spark, rows):
    actual = evaluate_documents(table(spark, rows, SCHEMA)).collect()
    assert [row.kept for row in actual] == [True] * len(rows)


def test_quality_verdicts_query_agrees_with_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    labeled_rows = verdicts_df.join(
        queries.read(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.kept == (row.quality == 1) for row in labeled_rows) >= 0.95 * len(
        labeled_rows
    )
    assert all(
        row.kept for row in labeled_rows if row.quality == 1 and not row.base_failed
    )

import random

import pyarrow as pa
import pytest

from tallyhouse.definitions import build_definition_sql
from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.substring_dedup import remove_repeats, find_repeated_spans
from tests.comparing import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)


def deduplicate_brute_force(texts, window):
    seen, deduplicated = set(), []
    for text in texts:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 8192), (6, 8192), (20, 8192), (6, 4)]
)
def test_remove_repeats_matches_brute_force(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    shared_passage = generate_text(0, 60)
    texts = [generate_text(seed, rng.randrange(80), vocabulary=3) for seed in range(40)]
    texts += [
        f"{generate_text(seed, seed)}\n{shared_passage}\t{generate_text(-seed, 5)}"
        for seed in range(1, 30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "again " * 500,
        f"{generate_text(77, 100_000)} {shared_passage}",
    ]
    rows = [(index - 50, text) for index, text in enumerate(texts)]

    actual = remove_repeats(table(spark, rng.sample(rows, len(rows))), window).collect()
    actual.sort(key=lambda row: row.doc_id)
    expected_words = deduplicate_brute_force(texts, window)
    assert [split_words(row.text) for row in actual] == expected_words
    assert [row.n_removed for row in actual] == [
        len(split_words(text)) - len(retained)
        for text, retained in zip(texts, expected_words, strict=True)
    ]


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c x d e f", 13), (2, "keep\na b c d e f\n\nthis  too a b c\n", 34)]
    docs = table(spark, [*rows, (3, None, 0)], "doc_id long, text string, n_chars long")
    actual = {row.doc_id: row for row in remove_repeats(docs, 3).collect()}
    assert [tuple(span) for span in actual[2].spans] == [(1, 7), (9, 12)]
    assert (actual[2].text, actual[2].n_chars) == ("keep\n\nthis  too\n", 16)
    assert (actual[1].text, actual[1].spans, actual[3].text) == (
        "a b c x d e f",
        [],
        None,
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (7, "x y z one"),
        (7, "x y z two"),
    ]
    actual = remove_repeats(add_conflicting_columns(table(spark, rows)), 3).collect()
    removed_counts = sorted((row.doc_id or 99, row.n_removed) for row in actual)
    assert removed_counts == [(5, 0), (5, 0), (7, 0), (7, 3), (99, 3)]
    assert {(row["row"], row["key"], row["odd.name"]) for row in actual} == {
        ("mine",) * 3
    }


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(table(spark, [])).collect() == []


def test_finds_repeats_when_shuffle_blocks_are_processed_incrementally(monkeypatch):
    def build_shuffle_block(doc_id):
        input_batch = pa.record_batch(
            {"id": [doc_id], "variant": [0], "text": ["a b c a b c"]}
        )
        return substring_dedup._build_shuffle_blocks(
            *substring_dedup._window_occurrences(input_batch, window=3), fan_out=1
        )

    monkeypatch.setattr(substring_dedup, "SIFT_EVERY", 2)
    batches = substring_dedup._find_repeats_in_bucket(
        map(build_shuffle_block, [4, 2, 9, 1])
    )
    repeats = {
        (row["id"], row["start"]) for batch in batches for row in batch.to_pylist()
    }
    assert repeats == {
        (doc_id, start) for doc_id in (2, 4, 9) for start in range(4)
    } | {(1, 3)}


def test_deduplicated_passages_query_matches_reference_sql(spark, medium_dir):
    source_cte = f"WITH documents AS (FROM '{medium_dir}/documents.parquet')"
    sql = f"{source_cte} FROM ({build_definition_sql('deduplicated_passages')})"
    assert_matches_sql(
        queries.deduplicated_passages(spark, medium_dir), medium_dir, sql
    )

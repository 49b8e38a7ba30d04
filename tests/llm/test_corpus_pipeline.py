from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.test_jaccard_join import brute_force_join
from tests.llm.test_substring_dedup import deduplicate_brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, medium_dir, tmp_path_factory):
    """Return the input documents and each stage's output rows, sorted by document ID."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, medium_dir, str(output_dir))
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs.insert(0, queries.read(spark, medium_dir, "documents"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.orderBy("doc_id", "n_chars").collect() for df in stage_dfs]


def test_quality_stage_drops_low_quality_and_preserves_good_documents(
    spark, medium_dir, stages
):
    assert set(stages[1]) < set(stages[0])
    retained_ids = {row.doc_id for row in stages[1]}
    labels = queries.read(spark, medium_dir, "labels").collect()
    counts = Counter((row.quality, row.doc_id in retained_ids) for row in labels)
    assert (
        counts[1, False] <= 0.02 * counts[1, True]
        and counts[0, True] <= 0.4 * counts[0, False]
    )


def test_dedup_stage_keeps_one_document_per_cluster(stages):
    clusters = brute_force_join([(row.doc_id, row.text) for row in stages[1]])
    assert stages[2] == [
        row for row in stages[1] if clusters[row.doc_id][0] == row.doc_id
    ]


def test_substring_dedup_stage_removes_repeated_passages(stages):
    expected_words = deduplicate_brute_force([row.text for row in stages[2]], 20)
    assert [split_words(row.text) for row in stages[3]] == [
        words for words in expected_words if words
    ]
    assert all(row.n_chars == len(row.text) for row in stages[3] + stages[4])


def test_mixing_stage_increases_word_count_by_half(stages):
    before, after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stages[3:5]
    )
    assert after == pytest.approx(1.5 * before, abs=10)
    assert max(Counter(row.doc_id for row in stages[4]).values()) == 2


def test_encoding_stage_tokenizes_every_mixed_document(stages):
    reference_tokenizer = Tokenizer.from_str(
        queries.tokenizer_file(queries.ENCODING_TOKENIZER).content
    )
    expected = [
        reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in stages[4]
    ]
    assert [row.ids for row in stages[5]] == expected


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 30_000)] * 2]
)
def test_handles_empty_and_edge_case_inputs(spark, tmp_path, texts):
    rows = [(n % 3 or None, text, None, None, None) for n, text in enumerate(texts)]
    add_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(actual) >= len({text for text in texts if split_words(text)})
    assert all(
        row.ids and (row.kept, row.epoch, row.Spans) == ("mine",) * 3 for row in actual
    )

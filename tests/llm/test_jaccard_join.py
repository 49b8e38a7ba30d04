import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tallyhouse.llm.minhash import Banding, jaccard_matrix, ngram_hashes
from tallyhouse.llm.rows import MAX_ID
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    replace_random_words,
    split_words,
    table,
    add_conflicting_columns,
)


def ngrams(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_join(rows):
    """Map each document ID to the minimum ID in its connected component and its link count."""
    ngram_sets = {doc_id: ngrams(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_ngrams in ngram_sets.items():
        for ngram in doc_ngrams:
            inverted_index[ngram].append(doc_id)
    adjacency = {}
    for doc_id, doc_ngrams in ngram_sets.items():
        overlap_counts = Counter(
            other_id
            for ngram in doc_ngrams
            for other_id in inverted_index[ngram]
            if other_id != doc_id
        )
        adjacency[doc_id] = [
            other_id
            for other_id, n in overlap_counts.items()
            if 5 * n >= 4 * (len(doc_ngrams) + len(ngram_sets[other_id]) - n)
        ]
    component_ids = {}
    for root_id in sorted(ngram_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return {
        doc_id: (component_ids[doc_id], len(adjacency[doc_id])) for doc_id in ngram_sets
    }


@pytest.fixture(scope="module")
def corpus():
    """Return a large sparse cluster, exact duplicates, a chain, and long, edge-case and unique texts."""
    base = generate_text(1, 150)
    chain_words = generate_text(2, 700).split()
    long_text = generate_text(3, 30_000)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(120)] + [
        generate_text(4, 50)
    ] * 60
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 20)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 300),
        replace_random_words(long_text, 2, 3000),
        *EDGE_CASE_TEXTS,
        "one",
        "one  ",
    ]
    texts += [generate_text(seed, 60) for seed in range(100, 130)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize("block_size", [512, 8])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, block_size):
    actual = jaccard_join(
        table(spark, corpus), SimilarityConfig(block_size=block_size)
    ).collect()
    assert len(actual) == len(corpus)
    assert {r.doc_id: (r.class_id, r.n_links) for r in actual} == brute_force_join(
        corpus
    )


@pytest.mark.parametrize("block_size", [512, 2])
def test_dedup_keeps_lowest_id_per_cluster(spark, corpus, block_size):
    deduplicated_df = drop_near_duplicates(
        table(spark, corpus), SimilarityConfig(block_size=block_size)
    )
    representative_ids = {class_id for class_id, _ in brute_force_join(corpus).values()}
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        row for row in corpus if row[0] in representative_ids
    ]


def test_similar_documents_query_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.similar_documents(spark, medium_dir).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in actual} == brute_force_join(rows)


def test_handles_null_ids_duplicates_and_pair_at_threshold(spark):
    words = generate_text(1, 14).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, "twice"), (3, "twice")]
    rows += [(3, "same id"), (None, "twice"), (None, "no id")]
    docs = add_conflicting_columns(table(spark, rows))
    assert Counter(map(tuple, jaccard_join(docs).collect())) == {
        (1, 1, 1, 0): 1,
        (2, 1, 1, 0): 1,
        (3, 3, 2, 2): 2,
        (3, 3, 0, 0): 1,
        (None, 3, 2, 2): 1,
        (None, MAX_ID, 0, 0): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        "no id",
        "same id",
        "twice",
        rows[0][1],
    ]


def test_dedup_shuffles_document_text_once(spark, small_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drop_near_duplicates(queries.read(spark, small_dir, "documents")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Expect one exchange for the documents and one for the keys of the retained documents.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).collect() == []


def test_jaccard_matrix_is_exact(corpus):
    texts = [text for _, text in corpus[:80]]
    ngram_sets = [ngrams(text) for text in texts]
    expected = [[len(a & b) / len(a | b) for b in ngram_sets] for a in ngram_sets]
    assert jaccard_matrix(*ngram_hashes(pa.array(texts), 5)).tolist() == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_uses_fewest_bands_for_target_recall(threshold):
    banding = Banding.for_recall(threshold, 0.999, 200)
    assert banding.bands * banding.rows <= 200
    smaller_banding = Banding(banding.bands - 1, banding.rows)
    assert smaller_banding.recall_at(threshold) < 0.999 <= banding.recall_at(threshold)


def test_banding_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.3, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_recall():
    # In each pair, the second text contains the first 80 of the first text's 100 n-grams.
    texts = [generate_text(seed, count) for seed in range(3000) for count in (104, 84)]
    banding = Banding(bands=4, rows=6)
    hashes = banding.band_hashes(*ngram_hashes(pa.array(texts), 5))
    recall = np.mean((hashes[0::2] == hashes[1::2]).any(axis=1))
    assert recall == pytest.approx(banding.recall_at(0.8), abs=0.03)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    actual = dict(
        connected_components(table(spark, edges, "node long, root long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )

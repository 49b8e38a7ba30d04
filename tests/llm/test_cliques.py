import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard_join as joining
from tallyhouse.llm.minhash import paired_jaccard
from tests.llm.test_jaccard_join import brute_force_join, ngrams
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, replace_random_words, table


def test_paired_jaccard_is_exact():
    base = generate_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 1, 1),
        replace_random_words(base, 2, 9),
        f"{base} {base}",
    ]
    paired_texts = texts[1:] + texts[:1]
    ngram_set_pairs = zip(map(ngrams, texts), map(ngrams, paired_texts), strict=True)
    expected = [len(a & b) / len(a | b) for a, b in ngram_set_pairs]
    assert list(paired_jaccard(pa.array(texts), pa.array(paired_texts), 5)) == expected


def test_counts_clique_links_without_pairwise_comparison(spark, monkeypatch):
    max_tile_counts = []
    original_verify = joining._Corpus.verify

    def verify_spy(corpus, assignments, cliques=None):
        max_tile_counts.append(
            assignments.agg(F.zeroifnull(F.max(F.size("meets")))).first()[0]
        )
        return original_verify(corpus, assignments, cliques)

    monkeypatch.setattr(joining._Corpus, "verify", verify_spy)
    base = generate_text(1, 250)
    docs = table(spark, [(n, replace_random_words(base, n, 1)) for n in range(4000)])
    actual = joining.jaccard_join(docs).groupBy("class_id", "n_links").count().collect()
    assert list(map(tuple, actual)) == [(0, 3999, 4000)]
    assert max(max_tile_counts) <= 1


def test_adjacent_cliques_with_duplicates_and_outliers_match_brute_force(spark):
    base = generate_text(1, 300)
    variant = replace_random_words(base, 1000, 5)
    texts = [
        replace_random_words(text, n, n % 3)
        for text in (base, variant)
        for n in range(90)
    ]
    texts += [
        replace_random_words(base, n, 4 + n % 5) for n in range(100, 130)
    ] + texts[:20]
    rows = list(enumerate(texts))
    actual = joining.jaccard_join(
        table(spark, rows), joining.SimilarityConfig(block_size=32)
    ).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in actual} == brute_force_join(rows)

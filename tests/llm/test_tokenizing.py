import json
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.pretokens import TokenizerFile, pre_tokenizer
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 40, 50) for seed in range(20)),
    generate_text(0, 50_000),
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (1, "same id"), (1, "same id")]

FRAGMENTS = [
    *" \n\t.,'sa1é\u0301\xa0\u2003\u3000\x1cΣ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "ing",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def get_reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_locally(tokenizer, text):
    pretokens = pre_tokenizer(tokenizer).split_all(pa.array([text]))
    encoder = bpe.prefix_encoder(tokenizer)
    return [
        token_id
        for pretoken in pretokens.distinct.take(pretokens.codes)
        for token_id in encoder.encode(pretoken.as_py())
    ]


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, library, text):
    assert encode_locally(tokenizer, text) == get_reference_token_ids(library, text)


def test_encoding_matches_reference_across_code_points(tokenizer, library):
    text = "".join(f" {char}\n{char}x{char}," for char in map(chr, range(0x600)))
    assert encode_locally(tokenizer, text) == get_reference_token_ids(library, text)


def test_encoding_matches_reference_for_every_vocab_token(tokenizer, library):
    encoder = bpe.prefix_encoder(tokenizer)
    for token in tokenizer.settings()["model"]["vocab"]:
        text = token.removesuffix("</w>")
        assert encoder.encode(text) == [
            subword.id for subword in library.model.tokenize(text)
        ]


@pytest.mark.parametrize("seed", range(10))
def test_random_merges_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 30:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = sorted({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
    reference_tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    encoder = bpe.PrefixEncoder(TokenizerFile(reference_tokenizer.to_str()))
    for _ in range(300):
        text = "".join(rng.choices("aab", k=rng.randint(1, 30)))
        assert encoder.encode(text) == get_reference_token_ids(
            reference_tokenizer, text
        )


def test_encoding_and_decoding_match_reference(spark, tokenizer, library):
    docs = add_conflicting_columns(table(spark, ROWS))
    actual = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(ROWS)
    assert bpe.round_trip(docs, tokenizer).collect() == actual
    for row in actual:
        assert row.ids == get_reference_token_ids(library, row.text)
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
        assert (row["odd.name"], row.tags) == ("mine", {"k": 1})
        if library.decoder:
            assert row.decoded == (row.text or "")


def test_decoding_matches_reference_for_edge_case_ids(spark, tokenizer, library):
    id_lists = [None, [], [127], [64, 10**6, None, -1, 65], list(range(100, 260))]
    decoded_df = bpe.decode(
        table(spark, [(ids,) for ids in id_lists], "ids array<int>"), tokenizer
    )
    for ids, decoded in decoded_df.collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == library.decode(valid_ids, skip_special_tokens=False)


@pytest.mark.parametrize("common", [0, 20, 10**6])
def test_token_counts_match_reference_for_any_join_split(
    spark, tokenizer, library, common
):
    actual = count_tokens(
        add_conflicting_columns(table(spark, ROWS)), tokenizer, common
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(library, text)),
        )
        for doc_id, text in ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_produces_no_tokens(spark, rows):
    tokenizer = queries.tokenizer_file(queries.COUNTING_TOKENIZER)
    docs = table(spark, rows)
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "ids", "decoded"
    )
    assert list(map(tuple, decoded_df.collect())) == [([], "")] * len(rows)
    assert [row.n_tokens for row in count_tokens(docs, tokenizer).collect()] == [
        0
    ] * len(rows)


def test_rejects_tokenizer_without_word_splitting(tmp_path):
    config = queries.tokenizer_file(queries.COUNTING_TOKENIZER).settings()
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="splits at words"):
        TokenizerFile.read(tmp_path / "whole.json")


def test_tokenization_queries_match_reference(spark, small_dir):
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    encoding_tokenizer, counting_tokenizer = (
        Tokenizer.from_str(queries.tokenizer_file(name).content)
        for name in (queries.ENCODING_TOKENIZER, queries.COUNTING_TOKENIZER)
    )
    expected_encodings, expected_counts = [], []
    for doc_id, text in sorted(texts.items()):
        ids = get_reference_token_ids(encoding_tokenizer, text)
        n_tokens = len(get_reference_token_ids(counting_tokenizer, text))
        hash_inputs = " ".join(map(str, ids)), encoding_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_encodings.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert (
        sorted(map(tuple, queries.encoded_documents(spark, small_dir).collect()))
        == expected_encodings
    )
    assert (
        sorted(map(tuple, queries.document_token_counts(spark, small_dir).collect()))
        == expected_counts
    )

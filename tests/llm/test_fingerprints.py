import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import (
    Chunking,
    as_hex,
    containment,
    split_chunks,
    with_fingerprints,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)


def reference_chunks(text, sizes, bits):
    chunks, chunk, gear_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        gear_hash = (2 * gear_hash + int(fingerprints._GEAR[byte])) % 2**32
        mask_bits = bits + 1 if len(chunk) <= sizes.usual else bits - 1
        if (
            len(chunk) == sizes.longest
            or len(chunk) >= sizes.shortest
            and gear_hash >> 32 - mask_bits == 0
        ):
            chunks.append(bytes(chunk))
            chunk, gear_hash = bytearray(), 0
    return chunks + [bytes(chunk)] * bool(chunk)


@pytest.mark.parametrize(
    ("sizes", "bits"), [(Chunking(), 5), (Chunking(128, 640, 2048), 9)]
)
def test_chunks_match_bytewise_reference(sizes, bits):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40 * seed) for seed in range(20))]
    expected = [reference_chunks(text, sizes, bits) for text in texts]
    assert list(split_chunks(pa.array(texts), sizes)) == expected


def test_chunk_sizes_are_close_to_target_size():
    (chunks,) = split_chunks(pa.array([generate_text(1, 50_000)]))
    assert statistics.mean(map(len, chunks)) == pytest.approx(64, rel=0.15)
    assert statistics.stdev(map(len, chunks)) < 25


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 60_000)
    unrelated_text = generate_text(2, 60_000)
    cases = [
        (text, text, 1),
        (text, f"x{text}", 1),
        (text, f"{unrelated_text} {text} {unrelated_text}", 1),
        (f"{text} {unrelated_text}", text, 0.5),
        (text, unrelated_text, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    pairs_df = table(spark, cases, "a string, b string, expected double")
    fingerprinted_df = with_fingerprints(pairs_df, part="a", whole="b")
    results = fingerprinted_df.select(
        "expected", containment(F.col("part"), F.col("whole"))
    ).collect()
    assert len(results) == len(cases)
    for expected, actual in results:
        assert actual == pytest.approx(expected, abs=0.005)


def test_fingerprints_are_independent_of_row_position(spark):
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 3])
    )
    actual = (
        with_fingerprints(docs).select("text", as_hex(F.col("fingerprint"))).collect()
    )
    assert len(actual) == 3 * len(EDGE_CASE_TEXTS) and len(set(actual)) == len(
        EDGE_CASE_TEXTS
    )
    assert dict(actual)[None] == dict(actual)[""] == ""
    assert len(set(dict(actual).values())) == len(EDGE_CASE_TEXTS) - 1


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(table(spark, [])).collect() == []


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="Chunk sizes"):
        Chunking(shortest=8)

"""Count tokens per document without materializing token sequences.

BPE never merges across pre-tokens, and a corpus has far fewer distinct pre-tokens than words. Each
distinct pre-token is tokenized once, and a document's total is the sum of frequency times token
count over its pre-tokens.

The join between documents and the vocabulary is split by frequency. The top-k pre-tokens, which
would be hot keys, are broadcast and aggregated map-side. Only the long tail is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    extend,
    segment_ids,
    split_batch,
    iter_strings,
    segment_sum,
)
from tallyhouse.llm.pretokens import (
    SLICE_BYTES,
    SPECIAL_MARK,
    TokenizerFile,
    pre_tokenizer,
)
from tallyhouse.runtime import materialize_and_clean_shuffle, ship_library

# Limits for the broadcast lookup table: the number of pre-tokens and the bytes per pre-token.
COMMON_PRE_TOKENS = 2**18
MAX_COMMON_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, broadcast_top_k: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return only ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Counts match the ``tokenizers`` library on the full text, excluding BOS and EOS tokens. A special
    token in the text counts as one token. Null text has 0 bytes and 0 tokens. Rows are counted
    independently, so null and duplicate ids are safe. ``broadcast_top_k`` only affects performance.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    vocabulary = materialize_and_clean_shuffle(
        _token_counts_per_pre_token(texts, tokenizer_bc)
    )
    common_vocab = (
        vocabulary.filter(F.octet_length("pre_token") <= MAX_COMMON_BYTES)
        .filter(
            F.col("occurrences") > _occurrences_at_rank(vocabulary, broadcast_top_k + 1)
        )
        .select("pre_token", "pieces")
    )
    common_vocab_bc = spark.sparkContext.broadcast(common_vocab.toArrow())

    doc_counts = _document_pre_token_counts(texts, tokenizer_bc, common_vocab_bc)
    doc_counts = materialize_and_clean_shuffle(
        doc_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_counts = (
        doc_counts.select("row", F.inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("in_rare"))
    )
    return doc_counts.join(rare_token_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "in_common + coalesce(in_rare, 0) AS n_tokens"
    )


def _token_counts_per_pre_token(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and token count (``pieces``)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_batch(batch, "text", SLICE_BYTES):
                pre_tokens = pre_tokenizer(tokenizer_bc.value).split_all(rows["text"])
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens.distinct,
                        "n": np.bincount(pre_tokens.codes),
                    }
                )

    def count_subwords(rows: pa.RecordBatch) -> list[pa.Array]:
        model = pre_tokenizer(tokenizer_bc.value).model
        counts = [
            1 if pre_token.startswith(SPECIAL_MARK) else len(model.tokenize(pre_token))
            for pre_token in iter_strings(rows["pre_token"])
        ]
        return [pa.array(counts, pa.int64())]

    vocabulary = (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
    )
    return extend(vocabulary, "pre_token", "pieces long", count_subwords)


def _occurrences_at_rank(vocabulary: DataFrame, rank: int) -> int:
    """Return the frequency of the ``rank``-th most common pre-token, or 0 if there is none."""
    histogram = vocabulary.groupBy("occurrences").count().orderBy(F.desc("occurrences"))
    for occurrences, num_pre_tokens in histogram.take(rank):
        rank -= num_pre_tokens
        if rank <= 0:
            return occurrences
    return 0


def _document_pre_token_counts(
    texts: DataFrame, tokenizer_bc: Broadcast, common_vocab_bc: Broadcast
) -> DataFrame:
    """Return each document's token count from common pre-tokens and frequencies of rare ones."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_batch(batch, "text", SLICE_BYTES):
                yield _count_batch_tokens(
                    rows, tokenizer_bc.value, common_vocab_bc.value
                )

    rare_type = "array<struct<pre_token: string, frequency: long>>"
    return texts.mapInArrow(
        count_partition, f"doc_id long, n_bytes long, in_common long, rare {rare_type}"
    )


def _count_batch_tokens(
    rows: pa.RecordBatch, tokenizer: TokenizerFile, common_vocab: pa.Table
) -> pa.RecordBatch:
    pre_tokens = pre_tokenizer(tokenizer).split_all(rows["text"])
    packed_keys, frequencies = np.unique(
        segment_ids(pre_tokens.bounds) << 32 | pre_tokens.codes, return_counts=True
    )
    codes = packed_keys & 0xFFFFFFFF
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(rows) + 1))

    vocab_indices = pc.index_in(
        pre_tokens.distinct, common_vocab["pre_token"].combine_chunks()
    )
    token_counts = (
        common_vocab["pieces"].take(vocab_indices).fill_null(0).to_numpy()[codes]
    )
    is_rare = token_counts == 0
    rare_entries = pa.StructArray.from_arrays(
        [pre_tokens.distinct.take(codes[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": pc.binary_length(rows["text"]).fill_null(0).cast(pa.int64()),
            "in_common": segment_sum(frequencies * token_counts, offsets),
            "rare": to_list_array(rare_entries, lengths_to_offsets(is_rare)[offsets]),
        }
    )

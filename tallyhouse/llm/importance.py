"""Select documents that resemble a target corpus using importance resampling.

A generative bag-of-n-grams model (hashed unigrams and bigrams) is fitted to each of the target and
raw corpora. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Two changes adapt the method to whole documents. Weights are normalized to a fixed passage length,
so document length does not dominate. Repeated tokens are replaced with a single sentinel token,
because a bag of n-grams cannot otherwise detect repetition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    extend,
    segment_ids,
    releasing,
    split_batch,
    segment_sum,
)
from tallyhouse.llm.words import hash_tokens, rabin_karp
from tallyhouse.operators.ranking import rank_all
from tallyhouse.runtime import materialize, ship_library

BUCKETS = 2**14
PASSAGE_TOKENS = 128

# Maximum number of labelled documents used to fit the target model. The raw model uses all data.
MAX_EXAMPLES = 200_000

# A token is a repeat if it equals the previous token, or ends an n-gram of this length that
# occurred earlier in the same text.
REPEAT_WINDOW_TOKENS = 6

# Log ratios are summed in fixed point at this resolution, so batch boundaries don't affect weights.
_RESOLUTION = 2.0**-20

# Byte classes: 0 = whitespace, 1 = word (alphanumeric or non-ASCII), 2 = punctuation.
_TOKEN_CLASSES = bytes(
    0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    for byte in (bytes([value]) for value in range(256))
)
_REPEAT_HASH_CONSTANT = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray


def fit(
    target_df: DataFrame, raw_df: DataFrame, num_buckets: int = BUCKETS
) -> ImportanceModel:
    """Fit the target and raw models on their full inputs, collecting only the bucket counts.

    The target model is smoothed towards the raw model, so all weights are 1 if the target is empty.
    """
    raw_counts = _bucket_counts(raw_df, num_buckets)
    target_counts = _bucket_counts(target_df, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return ImportanceModel(np.log(target_probs / raw_probs))


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Add ``log_weight`` and ``sample_key`` (the log weight plus Gumbel noise).

    The noise is derived from a hash of the seed, id and text, so it is deterministic across reruns
    and task retries. Both columns are negative infinity for null, empty or blank text.
    """
    quantized_ratios = np.rint(model.log_ratios / _RESOLUTION).astype(np.int64)

    def compute_log_weights(batch: pa.RecordBatch) -> list[pa.Array]:
        unigrams, bigrams, offsets = _extract_features(
            batch["text"], len(quantized_ratios)
        )
        totals = (
            segment_sum(quantized_ratios[unigrams] + quantized_ratios[bigrams], offsets)
            * _RESOLUTION
        )
        token_counts = np.diff(offsets)
        normalized = totals * PASSAGE_TOKENS / np.maximum(token_counts, 1)
        return [pa.array(np.where(token_counts > 0, normalized, -np.inf))]

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weighted_df = extend(docs, "text", "log_weight double", compute_log_weights, 2**20)
    return weighted_df.withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
    )


def resample(
    docs: DataFrame, model: ImportanceModel, sample_size: int, seed: int = 0
) -> DataFrame:
    """Add importance weights and a ``kept`` flag for the top ``sample_size`` sample keys.

    The cutoff comes from a distributed sort of the keys alone, so no text is shuffled. Duplicate
    rows share a key and are kept or rejected together, so the sample can exceed ``sample_size``.
    Texts with no tokens are never kept, so it can also be smaller.
    """
    keys = add_importance_weights(docs.select("doc_id", "text"), model, seed).select(
        "sample_key"
    )
    eligible_keys = materialize(keys.filter(F.col("sample_key") > -math.inf))
    top_keys = rank_all(eligible_keys, [F.desc("sample_key")]).filter(
        F.col("sort_order") <= sample_size
    )
    cutoff = top_keys.agg(F.coalesce(F.min("sample_key"), F.lit(math.inf))).first()[0]
    return add_importance_weights(docs, model, seed).withColumn(
        "kept", F.col("sample_key") >= cutoff
    )


def select_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Run ``resample``, targeting the documents whose binary ``quality`` label is 1.

    The labels are assumed to be a random sample of the documents. The sample size is the estimated
    number of good documents plus two standard errors, since dropping good text costs more than
    keeping some bad text. The target model is fitted on at most ``max_examples`` good documents,
    selected by hash.

    Labels with a null or unknown id or a null quality are ignored, and documents with conflicting
    labels count as bad. If there are no labels, every document with at least one token is kept.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    doc_labels = materialize(doc_labels)
    num_labelled, num_good = doc_labels.agg(F.count("*"), F.count_if("is_good")).first()
    examples = (
        doc_labels.filter("is_good").orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    target_df = docs.select("doc_id", "text").join(
        F.broadcast(examples), "doc_id", "semi"
    )
    return resample(
        docs,
        fit(target_df, docs),
        _good_count_upper_bound(docs.count(), num_labelled, num_good),
        seed,
    )


def _good_count_upper_bound(num_docs: int, num_labelled: int, num_good: int) -> int:
    """Return an upper confidence bound on the good document count, sampling without replacement."""
    if not num_labelled:
        return num_docs
    good_rate = num_good / num_labelled
    std_error = math.sqrt(
        good_rate * (1 - good_rate) / num_labelled * (1 - num_labelled / num_docs)
    )
    return min(round((good_rate + 2 * std_error) * num_docs), num_docs)


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    ship_library(docs.sparkSession)

    @releasing
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in split_batch(batch, "text", 2**20):
                for bucket_ids in _extract_features(chunk["text"], num_buckets)[:2]:
                    counts += np.bincount(bucket_ids, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "bucket long, count long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return np.array(
        [totals.get(bucket, 0) for bucket in range(num_buckets)], np.float64
    )


def _extract_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bucket ids for the unigram and bigram ending at each token, plus per-text offsets."""
    hashes, _, offsets = hash_tokens(texts, _TOKEN_CLASSES)
    text_ids = segment_ids(offsets)
    ends = np.arange(1, len(hashes) + 1)
    text_starts = offsets[text_ids]

    def hash_trailing_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
        return rabin_karp(tokens, np.maximum(ends - length, text_starts), ends)

    window_hashes = hash_trailing_ngrams(
        hashes, REPEAT_WINDOW_TOKENS
    ) + text_ids.astype(np.uint64)
    codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    is_repeat[1:] |= (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    masked_hashes = np.where(is_repeat, _REPEAT_HASH_CONSTANT, hashes)

    # Use different bits, because a text's first bigram has the same hash as its first unigram.
    unigrams = (masked_hashes >> np.uint64(1)).astype(np.int64) % num_buckets
    bigrams = (hash_trailing_ngrams(masked_hashes, 2) >> np.uint64(32)).astype(
        np.int64
    ) % num_buckets
    return unigrams, bigrams, offsets

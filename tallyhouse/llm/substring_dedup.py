"""Substring deduplication: remove passages already seen in the same or an earlier document.

Each sliding window of a fixed number of words gets a Rabin-Karp hash. Windows are shuffled by hash,
every occurrence except the earliest is marked as a repeat, and each document's repeats are merged
into maximal spans of words to remove.

There is one window per word in the corpus, so windows are shuffled in compressed binary blocks
(about ten bytes per window) rather than as rows. Each task writes one block per bucket, with the
fan-out capped at a few thousand to avoid small blocks. A corpus that needs more buckets is
partitioned in multiple stages. Each stage first reduces a window to its earliest occurrence on the
map side, so very frequent windows do not cause skew.

The first stage partitions by a second, independent hash. This keeps the per-window collision
probability below 1e-13 for up to 64 GB of text, and at about 1e-10 for 100 TB.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import releasing, split_batch
from tallyhouse.llm.rows import document_key, let, pack, unpack, with_text
from tallyhouse.llm.words import (
    NON_SPACE,
    SPACE,
    hash_tokens,
    rabin_karp,
    window_starts,
)
from tallyhouse.runtime import materialize_and_clean_shuffle, ship_library

WINDOW_WORDS = 20

# Target bytes of text per bucket. Prose has roughly one window per six bytes.
BUCKET_BYTES = 8 * 2**20

# Maximum number of buckets that a single stage splits its input into.
MAX_FAN_OUT = 8192

# Number of occurrences to buffer per bucket before each deduplication pass.
SIFT_EVERY = 2**20

# Bytes of text hashed per batch. Intermediate arrays are several times the size of the windows.
_HASH_BATCH_BYTES = 2**20

_SHUFFLE_BLOCK_SCHEMA = "bucket long, lane long, parcel binary"
_OCCURRENCE_DTYPE = np.dtype(
    [("hash", "<u8"), ("id", "<i8"), ("variant", "<i8"), ("start", "<i4")]
)

# Sentinel hash for an occurrence identified as a repeat before the shuffle.
_KNOWN_REPEAT = 0


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``spans``, the sorted maximal intervals of words that repeat an earlier passage.

    Each span has a ``start`` and an exclusive ``end``, as zero-based word offsets. A word is in a
    span if it is covered by a sequence of ``window`` words that also starts earlier in the same
    document or in one with a smaller ``doc_id``. Words are compared without normalization, and
    windows are matched against the original input, not the deduplicated text.

    Null, empty and short texts have no spans. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text are treated as one document, so they get
    the same spans and do not count as repeats of each other.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    key = document_key(docs)
    texts = docs.select(key.id.alias("id"), key.variant.alias("variant"), "text")
    starts = F.sort_array(F.collect_list("start"))
    spans = (
        _find_repeated_windows(texts, window)
        .groupBy("id", "variant")
        .agg(
            let(starts, lambda offsets: _merge_windows(offsets, window)).alias("spans")
        )
        .select(F.struct("id", "variant").alias("key"), "spans")
    )
    joined = pack(docs, key=key).join(
        materialize_and_clean_shuffle(spans), "key", "left"
    )
    return unpack(joined.withColumn("spans", F.coalesce("spans", F.array())), ["spans"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove ``find_repeated_spans`` matches from ``text`` and count their words in ``n_removed``.

    Each word is removed with its leading whitespace; all other text, including line breaks, is
    preserved. Every row is returned, even if no words remain, and null text stays null.
    """
    with_spans = find_repeated_spans(docs, window)
    spans = F.col("spans")
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    text = F.when(F.size(spans) > 0, _remove_spans(F.col("text"), spans)).otherwise(
        F.col("text")
    )
    return with_text(with_spans, text).withColumn("n_removed", n_removed)


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the document key and ``start`` of every window that duplicates an earlier one.

    Before the final stage a bucket is too large for one task, so it is salted by ``lane``.
    """
    ship_library(texts.sparkSession)
    num_stages, fan_out = _plan_partitioning(texts)

    @releasing
    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_batch(batch, "text"):
                yield _build_shuffle_blocks(*_window_occurrences(rows, window), fan_out)

    # A repeat's bucket depends on the other rows in its batch, so task retries need deterministic
    # input. Sorting ensures this for the first stage, and materializing the blocks for later ones.
    blocks = texts.sortWithinPartitions("id", "variant").mapInArrow(
        partition_windows, _SHUFFLE_BLOCK_SCHEMA
    )
    for stage in range(1, num_stages):
        salted = blocks.withColumn(
            "lane", F.col("lane") % fan_out ** (num_stages - stage)
        )
        partitioner = _make_partitioner(fan_out, digit=stage - 1)
        blocks = materialize_and_clean_shuffle(
            salted.groupBy("bucket", "lane").applyInArrow(
                partitioner, _SHUFFLE_BLOCK_SCHEMA
            )
        )
    output_schema = "id long, variant long, start int"
    return (
        blocks.drop("lane")
        .groupBy("bucket")
        .applyInArrow(_find_repeats_in_bucket, output_schema)
    )


def _plan_partitioning(texts: DataFrame) -> tuple[int, int]:
    """Return the minimum number of stages that yields enough buckets, and the fan-out per stage."""
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(text_bytes / BUCKET_BYTES, min(8 * num_partitions, MAX_FAN_OUT))
    num_stages = math.ceil(math.log2(num_buckets) / math.log2(MAX_FAN_OUT))
    return num_stages, math.ceil(num_buckets ** (1 / num_stages))


def _window_occurrences(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window occurrences in a batch of documents, along with their second hashes."""
    hashed = [
        _hash_windows(chunk, window)
        for chunk in split_batch(rows, "text", _HASH_BATCH_BYTES)
    ]
    occurrences, second_hashes = zip(*hashed, strict=True)
    return np.concatenate(occurrences), np.concatenate(second_hashes)


def _hash_windows(rows: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = hash_tokens(rows["text"])
    window_counts = np.maximum(np.diff(tokens.bounds) - window + 1, 0)
    doc_indices, word_offsets = window_starts(tokens.bounds, window_counts)
    starts = tokens.bounds[doc_indices] + word_offsets

    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["hash"] = np.maximum(
        rabin_karp(tokens.hashes, starts, starts + window), 1
    )
    occurrences["id"] = rows["id"].to_numpy()[doc_indices]
    occurrences["variant"] = rows["variant"].to_numpy()[doc_indices]
    occurrences["start"] = word_offsets
    return occurrences, rabin_karp(tokens.second_hashes, starts, starts + window)


def _build_shuffle_blocks(
    occurrences: np.ndarray, partition_hashes: np.ndarray, fan_out: int, bucket: int = 0
) -> pa.RecordBatch:
    """Split occurrences into sub-buckets by ``partition_hashes``, one compressed block each."""
    # Drop the low bits, which are the least well mixed in a polynomial hash.
    partition_hashes = partition_hashes >> np.uint64(16)
    salt = xxhash.xxh32_intdigest(occurrences[:1].tobytes())

    # Known repeats can go to any bucket, so spread them out to avoid skew from frequent windows.
    is_repeat = _is_repeat(occurrences)
    occurrences["hash"][is_repeat] = _KNOWN_REPEAT
    partition_hashes[is_repeat] += np.flatnonzero(is_repeat).astype(np.uint64)

    sub_buckets = (partition_hashes % np.uint64(fan_out)).astype(np.uint16)
    order = np.argsort(sub_buckets, kind="stable")
    occurrences, sub_buckets = occurrences[order], sub_buckets[order].astype(np.int64)
    block_starts = np.flatnonzero(np.diff(sub_buckets, prepend=-1))
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(_to_byte_planes(occurrences[start:end]))
        for start, end in pairwise([*block_starts, len(occurrences)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket * fan_out + sub_buckets[block_starts],
            "lane": np.full(len(block_starts), salt),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _make_partitioner(fan_out: int, digit: int) -> Callable:
    """Build a function that radix-partitions a group by one base-``fan_out`` digit of the hash."""

    def partition_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in _unpack_shuffle_blocks(batches):
            partition_hashes = occurrences["hash"] // np.uint64(fan_out**digit)
            yield _build_shuffle_blocks(
                occurrences, partition_hashes, fan_out, bucket=key[0].as_py()
            )

    return partition_group


def _find_repeats_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a bucket's blocks and yield repeats, tracking each window's earliest occurrence."""
    earliest = np.empty(0, _OCCURRENCE_DTYPE)
    for chunk in _unpack_shuffle_blocks(batches):
        occurrences = np.concatenate([_deduplicate_by_hash(earliest), chunk])
        is_repeat = _is_repeat(occurrences)
        earliest, repeats = occurrences[~is_repeat], occurrences[is_repeat]
        yield pa.record_batch(
            {name: repeats[name].copy() for name in ("id", "variant", "start")}
        )


def _unpack_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    buffer, num_buffered = [], 0
    for batch in batches:
        for block in batch["parcel"]:
            buffer.append(_from_byte_planes(decompressor.decompress(block.as_py())))
            num_buffered += len(buffer[-1])
            if num_buffered >= SIFT_EVERY:
                yield np.concatenate(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _factorize_hashes(occurrences: np.ndarray) -> np.ndarray:
    """Dictionary-encode the hashes as integer codes, in order of first appearance."""
    return pa.array(occurrences["hash"].copy()).dictionary_encode().indices.to_numpy()


def _is_repeat(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of known repeats and occurrences that share a hash with an earlier one."""
    codes = _factorize_hashes(occurrences)
    is_repeat = np.bincount(codes)[codes] > 1
    candidates = np.flatnonzero(is_repeat)
    for name in ("id", "variant", "start"):
        values = occurrences[name][candidates]
        groups = codes[candidates]
        group_min = np.full(len(occurrences), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(group_min, groups, values)
        candidates = candidates[values == group_min[groups]]
    is_repeat[candidates] = False
    return is_repeat | (occurrences["hash"] == _KNOWN_REPEAT)


def _deduplicate_by_hash(occurrences: np.ndarray) -> np.ndarray:
    return occurrences[
        np.diff(np.maximum.accumulate(_factorize_hashes(occurrences)), prepend=-1) > 0
    ]


def _to_byte_planes(occurrences: np.ndarray) -> bytes:
    """Delta-encode ids and transpose to byte planes, so all fields but the hash compress well."""
    occurrences = occurrences.copy()
    occurrences["id"] = np.diff(occurrences["id"], prepend=0)
    return (
        occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize).T.tobytes()
    )


def _from_byte_planes(planes: bytes) -> np.ndarray:
    occurrences = (
        np.frombuffer(planes, np.uint8)
        .reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        .T.flatten()
    )
    occurrences = occurrences.view(_OCCURRENCE_DTYPE)
    occurrences["id"] = occurrences["id"].cumsum()
    return occurrences


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted."""

    def is_span_boundary(direction: int):
        return lambda start, i: F.coalesce(
            F.abs(F.get(starts, i + direction) - start) > window, F.lit(True)
        )

    return F.zip_with(
        F.filter(starts, is_span_boundary(-1)),
        F.filter(starts, is_span_boundary(+1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("end")
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with the words in ``spans`` removed."""

    def join_retained_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(tokens))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    token_pattern = f"{SPACE}*+{NON_SPACE}+|{SPACE}+"
    return let(
        F.regexp_extract_all(text, F.lit(token_pattern), 0), join_retained_tokens
    )

"""Word n-gram hashing, MinHash LSH banding, and exact Jaccard similarity for bounded batches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.batches import lengths_to_offsets, segment_ids
from tallyhouse.llm.words import hash_tokens, rabin_karp, window_starts

# The low bits of a band hash store the band index, so different bands never share a bucket.
MAX_BANDS = 1024

# Number of shared n-grams per matrix multiplication.
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Banding:
    """MinHash signature layout: ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            match_prob = threshold**rows
            if 1 - (1 - match_prob) ** min(max_hashes // rows, MAX_BANDS) >= recall:
                bands = (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
                )
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of band hashes per text from the output of ``ngram_hashes``."""
        values = (ngrams >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        hashes = np.zeros((self.bands, len(offsets) - 1), np.uint64)
        for hash_index in range(self.bands * self.rows):
            multiplier = xxhash.xxh3_64_intdigest(b"factor", hash_index) | 1
            np.multiply(values, np.uint32(multiplier >> 32 | 1), out=permuted)
            permuted += np.uint32(xxhash.xxh32_intdigest(b"shift", hash_index))
            min_hashes = np.minimum.reduceat(permuted, offsets[:-1])
            hashes[hash_index // self.rows] += min_hashes.astype(np.uint64) * np.uint64(
                multiplier
            )
        return hashes.T.astype(np.int64) & -MAX_BANDS | np.arange(self.bands)


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word n-gram, and each text's offsets into those hashes.

    A text with fewer than ``n`` words, including an empty one, is treated as a single n-gram.
    """
    tokens = hash_tokens(texts)
    counts = np.maximum(np.diff(tokens.bounds) - n + 1, 1)
    text_ids, positions = window_starts(tokens.bounds, counts)
    starts = tokens.bounds[text_ids] + positions
    ends = np.minimum(starts + n, tokens.bounds[text_ids + 1])
    return rabin_karp(tokens.hashes, starts, ends), lengths_to_offsets(counts)


def paired_jaccard(
    left_texts: pa.Array, right_texts: pa.Array, n: int
) -> Iterator[float]:
    """Yield the element-wise Jaccard similarity of two text arrays, using full n-gram sets."""

    def iter_ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        ngrams, offsets = ngram_hashes(texts, n)
        return (np.unique(ngrams[start:end]) for start, end in pairwise(offsets))

    for left, right in zip(
        iter_ngram_sets(left_texts), iter_ngram_sets(right_texts), strict=True
    ):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        yield intersection_size / (len(left) + len(right) - intersection_size)


def jaccard_matrix(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute all-pairs Jaccard similarity of full n-gram sets using incidence matrix products."""
    num_texts = len(offsets) - 1
    codes = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(codes * num_texts + segment_ids(offsets))
    codes, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], num_texts
    )
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(codes)[codes] > 1
    text_ids = text_ids[is_shared]
    columns = np.cumsum(np.diff(codes[is_shared], prepend=-1) > 0) - 1
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1))
    intersection_sizes = np.zeros((num_texts, num_texts))
    for start, end in pairwise([*batch_starts, len(columns)]):
        is_present = np.bincount(text_ids[start:end], minlength=num_texts) > 0
        rows = (is_present.cumsum() - 1)[text_ids[start:end]]
        incidence = np.zeros((is_present.sum(), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows, columns[start:end] % _COLUMN_BATCH_SIZE] = 1
        intersection_sizes[np.ix_(is_present, is_present)] += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)

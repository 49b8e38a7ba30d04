"""Word tokenization and n-gram hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    segment_ids,
    to_utf8_buffer,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NON_SPACE}+"

# Byte-to-class lookup table. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_CLASSES = bytes(not bytes([value]).isspace() for value in range(256))

# The base must be odd to have an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(words(text)).cast("long")


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts, with two independent 64-bit hashes per token."""

    hashes: np.ndarray
    second_hashes: np.ndarray
    bounds: np.ndarray


def hash_tokens(texts: pa.Array, byte_classes: bytes = WORD_CLASSES) -> Tokens:
    """Split texts into tokens and hash each distinct token once."""
    content, text_offsets = to_utf8_buffer(texts)
    class_ids = np.frombuffer(content.tobytes().translate(byte_classes), np.uint8)
    is_run_start = np.ones(len(class_ids) + 1, bool)
    is_run_start[1:-1] = class_ids[1:] != class_ids[:-1]
    is_run_start[text_offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    is_token = class_ids[run_offsets[:-1]] != 0

    encoded = to_binary_array(content, run_offsets).filter(is_token).dictionary_encode()
    digests = map(
        xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    first, second = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
    codes = encoded.indices.to_numpy()
    return Tokens(
        first[codes],
        second[codes],
        np.searchsorted(run_offsets[:-1][is_token], text_offsets),
    )


def window_starts(
    bounds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and in-text position of the first ``counts`` tokens of each text."""
    window_offsets = lengths_to_offsets(counts)
    text_indices = segment_ids(window_offsets)
    return text_indices, np.arange(len(text_indices)) - window_offsets[text_indices]


def rabin_karp(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each ``hashes[start:end]`` using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()

"""Fingerprints that tell how much of one text another contains, wherever it stands there.

A gear hash rolls over the UTF-8 bytes, and a chunk ends where its leading bits are zero. Borders so
depend on the content and not on the position, and an edit changes only the chunks around it. The
chunking is normalised as in FastCDC (Xia et al., 2016): more bits must be zero before the usual
size is reached and fewer after, which keeps sizes close to it.

A fingerprint is the sorted set of a text's chunks, each one number: a 52-bit digest followed by the
chunk's length in 12 bits. It can be stored, exploded and joined like any array, and the measures
below are native expressions on it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batch,
    to_utf8_buffer,
)
from tallyhouse.runtime import ship_library

_LENGTH_MASK = 2**12 - 1

# The gear hash has 32 bits and shifts by one a byte, so it sees this many bytes.
_GEAR_WINDOW = 32
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)

_NORMALISATION_BITS = 1
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Chunking:
    """Chunk sizes in bytes. Only a text's last chunk may be shorter than ``shortest``."""

    shortest: int = 32
    usual: int = 64
    longest: int = 256

    def __post_init__(self):
        if (
            not _GEAR_WINDOW
            <= self.shortest
            < self.usual
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must rise from {_GEAR_WINDOW} to at most {_LENGTH_MASK}"
            )


DEFAULT_CHUNKING = Chunking()


def with_fingerprints(
    docs: DataFrame, chunking: Chunking = DEFAULT_CHUNKING, **sources: str
) -> DataFrame:
    """Add ``fingerprint``, that of ``text``; or, for each ``name=column`` given, that column's.

    Equal texts have equal fingerprints, and a null or empty text has the empty one. Nothing is
    shuffled.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = split_batch(pa.record_batch({"text": texts}), "text", _SLICE_BYTES)
        found = [
            chunks for rows in parts for chunks in _chunk_sets(rows["text"], chunking)
        ]
        values = np.concatenate([np.empty(0, np.int64), *found])
        return to_list_array(
            values, lengths_to_offsets([len(chunks) for chunks in found])
        )

    sources = sources or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint(column) for name, column in sources.items()}
    )


def containment(part: Column, whole: Column) -> Column:
    """The share of the bytes of ``part``'s distinct chunks that ``whole`` has too, from 0 to 1.

    The empty fingerprint counts as contained in itself and in no other.
    """
    share = F.try_divide(
        _total_chunk_bytes(F.array_intersect(part, whole)), _total_chunk_bytes(part)
    )
    return F.coalesce(share, (F.size(part) + F.size(whole) == 0).cast("double"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, with sixteen digits a chunk."""
    return F.concat_ws(
        "", F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    )


def split_chunks(
    texts: pa.Array, chunking: Chunking = DEFAULT_CHUNKING
) -> Iterator[list[bytes]]:
    """The chunks of each text, in order."""
    content, bounds = to_utf8_buffer(texts)
    gear = _GEAR[content]
    for doubling in range(_GEAR_WINDOW.bit_length() - 1):
        reach = 1 << doubling
        gear[reach:] += gear[:-reach] << np.uint32(reach)

    bits = (chunking.usual - chunking.shortest).bit_length() - 1
    strict = (gear < 2 ** (32 - bits - _NORMALISATION_BITS)).tobytes()
    loose = (gear < 2 ** (32 - bits + _NORMALISATION_BITS)).tobytes()
    content = content.tobytes()
    shortest = chunking.shortest
    usual = chunking.usual
    longest = chunking.longest
    for first, last in pairwise(bounds.tolist()):
        text = content[first:last]
        early = strict[first:last]
        late = loose[first:last]
        chunks, start = [], 0
        while start < len(text):
            end = (
                early.find(1, start + shortest - 1, start + usual) + 1
                or late.find(1, start + usual, start + longest) + 1
                or start + longest
            )
            chunks.append(text[start:end])
            start = end
        yield chunks


def _chunk_sets(texts: pa.Array, chunking: Chunking) -> Iterator[np.ndarray]:
    for chunks in split_chunks(texts, chunking):
        distinct = set(chunks)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64).view(
            np.int64
        )
        yield np.sort(
            digests & ~_LENGTH_MASK | np.fromiter(map(len, distinct), np.int64)
        )


def _total_chunk_bytes(chunks: Column) -> Column:
    none = F.lit(0).cast("long")
    return F.aggregate(
        chunks, none, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )

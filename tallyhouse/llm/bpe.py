"""Byte-pair encoding (BPE) in a single pass over each pre-token, and decoding.

Applying merges in rank order produces the unique token sequence in which every adjacent pair is
*compatible*: encoding the pair's concatenated text yields exactly those two tokens. Each prefix of
a text therefore has a unique last token. An Aho-Corasick automaton finds the tokens that are
suffixes of the prefix, and the last token is the one compatible with the last token of the
preceding text. Backtracking from the end recovers the exact token IDs in linear time.
"""

import math
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    extend,
    split_batch,
    iter_strings,
)
from tallyhouse.llm.pretokens import (
    SLICE_BYTES,
    SPECIAL_MARK,
    TokenizerFile,
    expand_pre_tokens,
    pre_tokenizer,
)

# Shifts a word's last character out of the byte-level alphabet if an end-of-word suffix is set.
_WORD_END_SHIFT = 0x1000

_PAIR_CACHE_SIZE = 2**17
_DECODE_BATCH_SIZE = 2**19


def encode(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``ids``, the token IDs of the full text, exactly matching the ``tokenizers`` library.

    No BOS or EOS token is added, but a special token's string in the text encodes to that token.
    Null or empty text produces an empty array. No shuffle is required.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_encode_texts(batch["text"], broadcast_tokenizer.value)]

    return extend(docs_df, "text", "ids array<int>", encode_batch, SLICE_BYTES)


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``ids`` into ``decoded``, matching the ``tokenizers`` library with special tokens kept.

    A byte-level decoder restores the bytes and replaces invalid UTF-8 with U+FFFD. If the file
    defines no decoder, tokens are joined with spaces. Null and unknown IDs are skipped, and a
    null array decodes to an empty string.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_decode_lists(batch["ids"], broadcast_tokenizer.value)]

    return extend(encoded_df, "ids", "decoded string", decode_batch, _DECODE_BATCH_SIZE)


def round_trip(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _encode_texts(batch["text"], broadcast_tokenizer.value)
        sub_batches = split_batch(
            pa.record_batch({"ids": ids}), "ids", _DECODE_BATCH_SIZE
        )
        return [
            ids,
            pa.concat_arrays(
                [
                    _decode_lists(sub_batch["ids"], broadcast_tokenizer.value)
                    for sub_batch in sub_batches
                ]
            ),
        ]

    return extend(
        docs_df, "text", "ids array<int>, decoded string", round_trip_batch, SLICE_BYTES
    )


class PrefixEncoder:
    """Encodes individual pre-tokens by dynamic programming over their prefixes."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings()
        vocabulary = settings["model"]["vocab"]
        self._word_end = settings["model"].get("end_of_word_suffix") or ""
        self._specials = {
            SPECIAL_MARK + t["content"]: t["id"] for t in settings["added_tokens"]
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        token_texts = {}
        for char in ByteLevel.alphabet():
            token_texts[vocabulary[char]] = char
            token_texts[vocabulary[char + self._word_end]] = self._as_word(char)
        self._made_by.update({token: (-1, token, token) for token in token_texts})
        for rank, merge in enumerate(settings["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if left not in self._made_by or right not in self._made_by:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            # If earlier merges always pre-empt this one, its token is unreachable and never emitted.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._made_by[token] = rank, left, right
                self._ranks[left, right] = rank
            self._made_by.setdefault(token, (rank, left, right))

        self._suffixes = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()

    def encode(self, pre_token: str) -> list[int]:
        """Return the token IDs for a pre-token in the byte-level alphabet."""
        if pre_token in self._specials:
            return [self._specials[pre_token]]
        is_compatible = self._compatible
        last_tokens: list[tuple[int, int] | None] = [None] * len(pre_token)
        for end, match in self._suffixes.iter(self._as_word(pre_token)):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], match[0]):
                    last_tokens[end] = match

        ids, end = [], len(last_tokens) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _as_word(self, text: str) -> str:
        return (
            text[:-1] + chr(ord(text[-1]) + _WORD_END_SHIFT) if self._word_end else text
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undo the merges that built them in reverse rank order. At each step, the pair at the
        boundary must not have a merge of its own that would have been applied earlier. Ties go
        to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_by[left]
            right_rank, right_head, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


@lru_cache(maxsize=2)
def prefix_encoder(file: TokenizerFile) -> PrefixEncoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return PrefixEncoder(file)


def _encode_texts(texts: pa.Array, file: TokenizerFile) -> pa.ListArray:
    """Encode the texts, processing each distinct pre-token only once."""
    pre_tokens = pre_tokenizer(file).split_all(texts)
    encoder = prefix_encoder(file)
    ids, lengths = array("i"), []
    for pre_token in iter_strings(pre_tokens.distinct):
        encoded = encoder.encode(pre_token)
        ids.extend(encoded)
        lengths.append(len(encoded))
    return expand_pre_tokens(pre_tokens, np.array(ids, np.int32), lengths)


def _decode_lists(id_lists: pa.ListArray, file: TokenizerFile) -> pa.Array:
    decode_table, separator = _spellings(file)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    valid_offsets = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )[offsets]
    joined = pc.binary_join(to_list_array(tokens.drop_null(), valid_offsets), separator)
    return pa.array([text.decode(errors="replace") for text in joined.to_pylist()])


@lru_cache(maxsize=2)
def _spellings(file: TokenizerFile) -> tuple[pa.Array, bytes]:
    """Return the lookup table from token ID to decoded bytes, and the token separator."""
    settings = file.settings()
    tokens = {token_id: token for token, token_id in settings["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in settings["added_tokens"]}
    if settings["decoder"] is None:
        to_bytes, separator = str.encode, b" "
    elif settings["decoder"]["type"] == "ByteLevel":
        to_bytes, separator = _token_to_bytes, b""
    else:
        raise ValueError(f"Unsupported decoder: {settings['decoder']['type']}")
    decode_table = [
        to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 1)
    ]
    return pa.array(decode_table, pa.binary()), separator


def _token_to_bytes(token: str) -> bytes:
    char_to_byte = _char_to_byte_map()
    return (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )


@lru_cache(maxsize=1)
def _char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = {char: ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    non_printable = sorted(set(range(256)) - set(printable.values()))
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}

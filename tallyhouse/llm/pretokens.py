"""Load a byte-level BPE tokenizer file and split text into pre-tokens.

Normalization and splitting are delegated to the ``tokenizers`` library, whose Unicode tables define
the result. To minimize library calls, texts are first split into roughly word-sized *segments* at
boundaries that no pre-token spans, and each distinct segment is pre-tokenized once per batch.
Segments that are plain words use a per-letter translation table precomputed with the library.
"""

import json
import re
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    iter_strings,
    to_utf8_buffer,
)

# Prefix that marks a pre-token as a special token. The byte-level alphabet has no literal space.
SPECIAL_MARK = " "

# Larger slices have proportionally fewer distinct words.
SLICE_BYTES = 6 * 2**20

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_ENDS_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# Latin, Greek and Cyrillic letters, which never combine with each other.
_SIMPLE_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

_PROBE_TEXT = (
    "It's 12 34, isn't McÜberlänge ΟΔΟΣ?\n\nYes.  No,\t sir.\r\n é  Σ.. a.b,c !\n"
)


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a ``tokenizers`` JSON file. Truncation and padding settings are ignored."""

    content: str = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a tokenizer file on the driver, rejecting types that would encode incorrectly."""
        file = cls(Path(path).read_text(encoding="utf-8"))
        settings = file.settings()
        model = settings["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in settings["added_tokens"]
                for flag in unsupported_flags
            )
            or '"ByteLevel"' not in json.dumps(settings["pre_tokenizer"])
            or not pre_tokenizer(file).keeps_to_segments()
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer that splits at words"
            )
        return file

    def settings(self) -> dict:
        """Return the parsed JSON."""
        return json.loads(self.content)


class PreTokens(NamedTuple):
    """Concatenated pre-tokens of a batch, dictionary-encoded as ``codes`` into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Extracts special tokens, then normalizes and splits the rest per the tokenizer file."""

    def __init__(self, file: TokenizerFile):
        tokenizer = Tokenizer.from_str(file.content)
        self.model = tokenizer.model
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        letter_encodings = {
            letter: "".join(self.split(letter)) for letter in _SIMPLE_LETTERS
        }
        self._spellings = {
            ord(letter): encoded
            for letter, encoded in letter_encodings.items()
            if self.split(f"a{letter}a") == [f"a{encoded}a"]
        }
        letters = "".join(map(chr, self._spellings))
        self._word = re.compile(f"([ \n]?)([{letters}]+)")
        # Leading whitespace becomes either standalone pre-tokens or a prefix of the word.
        self._openings = {}
        for whitespace in ("", " ", "\n"):
            *standalone, word_token = self.split(f"{whitespace}a")
            self._openings[whitespace] = standalone, word_token[:-1]

    def split_all(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize a batch of texts, treating nulls as empty strings."""
        buffer, text_offsets = to_utf8_buffer(texts)
        segment_offsets = _segment_boundaries(buffer, text_offsets)
        segments = to_binary_array(buffer, segment_offsets).dictionary_encode()

        tokens, token_offsets = [], [0]
        for segment in iter_strings(segments.dictionary.cast(pa.large_string())):
            if word_match := self._word.fullmatch(segment):
                standalone, prefix = self._openings[word_match[1]]
                tokens += standalone
                tokens.append(prefix + word_match[2].translate(self._spellings))
            else:
                tokens += self.split(segment)
            token_offsets.append(len(tokens))
        encoded = pa.array(tokens, pa.string()).dictionary_encode()
        codes_by_segment = to_list_array(encoded.indices, token_offsets).take(
            segments.indices
        )
        offsets = codes_by_segment.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return PreTokens(
            encoded.dictionary, codes_by_segment.values.to_numpy(), offsets
        )

    def split(self, text: str) -> list[str]:
        """Split one text into pre-tokens in the byte-level alphabet."""
        if not self._special.search(text):
            return [token for token, _ in self._pre_tokenize(self._normalize(text))]
        tokens = []
        for i, part in enumerate(self._special.split(text)):
            tokens += [SPECIAL_MARK + part] if i % 2 else self.split(part)
        return tokens

    def keeps_to_segments(self) -> bool:
        """Check that a probe text yields the same pre-tokens with and without segmentation."""
        probe = "  ".join([_PROBE_TEXT, *self._specials])
        pre_tokens = self.split_all(pa.array([probe]))
        return pre_tokens.distinct.take(pre_tokens.codes).to_pylist() == self.split(
            probe
        )


@lru_cache(maxsize=2)
def pre_tokenizer(file: TokenizerFile) -> PreTokenizer:
    """Return the pre-tokenizer for ``file``, cached per process."""
    return PreTokenizer(file)


def expand_pre_tokens(
    pre_tokens: PreTokens, values: np.ndarray, lengths: list[int]
) -> pa.ListArray:
    """Replace each pre-token with its slice of ``values``, returning one list per text.

    ``lengths`` holds the slice length for each distinct pre-token.
    """
    expanded = to_list_array(values, lengths_to_offsets(lengths)).take(pre_tokens.codes)
    return to_list_array(
        expanded.values, expanded.offsets.to_numpy()[pre_tokens.bounds]
    )


def _segment_boundaries(buffer: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, whitespace runs, and periods or commas after a letter."""
    candidates = np.flatnonzero(
        (buffer <= 0x20) | (buffer == ord(".")) | (buffer == ord(","))
    )
    current, prev, prev2 = (
        buffer.take(candidates - lag, mode="clip") for lag in range(3)
    )
    follows_space = _IS_SPACE[prev] | ((prev >= 0x80) & _ENDS_WIDE_SPACE[prev2])
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[candidates] = np.where(
        current > 0x20, _IS_LETTER[prev], _IS_SPACE[current] & ~follows_space
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

"""Tokenize batches of UTF-8 texts without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yardbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    rolling_hashes,
)
from yardbook.llm.batches import to_binary_array

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for tokenization. Each maps its delimiters to a space.
WHITESPACE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Only ASCII characters act as delimiters or are lowercased. ``joined`` holds every word followed
    by one space, so any n-gram is a contiguous slice of it. ``firsts`` holds the word offset of
    each text, followed by the total word count.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes):
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        boundaries = np.flatnonzero(in_word != prev_in_word)
        self._text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._source_starts = boundaries[0::2]
        self.sizes = boundaries[1::2] - self._source_starts
        self.joined = data[in_word | prev_in_word].tobytes()
        self.offsets = lengths_to_offsets(self.sizes + 1)
        self.firsts = np.searchsorted(self._source_starts, self._text_offsets)
        self.counts = np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.firsts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, in order of first occurrence."""
        return pc.binary_slice(self._encoded.dictionary, 0, -1)

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in :attr:`distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        words = self.distinct.to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and rolling hash of every n-gram of ``width`` words."""
        starts = self.window_starts(width)
        return starts, rolling_hashes(self.hashes, width)[starts]

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each non-empty range, joined by spaces."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
        )
        return map(self.joined.__getitem__, slices)

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each non-empty word range in its source text."""
        text_starts = self._text_offsets[self.owners[starts]]
        ends = self._source_starts[stops - 1] + self.sizes[stops - 1]
        return self._source_starts[starts] - text_starts, ends - text_starts

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return to_binary_array(self.joined, self.offsets).dictionary_encode()

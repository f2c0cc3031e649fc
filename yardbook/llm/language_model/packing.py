"""Compact binary encodings for the integers, words and sorted n-grams exchanged between tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardbook.llm.arrays import lengths_to_offsets
from yardbook.llm.batches import to_binary_array, flatten_binary

BinaryColumn = pa.Array | pa.ChunkedArray


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative integers as one binary value, or one per ``offsets`` segment."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    max_value = int(values.max(initial=1))
    values = values.astype(np.min_scalar_type(max_value))
    encoded = np.empty((len(values), (max_value.bit_length() + 6) // 7), np.uint8)
    byte_mask = np.empty(encoded.shape, bool)
    sizes = np.zeros(len(values), np.uint8)
    has_more = np.ones(len(values), bool)
    for byte_index in range(encoded.shape[1]):
        byte_mask[:, byte_index] = has_more
        sizes += has_more
        has_more = values > 127
        encoded[:, byte_index] = (
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        values >>= 7
    return to_binary_array(
        np.compress(byte_mask.ravel(), encoded), lengths_to_offsets(sizes)[offsets]
    )


def unpack(packed: BinaryColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of varints into a flat integer array and the row offsets into it."""
    data, offsets = flatten_binary(packed)
    starts = np.flatnonzero(np.append(True, data < 128))
    sizes = np.diff(starts).astype(np.uint8)
    max_size = int(sizes.max(initial=0))
    values = np.zeros(len(sizes), np.int32 if max_size <= 4 else np.int64)
    padded = np.append(data & 127, np.zeros(max_size, np.uint8))
    for byte_index in reversed(range(max_size)):
        values <<= 7
        values |= padded[byte_index:].take(starts[:-1]) * (sizes > byte_index)
    return values, np.searchsorted(starts, offsets)


def pack_words(words: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Join each non-empty segment into one binary value. Words must not contain spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.binary())), b" "
    )


def unpack_words(packed: BinaryColumn) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.split_pattern(
        to_binary_array(*flatten_binary(packed)).cast(pa.binary()), b" "
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy()


def pack_ngrams(
    ngrams: Sequence[np.ndarray], offsets: np.ndarray | None = None
) -> list[pa.Array]:
    """Encode sorted n-grams column by column, in non-empty segments.

    A word id is delta-encoded when its prefix matches that of the previous n-gram in the segment.
    """
    is_restart = np.zeros(len(ngrams[0]), bool)
    is_restart[0 if offsets is None else offsets[:-1]] = True
    packed = []
    for word_ids in ngrams:
        deltas = np.diff(word_ids, prepend=0)
        packed.append(pack(np.where(is_restart, word_ids, deltas), offsets))
        is_restart |= deltas != 0
    return packed


def unpack_ngrams(
    packed: Sequence[BinaryColumn],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of :func:`pack_ngrams` into n-gram columns and segment offsets."""
    ngrams, is_restart = [], None
    for column in packed:
        deltas, offsets = unpack(column)
        if is_restart is None:
            is_restart = np.zeros(len(deltas), bool)
            is_restart[offsets[:-1]] = True
        prefix_sums = np.cumsum(deltas)
        prefix_sums -= np.maximum.accumulate((prefix_sums - deltas) * is_restart)
        ngrams.append(downcast_ints(prefix_sums))
        is_restart |= deltas != 0
    return ngrams, offsets


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast to int32 if the values fit with headroom, which makes gathers twice as fast."""
    return values.astype(np.int32) if values.max(initial=0) < 2**30 else values

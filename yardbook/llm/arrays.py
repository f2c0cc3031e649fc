"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multiplier (the 64-bit golden ratio constant) for polynomial hashing modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative integer columns and the inverse indices."""
    key = columns[0].astype(np.int64)
    key -= key.min(initial=np.iinfo(np.int64).max)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    order = np.argsort(key)
    is_run_start = run_start_mask(key.take(order))
    inverse = np.empty(len(key), np.int32 if len(key) < 2**31 else np.int64)
    inverse[order] = np.cumsum(is_run_start, dtype=inverse.dtype) - 1
    unique_indices = np.compress(is_run_start, order)
    return [column.take(unique_indices) for column in columns], inverse


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64) * np.uint64(HASH_BASE)
    for current_width, step in _doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_BASE, current_width, 2**64))
            + hashes[step:]
        )
    return hashes


def rolling_extrema(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the ``np.minimum`` or ``np.maximum`` of each sliding window of ``width`` values."""
    for _, step in _doubling_steps(width):
        values = ufunc(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    """Yield ``(current_width, step)`` to grow windows from 1 to ``width`` by pairwise merging."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield current_width, step
        current_width += step


class HashIndex:
    """An index of 64-bit hashes, optimized for vectorized lookups in which most probes miss."""

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes)
        self._sorted = hashes[self._entries]
        slot_bits = max(16, len(hashes).bit_length() + 3)
        self._shift = np.uint64(64 - slot_bits)
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def holds(self, probes: np.ndarray) -> np.ndarray:
        """Return the positions of the probes that are present in the index."""
        candidates = np.flatnonzero(self._occupied[probes >> self._shift])
        positions = np.searchsorted(self._sorted, probes[candidates])
        return candidates[
            self._sorted.take(positions, mode="clip") == probes[candidates]
        ]

    def entries_of(self, probe: np.uint64) -> np.ndarray:
        """Return the positions of the indexed hashes equal to ``probe``."""
        start, stop = (
            self._sorted.searchsorted(probe, side) for side in ("left", "right")
        )
        return self._entries[start:stop]

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe position and indexed hash position of every matching pair."""
        hits = self.holds(probes)
        starts = np.searchsorted(self._sorted, probes[hits])
        counts = np.searchsorted(self._sorted, probes[hits], "right") - starts
        return np.repeat(hits, counts), self._entries[concat_ranges(starts, counts)]

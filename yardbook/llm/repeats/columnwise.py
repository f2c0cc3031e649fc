"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array construction.

Implements the string collection BWT of Bauer, Cox and Rosone (2013), with the LCP array of Cox,
Garofalo, Rosone and Sciortino (2016). Each step reads the previous step's arrays from a file,
inserts one longer suffix per string, and writes the next file sequentially.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyarrow import fs


@dataclass(frozen=True)
class SortedSuffixes:
    """BWT and LCP arrays with one row per suffix of each string, sorted with empty suffixes first.

    ``symbols`` holds the byte preceding each suffix. It is undefined at ``whole_rows``, the rows of
    the full strings. ``common`` holds each row's LCP length with the previous row, capped at the
    requested limit, and ends with a zero sentinel.
    """

    symbols: np.ndarray
    common: np.ndarray
    whole_rows: np.ndarray

    def repeated_starts(self, length: int, n_columns: int) -> np.ndarray:
        """Flag each string's offsets below ``n_columns`` that start a ``length``-byte repeat."""
        n_strings = len(self.whole_rows)
        matches_previous = self.common >= length
        is_repeated = matches_previous[:-1] | matches_previous[1:]
        proper_suffix_rows = np.delete(np.arange(len(self.symbols)), self.whole_rows)
        by_symbol = proper_suffix_rows[
            np.argsort(self.symbols[proper_suffix_rows], kind="stable")
        ]
        next_suffix_rows = np.concatenate((np.arange(n_strings), by_symbol))
        repeat_mask = np.zeros((n_strings, n_columns), bool)
        rows = self.whole_rows
        for column in range(n_columns):
            repeat_mask[:, column] = is_repeated[rows]
            rows = next_suffix_rows[rows]
        return repeat_mask


class StepFileStore:
    """Passes arrays between steps through temporary files unique to each task attempt."""

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        self._store = filesystem
        self._stem = f"{folder}/{uuid.uuid4().hex}"
        self._step = 0

    def write(self, cells: np.ndarray) -> None:
        self._step += 1
        with self._store.open_output_stream(self._path, compression=None) as stream:
            stream.write(cells)

    def take(self, cell_dtype: np.dtype) -> np.ndarray:
        """Read and delete the latest file."""
        with self._store.open_input_file(self._path) as stream:
            cells = np.frombuffer(stream.read_buffer(), cell_dtype)
        self._store.delete_file(self._path)
        return cells

    @property
    def _path(self) -> str:
        return f"{self._stem}-{self._step}"


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, step_files: StepFileStore
) -> SortedSuffixes:
    """Sort the suffixes of one or more non-empty strings, capping LCP lengths at ``max_lcp``.

    A string is added when the column index reaches its length, so all finish in the last step.
    Each row is packed into one *cell*: its LCP in the high bits and its symbol in the low byte.
    """
    by_length = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[by_length]
    n_suffixes = len(data) + len(by_length)
    cell_dtype = np.min_scalar_type(max_lcp << 8 | 255)
    row_numbers = np.arange(
        n_suffixes, dtype=np.uint32 if n_suffixes <= 2**24 else np.uint64
    )
    key_buffer = np.empty_like(row_numbers)
    cell_buffer = np.empty(n_suffixes + 1, cell_dtype)

    step_files.write(np.zeros(1, cell_dtype))
    rows = string_ids = np.arange(0)
    for column in range(lengths[0], -1, -1):
        cells = step_files.take(cell_dtype)
        n_active = np.count_nonzero(lengths >= column)
        by_symbol = np.argsort(cells[rows].astype(np.uint8), kind="stable")
        ranks, update_rows, lcps = _extend_suffixes(
            cells, rows[by_symbol], row_numbers, key_buffer
        )
        string_ids = np.concatenate(
            (by_length[len(rows) : n_active], string_ids[by_symbol])
        )
        rows = np.concatenate((np.arange(len(rows), n_active), ranks + n_active))

        next_cells = cell_buffer[: len(cells) + n_active]
        is_old = np.ones(len(cells) + n_active, bool)
        is_old[rows] = False
        next_cells[is_old], next_cells[rows] = (
            cells,
            data[offsets[string_ids] + column - 1],
        )
        update_rows += n_active
        next_cells[update_rows] = (
            np.minimum(lcps, max_lcp) << 8 | next_cells[update_rows] & 255
        )
        step_files.write(next_cells)
    cells = step_files.take(cell_dtype)
    return SortedSuffixes(
        cells[:-1].astype(np.uint8), cells >> 8, rows[np.argsort(string_ids)]
    )


def _extend_suffixes(
    cells: np.ndarray, rows: np.ndarray, row_numbers: np.ndarray, key_buffer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffix in each of ``rows`` by prepending its BWT symbol.

    Returns the new suffixes' ranks among all non-empty suffixes, the ranks that now share a prefix
    with a new predecessor, and the corresponding LCP lengths.
    """
    # Pack each key as (symbol, row number), so sorting keeps each symbol's rows in order.
    keys = key_buffer[: len(cells) - 1]
    row_bits = 8 * row_numbers.itemsize - 8
    keys[:] = cells[:-1]
    keys <<= row_bits
    keys |= row_numbers[: len(keys)]
    search_keys = keys[rows]
    keys.sort()
    ranks = np.searchsorted(keys, search_keys)

    update_ranks = np.concatenate((ranks[ranks > 0], ranks[ranks + 1 < len(keys)] + 1))
    previous = keys[update_ranks - 1]
    current = keys[update_ranks]
    same_symbol = (previous ^ current) >> row_bits == 0
    starts, stops = (
        (key[same_symbol] & 2**row_bits - 1).astype(np.int64) + 1
        for key in (previous, current)
    )
    return (
        ranks,
        update_ranks[same_symbol],
        (_range_minima(cells, starts, stops) >> 8) + 1,
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute range minima, in descending start order so ``reduceat`` does not scan the gaps."""
    order = np.argsort(-starts)
    bounds = np.column_stack((starts[order], stops[order])).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima

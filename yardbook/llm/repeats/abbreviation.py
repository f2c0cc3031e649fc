"""Compress pieces before suffix sorting, whose cost is quadratic in their length.

A window's *core* is a long substring whose position depends only on the window's anchor offset,
so identical windows have identical cores at the same offset. Adjacent windows usually share a core
and together form a *part*. Dictionary-encoding the cores preserves equality between windows and
makes a part about a third as long as a piece.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from yardbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)

# Prefix of a dictionary code. This byte never occurs in UTF-8, so codes cannot collide with text.
_MARKER_BYTE = b"\xff"


@dataclass(frozen=True)
class Parts:
    """Input strings for suffix sorting, with an encoded window length of ``window`` bytes.

    For each candidate duplicate window, ``starts`` holds its byte offset in the original pieces,
    while ``strings`` and ``columns`` hold its string index and offset in this collection.
    """

    data: np.ndarray
    offsets: np.ndarray
    window: int
    starts: np.ndarray
    strings: np.ndarray
    columns: np.ndarray


def abbreviate(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    window: int,
    anchor_length: int,
) -> Parts:
    """Split pieces into dictionary-encoded parts, dropping parts whose core is unique.

    Identical parts, common in periodic text, are capped at two copies. If the input contains the
    marker byte, the pieces are returned unsplit and unencoded.
    """
    text = data.tobytes()
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    if _MARKER_BYTE in text:
        piece_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        return Parts(
            data, offsets, window, starts, piece_ids, concat_ranges(0, window_counts)
        )

    # As the window slides past an anchor, the core position changes only once, at the midpoint.
    max_offset = window - anchor_length
    stride = max_offset // 2 + 1
    core_length = window - max_offset // 2
    anchor_positions = _find_anchor_positions(data, offsets, anchors, anchor_length)
    cores = starts + _anchor_offsets(anchor_positions, starts, max_offset) % stride
    run_starts = np.flatnonzero(run_start_mask(cores))
    codes, _ = _dictionary_encode(
        text[core : core + core_length] for core in cores[run_starts].tolist()
    )
    parts = np.column_stack(
        (
            starts[run_starts],
            np.diff(run_starts, append=len(cores)),
            cores[run_starts],
            codes,
        )
    )
    parts = parts[np.bincount(codes)[codes] > 1]

    code_width = len(str(codes.max()))

    def encode_part(start: int, n_windows: int, core: int, code: int) -> bytes:
        prefix = text[start:core]
        suffix = text[core + core_length : start + n_windows + window - 1]
        return prefix + _MARKER_BYTE + str(code).zfill(code_width).encode() + suffix

    string_ids, strings = _dictionary_encode(
        encode_part(*part.tolist()) for part in parts
    )
    strings += [
        strings[string_id] for string_id in np.flatnonzero(np.bincount(string_ids) > 1)
    ]
    part_starts = parts[:, 0]
    window_counts = parts[:, 1]
    return Parts(
        data=np.frombuffer(b"".join(strings), np.uint8),
        offsets=lengths_to_offsets(list(map(len, strings))),
        window=window - core_length + len(_MARKER_BYTE) + code_width,
        starts=concat_ranges(part_starts, window_counts),
        strings=np.repeat(string_ids, window_counts),
        columns=concat_ranges(0, window_counts),
    )


def _find_anchor_positions(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, anchor_length: int
) -> np.ndarray:
    """Return the sorted positions at which each piece contains its anchor."""
    hashes = rolling_hashes(data, anchor_length).view(np.int64)
    return np.flatnonzero(hashes == np.repeat(anchors, np.diff(offsets))[: len(hashes)])


def _anchor_offsets(
    positions: np.ndarray, starts: np.ndarray, max_offset: int
) -> np.ndarray:
    """Return each window's first or last anchor offset, whichever is farther from its own edge.

    In periodic text this picks a boundary of the periodic run, which is fixed as the window slides.
    """
    first = positions[np.searchsorted(positions, starts)] - starts
    last = (
        positions[np.searchsorted(positions, starts + max_offset, "right") - 1] - starts
    )
    return np.where(first >= max_offset - last, first, last)


def _dictionary_encode(values: Iterable[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Return each value's dictionary code and the distinct values in code order."""
    dictionary: dict[bytes, int] = {}
    codes = np.fromiter(
        (dictionary.setdefault(value, len(dictionary)) for value in values), np.int64
    )
    return codes, list(dictionary)

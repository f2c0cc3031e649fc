"""Half-open byte ranges over UTF-8 text."""

from __future__ import annotations

from collections.abc import Sequence

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

Span = tuple[int, int]


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Return ``text`` with the given sorted spans removed."""
    gap_starts = [0, *(stop for _, stop in spans)]
    gap_stops = [*(start for start, _ in spans), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(gap_starts, gap_stops))

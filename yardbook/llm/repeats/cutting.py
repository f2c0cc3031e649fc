"""Merge spans and remove them from text in Spark SQL, to avoid serializing text to Python."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_CONTINUATION_BYTES = 3


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``start``/``length`` intervals into one sorted ``spans`` array per key.

    Overlapping or adjacent intervals are merged before collection, in a sort that can spill.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = F.col("start").cast("bigint")
    prev_max_stop = F.col("reach")
    max_stop = F.max(start + F.col("length"))
    return (
        spans.withColumns(
            {"reach": max_stop.over(preceding_rows), "end": max_stop.over(all_rows)}
        )
        .filter(prev_max_stop.isNull() | (start > prev_max_stop))
        .withColumn("stop", F.coalesce(F.lead(prev_max_stop).over(window), "end"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(start.alias("start"), "stop"))).alias(
                "spans"
            )
        )
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove sorted byte spans from a binary column."""
    return _concat_gaps(text, spans, _slice_bytes).cast("binary")


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Convert UTF-8 bytes to a string, dropping every character that overlaps the sorted spans."""

    def slice_whole_chars(data: Column, start: Column, stop: Column) -> Column:
        return _slice_bytes(
            data,
            _nearest_char_boundary(data, start, 1),
            _nearest_char_boundary(data, stop, -1),
        )

    return _concat_gaps(text, spans, slice_whole_chars)


def _concat_gaps(
    text: Column, spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Concatenate the gaps between spans in one pass. The string cast keeps partial characters."""

    def concat_slices(data: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), spans["stop"])
        gap_stops = F.concat(spans["start"], F.array(F.length(data)))
        gaps = F.zip_with(
            gap_starts, gap_stops, lambda start, stop: slice_fn(data, start, stop)
        )
        return F.concat_ws("", gaps.cast("array<string>"))

    # Bind the text to a lambda argument so it is copied from the row once, not once per gap.
    return F.transform(F.array(text), concat_slices)[0]


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return F.substring(data, start + 1, F.greatest(stop - start, F.lit(0)))


def _nearest_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""

    def is_continuation_byte(pos: Column) -> Column:
        return (pos > 0) & F.substring(data, pos + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    *candidates, fallback = (
        offset + n * step for n in range(_MAX_CONTINUATION_BYTES + 1)
    )
    return F.coalesce(
        *(F.when(~is_continuation_byte(pos), pos) for pos in candidates), fallback
    )

"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], least: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row per key by the ``order`` columns, with nulls sorting lowest.

    Columns named in ``least`` take their per-key minimum instead. Uses an aggregate rather than
    a window, so each task reduces a key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order, *least)]
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("best"),
        *(F.min(name).alias(name) for name in least),
    )
    return aggregated.select(*keys, "best.*", *least).select(df.columns)

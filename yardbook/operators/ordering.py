"""Running totals and exact medians over groups too large for one task.

Rows are split into range partitions of roughly equal size. Each partition is sorted independently
and gets its starting offset from a summary with one row per partition and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName
from yardbook.session import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    ``order`` must be unique within a group, and the ``within`` columns must not be null.
    """
    partitioned = _assign_range_partitions(df, [*within, *order])
    partition_keys = [*within, "slice"]
    group_window = Window.partitionBy(*within).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_keys,
            *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.zeroifnull(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(running_totals)
        .select(*df.columns, *totals)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return a column's exact ``median`` per non-null key, averaging two middle values if needed.

    Only the one or two partitions that contain a group's midpoint are sorted.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    partitioned = _assign_range_partitions(counts, [*keys, value_col])
    partition_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    midpoint = F.col("half")
    median_partitions = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
        )
        .withColumn("half", F.sum("size").over(group_window) / 2)
        .filter(midpoint.between(F.col("before"), F.col("before") + F.col("size")))
    )
    running_count = F.col("before") + F.sum("count").over(
        Window.partitionBy(*partition_keys).orderBy(value_col)
    )
    return (
        partitioned.join(median_partitions, partition_keys)
        .withColumn("through", running_count)
        .filter(midpoint.between(F.col("through") - F.col("count"), F.col("through")))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def _assign_range_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Materialize range partition IDs as ``slice``, since sampled bounds differ between runs."""
    return materialize(
        df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )

"""Deletes, merges and idempotent appends on warehouse tables.

Each function rewrites only the partitions in which an existing row changes and commits once, so it
is safe to retry after an interruption.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.functions.columns import literal_map
from yardbook.periods import Span
from yardbook.session import materialize
from yardbook.sinks.table import Table


def collect_distinct_dates(df: DataFrame, column: str | Column) -> list[date]:
    """Collect a column's distinct dates, oldest first. The date range bounds the result size."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def reload_branches(table: Table, df: DataFrame, files_df: DataFrame) -> None:
    """Delete each branch's rows from its earliest loaded period onward, and append ``df``.

    ``files_df`` has the ``branch`` and ``file_date`` of every accepted file, including empty
    files, which only trigger the delete. Branches without a file are unchanged.
    """
    if not table.folders:
        table.append(df)
        return
    by_branch = files_df.groupBy(F.col("branch").alias("reloaded_branch"))
    cutoffs = materialize(by_branch.agg(F.min("file_date").alias("cutoff")))
    min_cutoff = cutoffs.agg(F.min("cutoff")).first()[0]
    if min_cutoff is None:
        return
    is_superseded = (F.col("branch") == F.col("reloaded_branch")) & (
        F.col(table.period) >= F.col("cutoff")
    )
    stale_df = table.read(Span(first=min_cutoff)).join(
        cutoffs, is_superseded, "left_semi"
    )
    stale_periods = collect_distinct_dates(stale_df, table.period)
    retained_df = table.read(stale_periods).join(cutoffs, is_superseded, "left_anti")
    table.replace_periods(
        stale_periods, retained_df.unionByName(df, allowMissingColumns=True)
    )


def replace_matching(table: Table, df: DataFrame, keys_df: DataFrame) -> None:
    """Delete existing rows that match ``keys_df`` on all of its columns, and append ``df``.

    For a partitioned table, the partition column must be one of the key columns.
    """
    if not table.folders:
        table.append(df)
        return
    affected_periods = (
        collect_distinct_dates(keys_df, table.period) if table.period else None
    )
    retained_df = table.read(affected_periods).join(
        keys_df, keys_df.columns, "left_anti"
    )
    updated_df = retained_df.unionByName(df, allowMissingColumns=True)
    if affected_periods is None:
        table.overwrite(updated_df)
    else:
        table.replace_periods(affected_periods, updated_df)


def append_new_keys(table: Table, df: DataFrame, key: str) -> None:
    """Append rows whose ``key`` is not yet in the target partitions. ``df`` is evaluated twice."""
    if table.folders:
        existing_df = table.read(collect_distinct_dates(df, table.period))
        df = df.join(existing_df.select(key), key, "left_anti")
    table.append(df)


def append_distinct(table: Table, df: DataFrame, source: Sequence[str] = ()) -> None:
    """Append distinct rows that are not already in the table. ``df`` is evaluated twice.

    Only existing rows matching a new row's period and ``source`` columns are compared. One groupBy
    deduplicates within ``df`` and against the table, with partial aggregation before the shuffle.
    """
    candidates = df.withColumn("is_new", F.lit(True))
    if table.folders:
        source_keys = materialize(df.select(table.period, *source).distinct())
        existing_df = table.read(collect_distinct_dates(source_keys, table.period))
        matched_df = existing_df.join(source_keys, source_keys.columns, "left_semi")
        candidates = candidates.union(matched_df.select(*df.columns, F.lit(False)))
    deduplicated_df = candidates.groupBy(*df.columns).agg(
        F.bool_and("is_new").alias("is_new")
    )
    table.append(deduplicated_df.filter("is_new").drop("is_new"))


def upsert_by_key(
    table: Table, df: DataFrame, key: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert ``df``, which must be unique on ``key``.

    ``merge_fn`` merges the existing and incoming rows for a key into one. It only receives rows for
    incoming keys, and only partitions containing those keys are rewritten.
    """
    if not table.folders:
        table.append(df)
        return
    df = materialize(df)
    incoming_keys = df.select(key)
    affected_periods = collect_distinct_dates(
        table.read().join(incoming_keys, key, "left_semi"), table.period
    )
    existing_df = table.read(affected_periods)
    merged_df = merge_fn(
        existing_df.join(incoming_keys, key, "left_semi").unionByName(df)
    )
    table.replace_periods(
        affected_periods,
        existing_df.join(incoming_keys, key, "left_anti").unionByName(merged_df),
    )


def find_changed_partitions(table: Table, versions_df: DataFrame) -> list[date]:
    """Return partitions whose version differs from the recorded (period, version) rows."""
    current = table.period_versions()
    recorded = dict(versions_df.distinct().collect())
    return sorted(
        day for day in {*current, *recorded} if current.get(day) != recorded.get(day)
    )


def refresh_aggregate(
    source: Table, target: Table, agg_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh ``target`` by applying ``agg_fn`` to changed ``source`` partitions.

    Each target row records its source partition's version in ``made_from``, so any reload, backfill
    or interrupted run is detected as a version mismatch.
    """
    versions = source.period_versions()
    if stale_periods := find_changed_partitions(
        source, target.read().select(target.period, "made_from")
    ):
        source_version = literal_map(
            {day: versions.get(day, "") for day in stale_periods}
        )[F.col(source.period)]
        target.replace_periods(
            stale_periods,
            agg_fn(source.read(stale_periods)).withColumn("made_from", source_version),
        )


def compute_cumulative_aggregate(
    source: Table, target: Table, cutoff: date, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``source`` partitions before ``cutoff``, resuming from the result in ``target``.

    ``agg_fn`` must accept its own output unioned with new rows. ``made_from`` is a hash of the
    partition versions processed so far, so a change to any of them triggers a full recompute.
    """
    versions = source.period_versions()
    periods = sorted(day for day in versions if day < cutoff)
    prefix_hashes = [""]
    for day in periods:
        prefix_hashes.append(
            sha256(f"{prefix_hashes[-1]} {day} {versions[day]}".encode()).hexdigest()
        )
    saved_row = target.read().select("made_from").first()
    num_processed = (
        prefix_hashes.index(saved_row.made_from)
        if saved_row and saved_row.made_from in prefix_hashes
        else 0
    )
    previous_df = target.read().drop("made_from").filter(F.lit(num_processed > 0))
    if num_processed == len(periods):
        return previous_df
    combined_df = previous_df.unionByName(
        source.read(periods[num_processed:]).select(previous_df.columns)
    )
    target.overwrite(
        agg_fn(combined_df).withColumn("made_from", F.lit(prefix_hashes[-1]))
    )
    return target.read().drop("made_from")


def compact(table: Table, max_folders: int = 16) -> None:
    """Compact the small directories of each partition with more than ``max_folders`` directories.

    A directory larger than all smaller ones combined is skipped, so each row is rewritten only a
    logarithmic number of times.
    """
    by_partition = defaultdict(list)
    for folder in table.folders:
        by_partition[folder.partition("/")[2]].append(folder)
    to_compact = []
    for folders in (
        group for group in by_partition.values() if len(group) > max_folders
    ):
        sizes = sorted(
            (Folder(table.spark, f"{table.path}/{f}").size_bytes(), f) for f in folders
        )
        while len(sizes) > 2 and 2 * sizes[-1][0] > sum(size for size, _ in sizes):
            sizes.pop()
        to_compact += [folder for _, folder in sizes]
    if to_compact:
        table.merge_folders(to_compact)

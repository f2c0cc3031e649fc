"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName, alias_columns

MAX_BROADCAST_BYTES = 32 * 2**20

# The salts used by each key are tracked in a bitmask that must fit in one bigint.
_NUM_SALTS = 64

# Bloom filter size in bigints. The false positive rate stays low up to about ten million keys.
_FILTER_WORDS = 2**20


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast.

    Uses JSON length to estimate in-memory size, since compressed file size is a poor indicator.
    """
    size_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that was aggregated by the join keys.

    Adaptive execution splits a skewed partition only if both join inputs come directly from a
    shuffle, which is not the case after aggregating by the join key. Rebalancing the lookup
    restores that shuffle and exposes its actual size, so Spark can broadcast a small one instead.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join with each key salted into 64 buckets by a hash of ``salt_by``.

    A lookup row is replicated only for the salts its key uses, so rare keys add no overhead.
    ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    used_salts = salted.groupBy(*keys).agg(_used_salts_mask())
    return _join_on_salts(salted, lookup.join(used_salts, list(keys)), keys, how)


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[ColumnOrName],
    regroup_by: Sequence[str] = (),
) -> DataFrame:
    """Run a left join that avoids shuffling unmatched rows.

    A small lookup is broadcast. For a larger one, a Bloom filter of bounded size is broadcast
    instead, and rows that pass it go through a :func:`salted_join` and are then rebalanced by
    ``regroup_by``. Both sides are read more than once.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.pmod(key_hash, _FILTER_WORDS)
    mask = _bloom_filter_mask(key_hash)
    bloom = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    probed = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop(*bloom.columns) for cond in (may_match, ~may_match)
    )
    joined = salted_join(candidates, lookup, [key], salt_by, "left")
    rebalanced = joined.hint("rebalance", *regroup_by) if regroup_by else joined
    return rebalanced.unionByName(unmatched, allowMissingColumns=True)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salt_by: Sequence[ColumnOrName],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Rows with a null key are dropped, as are groups whose totals fail ``having``. The totals are
    joined back to the rows as in :func:`salted_join`.
    """
    salted = _with_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(_used_salts_mask(), *alias_columns(totals))
    return _join_on_salts(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def _bloom_filter_mask(key_hash: Column) -> Column:
    """Build a bigint mask of three bits chosen by the hash's upper half. Shifts are modulo 64."""
    positions = (F.shiftright(key_hash, shift).cast("int") for shift in (32, 40, 48))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _with_salt(df: DataFrame, salt_by: Sequence[ColumnOrName]) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), _NUM_SALTS).cast("int"))


def _used_salts_mask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _join_on_salts(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(salts, lambda salt: F.bit_get("_salts", salt) == 1)
    salted_lookup = lookup.withColumn("_salt", F.explode_outer(used_salts)).drop(
        "_salts"
    )
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")

"""Helpers for functions that take a column or its name."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sum_columns(terms: Iterable[Column]) -> Column:
    """The sum of several columns of one row."""
    return functools.reduce(operator.add, terms)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Select costly columns so that the optimizer cannot copy them into later filters.

    It pushes filters below a plain projection, but never below a generator of the filtered column.
    """
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def literal_map(entries: Mapping[object, object]) -> Column:
    """A map column from Python keys and either Python values or columns."""
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that one of them lacks is null there."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), parts
    )

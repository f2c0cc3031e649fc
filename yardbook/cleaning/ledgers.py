"""Deduplicate records that are exported more than once, keeping the latest version of each."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.operators.latest import greatest_per_key
from yardbook.sources.feeds import PERIOD_COLUMN


@dataclass(frozen=True)
class DedupSpec:
    """Rules for deduplicating loaded rows to one row per ``key``.

    The row from the latest period is kept, with ties broken by the greatest ``tie_breaks`` values,
    so the result does not depend on the order in which periods arrive. ``first_seen`` names the
    output column for the key's earliest period, and ``no_key`` is the sentinel value that the load
    stores for a missing key.
    """

    key: str
    tie_breaks: tuple[str, ...]
    first_seen: str
    no_key: int | None = None

    def has_key(self) -> Column:
        key = F.col(self.key)
        return (
            key.isNotNull()
            if self.no_key is None
            else key.isNotNull() & (key != self.no_key)
        )

    def up_to(self, column: str) -> DedupSpec:
        """Return a copy without the tie-breakers after ``column``, for queries that don't use them.

        Later tie-breakers cannot affect the values of earlier columns, so they do not need to be
        read or shuffled.
        """
        return replace(
            self, tie_breaks=self.tie_breaks[: self.tie_breaks.index(column) + 1]
        )

    def current(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the latest row per key, including the tie-breakers and ``extra_columns``."""
        first_seen = F.col(PERIOD_COLUMN).alias(self.first_seen)
        keyed_df = df.filter(self.has_key())
        return self.resolve(
            keyed_df.select(
                self.key, *self.tie_breaks, *extra_columns, PERIOD_COLUMN, first_seen
            )
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows that already have the key, period, tie-breaker and first-seen columns."""
        return greatest_per_key(
            df, [self.key], [PERIOD_COLUMN, *self.tie_breaks], [self.first_seen]
        )


ORDER_DEDUP = DedupSpec(
    key="woheaderid",
    tie_breaks=(
        "completeddate",
        "completedamount",
        "employeenumber",
        "accountid",
        "measurement",
        "prodamount",
        "eventname",
        "routename",
        "branch",
    ),
    first_seen="first_week",
)

INVOICE_DEDUP = DedupSpec(
    key="invoiceid",
    tie_breaks=(
        "paid",
        "balance",
        "invoicedue",
        "paiddate",
        "invoicedate",
        "accountid",
        "routename",
        "branch",
    ),
    first_seen="first_month",
    no_key=0,
)

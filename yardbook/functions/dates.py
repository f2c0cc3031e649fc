"""Date expressions. :mod:`yardbook.periods` applies the same rules to a single run date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName


def trunc_to_month(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def trunc_to_week(day: ColumnOrName) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_end(week_start: ColumnOrName) -> Column:
    return F.date_add(week_start, 6)


def is_month_start(day: ColumnOrName) -> Column:
    return F.dayofmonth(day) == 1


def is_week_start(day: ColumnOrName) -> Column:
    return F.dayofweek(day) == 1


def previous_month(day: ColumnOrName) -> Column:
    """Return the start of the previous month, which a monthly run on ``day`` loads."""
    return F.add_months(trunc_to_month(day), -1)


def latest_sunday(day: ColumnOrName) -> Column:
    """Return the latest Sunday strictly before ``day``."""
    return trunc_to_week(F.date_sub(day, 1))


def report_week(day: ColumnOrName) -> Column:
    """Return the start of the week that a weekly run on ``day`` reports."""
    return F.date_sub(latest_sunday(day), 7)


def count_distinct_days(day: ColumnOrName) -> Column:
    """Count the distinct days in a group, which must lie within one calendar month or one week.

    A bitmask of days avoids a second distinct aggregate, for which Spark would duplicate every row.
    """
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))
    return F.zeroifnull(F.bit_count(F.bit_or(day_bit))).cast("bigint")


def to_interval(length: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(length.total_seconds()))


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a local timestamp to the hour, regardless of the session time zone."""
    fields = (extract(moment) for extract in (F.year, F.month, F.dayofmonth, F.hour))
    return F.make_timestamp_ntz(*fields, F.lit(0), F.lit(0))

"""Map run dates to the export periods they process.

Weeks run from Sunday to Saturday. Weeks and months are both identified by their first day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_month(run_date: date) -> date:
    """Return the first day of the previous month, the period that a monthly run loads."""
    return (run_date.replace(day=1) - timedelta(days=1)).replace(day=1)


def latest_sunday(run_date: date) -> date:
    """Return the latest Sunday strictly before the run date."""
    return run_date - timedelta(days=run_date.isoweekday())


def report_week(run_date: date) -> date:
    """Return a weekly run's reporting week: the one that ended before the latest Sunday."""
    return latest_sunday(run_date) - timedelta(weeks=1)


@dataclass(frozen=True)
class Schedule:
    """Load schedule: weekly on an ISO weekday and monthly on a given day, at the same hour."""

    weekday: int = 3
    day_of_month: int = 2
    hour: int = 6

    def weekly_run(self, week: str) -> Column:
        """Return the timestamp of the run that reports the given week."""
        return self._on(F.date_add(week, 7 + self.weekday))

    def monthly_run(self, month: str) -> Column:
        """Return the timestamp of the run that loads the given month."""
        return self._on(F.date_add(F.add_months(month, 1), self.day_of_month - 1))

    def _on(self, day: Column) -> Column:
        return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(self.hour))


@dataclass(frozen=True)
class Span:
    """An inclusive range of periods from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def monthly(cls, run_date: date | None) -> Span:
        """Return the month due on the run date, or all months if no date is given."""
        month = previous_month(run_date) if run_date else None
        return cls(month, month)

    @classmethod
    def weekly(cls, run_date: date | None) -> Span:
        """Return the week due on the run date, or all weeks if no date is given."""
        week = report_week(run_date) if run_date else None
        return cls(week, week)

    def __contains__(self, period: date) -> bool:
        return (self.first or date.min) <= period <= (self.last or date.max)

    def __str__(self) -> str:
        if self.first == self.last:
            return str(self.first or "any period")
        return f"{self.first or 'the start'} to {self.last or 'the end'}"

    def holds(self, column: str) -> Column:
        """Build a range filter on a date column that supports predicate pushdown."""
        predicate = F.lit(True)
        if self.first:
            predicate &= F.col(column) >= self.first
        if self.last:
            predicate &= F.col(column) <= self.last
        return predicate

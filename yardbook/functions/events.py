"""Classify visits by their event name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName, as_column

# Service names that are matched as substrings of the event name, in priority order.
SERVICE_KEYWORDS = ("Lawn", "Flowerbed", "Pest", "Tree")
OTHER_SERVICE = "other"


def match_service_keyword(
    event: ColumnOrName, keywords: Sequence[str] = SERVICE_KEYWORDS
) -> Column:
    """Return the first keyword that a normalized event name contains, or ``other`` if none does."""
    event = as_column(event)
    matches = (F.when(event.contains(keyword.lower()), keyword) for keyword in keywords)
    return F.coalesce(*matches, F.lit(OTHER_SERVICE))


def is_recall(event: ColumnOrName = "eventname") -> Column:
    """Return whether a visit is a free repeat of an earlier one, or null if the event is null."""
    return F.lower(event).startswith("recall")

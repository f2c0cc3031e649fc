"""Normalize manually entered text for comparison and detect blank values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName, as_column

# Strings that represent a missing value in exports.
BLANK_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "NaN")

# Fill value for missing strings in the monthly and payroll loads.
MISSING_TEXT_DEFAULT = "0"


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lower-casing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def folded(name: str) -> Column:
    """Normalize a column with :func:`fold`, preserving its name."""
    return fold(name).alias(name)


def is_blank(cell: ColumnOrName) -> Column:
    """Return whether a cell is null or exactly matches one of the blank markers."""
    cell = as_column(cell)
    return cell.isNull() | cell.isin(*BLANK_MARKERS)

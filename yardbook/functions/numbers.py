"""Numeric parsing and fixed-point sums that do not depend on row order.

Doubles are scaled to integer hundredths or millionths before summing, which is exact and several
times faster than casting them to decimals. All rounding is half away from zero.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName, as_column
from yardbook.functions.text import BLANK_MARKERS, is_blank

MONEY_TYPE = "decimal(18,2)"

# Data type of the metrics in the technician report.
METRIC_TYPE = "decimal(16,2)"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_MISSING_MEASURE_PATTERN = (
    rf"(?i)\A *({'|'.join(BLANK_MARKERS)}|[+-]?inf|[+-]?infinity) *\z"
)

# Every decimal number of up to 15 digits maps to a distinct double.
_MAX_EXACT_DOUBLE = 1e15


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Anything else (``1,200``, ``5d``) becomes null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_measure(text: ColumnOrName) -> Column:
    """Parse a monthly measure, returning null for invalid values.

    Blanks and infinities become 0, regardless of case or padding.
    """
    text = as_column(text)
    return F.coalesce(
        parse_decimal(text),
        F.when(text.isNull() | text.rlike(_MISSING_MEASURE_PATTERN), 0.0),
    )


def parse_hours(text: ColumnOrName) -> Column:
    """Parse a payroll cell. Blanks become 0 and invalid values such as ``8:30`` become null."""
    return F.when(is_blank(text), 0.0).otherwise(parse_decimal(text))


def to_units(
    number: ColumnOrName, places: int = 2, whole_type: str = "bigint"
) -> Column:
    """Round a double to ``places`` and scale it to a fixed-point integer, so 1.005 becomes 101.

    Only the rare values with more decimal places take the slow path through a decimal cast.
    """
    number, scale = as_column(number), 10**places
    units = F.rint(number * scale)
    is_exact = (units / scale == number) & (F.abs(units) < _MAX_EXACT_DOUBLE)
    rounded = (number.cast(f"decimal(20,{places})") * scale).cast(whole_type)
    return F.when(is_exact, units.cast("bigint").cast(whole_type)).otherwise(rounded)


def from_units(
    units: ColumnOrName, places: int = 2, decimal_type: str = MONEY_TYPE
) -> Column:
    """Convert a fixed-point integer from :func:`to_units` back to a decimal."""
    return (as_column(units) * Decimal(10) ** -places).cast(decimal_type)


def to_millionths(number: ColumnOrName) -> Column:
    """Scale to millionths for the technician report, which sums at six places before rounding.

    The result is a decimal because the largest ``METRIC_TYPE`` value would overflow a bigint.
    """
    return to_units(number, 6, "decimal(20,0)")


def millionths_to_metric(millionths: ColumnOrName) -> Column:
    """Convert a sum of :func:`to_millionths` values to a rounded technician report metric."""
    return from_units(millionths, 6, METRIC_TYPE)


def exact_sum(
    number: ColumnOrName, places: int = 2, decimal_type: str = MONEY_TYPE
) -> Column:
    """Sum a group's doubles, each rounded to ``places``. Return 0 if there are no values."""
    return from_units(
        F.zeroifnull(F.sum(to_units(number, places))), places, decimal_type
    )


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, decimal_type: str = MONEY_TYPE
) -> Column:
    """Round both operands, divide and round again. Return null if the divisor is zero."""
    operands = (
        as_column(operand).cast(decimal_type) for operand in (dividend, divisor)
    )
    return F.try_divide(*operands).cast(decimal_type)

"""Parse and normalize employee names, the only join key between work orders and payroll."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.columns import ColumnOrName, as_column
from yardbook.functions.text import fold

PERSON_NAME_COLUMNS = ["last_name", "first_name"]


def technician_label(last: ColumnOrName, first: ColumnOrName) -> Column:
    """Format a name as ``Last-First``, or return null if either part is null."""
    return F.concat(last, F.lit("-"), first)


def employee_number(employee: ColumnOrName) -> Column:
    """Extract the number from a string such as ``101 Ann Reed``.

    Return null unless the string starts with digits followed by a space.
    """
    digits = F.regexp_extract(employee, r"\A([0-9]{1,18}) ", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")


def strip_crew_prefix(first: ColumnOrName) -> Column:
    """Strip leading non-letters from a first name, so that ``#3 Ela`` becomes ``Ela``.

    A name with no letters has its trailing spaces and then its last character removed.
    """
    first = as_column(first)
    return F.when(
        first.rlike(r"\p{L}"), F.regexp_replace(first, r"\A\P{L}+", "")
    ).otherwise(F.regexp_replace(F.rtrim(first), r"(?s).\z", ""))


def parse_work_order_name() -> list[Column]:
    """Return the normalized ``last_name`` and ``first_name`` of a work order's technician."""
    return [
        fold("emplastname").alias("last_name"),
        fold(strip_crew_prefix("empfirstname")).alias("first_name"),
    ]


def parse_payroll_name(name: ColumnOrName = "name") -> list[Column]:
    """Split ``"Reed, Ann"`` or ``REED.ANN`` into normalized ``last_name`` and ``first_name``.

    Without a comma or period, the last name is empty and the first name is the whole string.
    """
    cleaned_name = F.translate(name, '."', ",")
    comma_pos = F.instr(cleaned_name, ",")
    return [
        F.lower(F.trim(F.left(cleaned_name, comma_pos - 1))).alias("last_name"),
        F.lower(F.trim(F.substr(cleaned_name, comma_pos + 1))).alias("first_name"),
    ]

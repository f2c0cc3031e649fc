"""Parse print-formatted payroll sheets into typed rows of hours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.numbers import parse_hours
from yardbook.functions.text import BLANK_MARKERS, MISSING_TEXT_DEFAULT
from yardbook.operators import grids
from yardbook.session import materialize
from yardbook.sources.feeds import SHEET_KEY, PERIOD_COLUMN

DAY_COLUMNS = ("sun", "mon", "tue", "wed", "thur", "fri", "sat")
OVERTIME_COLUMNS = ("ot1", "ot2", "ot3")
PAID_COLUMNS = ("reg", *OVERTIME_COLUMNS)
HOURS_COLUMNS = (*DAY_COLUMNS, *PAID_COLUMNS, "unpaid", "total")


@dataclass(frozen=True)
class PayrollLayout:
    """Column layout of a payroll sheet.

    The headers of the leading columns vary, so those are read by 1-based position. The remaining
    hours columns are located by header, anywhere to the right of them.
    """

    header_row: int
    text_positions: Mapping[str, int]
    hours_positions: Mapping[str, int]
    hours_headings: Mapping[str, str]

    @property
    def frame(self) -> grids.SheetLayout:
        last_fixed_position = max(
            (*self.text_positions.values(), *self.hours_positions.values())
        )
        return grids.SheetLayout(
            self.header_row, has_footer=True, fixed_columns=last_fixed_position
        )

    def hours_indexes(self) -> Column:
        """Return each hours column's index in ``cells``: positional first, then header-based."""
        fixed_indexes = F.lit(
            [position - 1 for position in self.hours_positions.values()]
        )
        return F.concat(fixed_indexes, F.transform(self.headings(), self.frame.locate))

    def headings(self) -> Column:
        return F.lit(list(self.hours_headings.values()))


# Layout of the payroll system's weekly time summary.
TIME_SUMMARY_LAYOUT = PayrollLayout(
    header_row=3,
    text_positions={"emp_code": 1, "name": 3},
    hours_positions={"sun": 6, "mon": 7},
    hours_headings={
        "tue": "TUE",
        "wed": "WED",
        "thur": "THU",
        "fri": "FRI",
        "sat": "SAT",
        "reg": "REG",
        "ot1": "OT1",
        "ot2": "OT2",
        "ot3": "OT3",
        "unpaid": "UNPAID",
        "total": "TOTAL",
    },
)


def validate_payroll_sheets(
    grid_df: DataFrame,
    layout: PayrollLayout = TIME_SUMMARY_LAYOUT,
    sheet_key: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Validate each sheet. Any missing header or invalid hours cell rejects the whole sheet."""
    return grids.validate_sheets(
        grid_df,
        sheet_key,
        layout.frame,
        layout.headings(),
        layout.hours_indexes(),
        parse_hours,
    )


def parse_payroll_rows(
    grid_df: DataFrame,
    validation_df: DataFrame,
    layout: PayrollLayout = TIME_SUMMARY_LAYOUT,
) -> DataFrame:
    """Return the typed data rows of the accepted sheets. Blanks become 0, or ``'0'`` in strings."""

    def cell_or_default(index: str | int) -> str:
        cell = f"get(cells, {index})"
        return f"if(ifnull({cell}, '') IN {BLANK_MARKERS}, '{MISSING_TEXT_DEFAULT}', {cell})"

    indexes = layout.hours_indexes().alias("indexes")
    hours_columns = enumerate((*layout.hours_positions, *layout.hours_headings))
    return grids.extract_data_rows(
        grid_df, validation_df, SHEET_KEY, layout.frame, indexes
    ).selectExpr(
        *(
            f"{cell_or_default(position - 1)} AS {name}"
            for name, position in layout.text_positions.items()
        ),
        *(
            f"try_cast({cell_or_default(f'indexes[{i}]')} AS double) AS {name}"
            for i, name in hours_columns
        ),
        "date_add(file_date, 6) AS end_of_week",
        "file_date AS start_of_week",
        f"file_date AS {PERIOD_COLUMN}",
        "branch",
    )


def clean_payroll(
    grid_df: DataFrame, layout: PayrollLayout = TIME_SUMMARY_LAYOUT
) -> DataFrame:
    """Validate the sheets and return the parsed rows of those that pass."""
    return parse_payroll_rows(
        grid_df, materialize(validate_payroll_sheets(grid_df, layout)), layout
    )

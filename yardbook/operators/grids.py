"""Validate spreadsheets and extract their data rows.

A *grid* has one row per sheet row: the sheet's key columns, a 1-based ``row_no``, and ``cells``,
an array of strings starting at column A. Validation uses aggregates and never collects a sheet's
rows in one task, so a sheet may span any number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
EMPTY = "empty"
BAD_VALUE = "bad_value"
MISSING_COLUMN = "missing_column"


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's layout: the header row (below any banners), an optional footer, and leading
    columns that are addressed by position and excluded from header lookups."""

    header_row: int = 1
    has_footer: bool = False
    fixed_columns: int = 0

    def locate(self, heading: Column) -> Column:
        """Return the ``cells`` index of the first ``header`` column with this heading, or null."""
        searchable_headings = F.slice(
            "header", self.fixed_columns + 1, F.size("header")
        )
        position = F.array_position(searchable_headings, heading)
        return F.when(position > 0, position + (self.fixed_columns - 1)).cast("int")

    def is_data(self, row_no: Column) -> Column:
        below_header = row_no > self.header_row
        return (
            below_header & (row_no < F.col("last_row"))
            if self.has_footer
            else below_header
        )


def validate_sheets(
    grid: DataFrame,
    sheet_keys: Sequence[str],
    layout: SheetLayout,
    required: Column,
    numeric_indexes: Column,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per sheet with its ``header``, ``last_row``, ``data_rows`` and ``status``.

    ``required`` is an array of the headings that must be present. ``numeric_indexes`` is an array
    of the columns in which ``parse`` must accept every data cell. ``status`` is the first match
    among missing_column, bad_value, empty and ok; the first two include a ``reason``.
    """
    missing = F.array_sort(
        F.filter(required, lambda heading: layout.locate(heading).isNull())
    )
    non_numeric_cells = F.transform(
        numeric_indexes,
        lambda index: F.struct(
            F.col("non_numbers")[index].alias("row_no"), index.alias("index")
        ),
    )
    bad_cells = F.filter(non_numeric_cells, lambda cell: layout.is_data(cell.row_no))
    return (
        _summarize_sheets(grid, sheet_keys, layout.header_row, parse)
        .select(
            *sheet_keys,
            "header",
            "last_row",
            F.greatest(F.col("body_rows") - int(layout.has_footer), F.lit(0)).alias(
                "data_rows"
            ),
            F.nullif(F.array_join(missing, ","), F.lit("")).alias("missing_columns"),
            F.array_min(bad_cells).alias("bad_cell"),
        )
        .withColumns(_build_status_columns())
        .drop("bad_cell")
    )


def extract_data_rows(
    grid: DataFrame,
    checks: DataFrame,
    sheet_keys: Sequence[str],
    layout: SheetLayout,
    *sheet_cols: Column,
) -> DataFrame:
    """Return the data rows of valid sheets, with ``sheet_cols`` selected from ``checks``."""
    valid_sheets = checks.filter(F.col("status") == OK).select(
        *sheet_keys, "last_row", *sheet_cols
    )
    return grid.join(valid_sheets, list(sheet_keys)).filter(
        layout.is_data(F.col("row_no"))
    )


def _build_status_columns() -> dict[str, Column]:
    missing = F.col("missing_columns")
    bad_cell = F.col("bad_cell")
    status = (
        F.when(missing.isNotNull(), MISSING_COLUMN)
        .when(bad_cell.isNotNull(), BAD_VALUE)
        .when(F.col("data_rows") == 0, EMPTY)
        .otherwise(OK)
    )
    reason = F.when(
        missing.isNotNull(), F.format_string("missing columns: %s", missing)
    ).when(
        bad_cell.isNotNull(),
        F.format_string(
            "not a number: row %d, column %d", bad_cell.row_no, bad_cell["index"] + 1
        ),
    )
    return {"status": status, "reason": reason}


def _summarize_sheets(
    grid: DataFrame,
    sheet_keys: Sequence[str],
    header_row: int,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Return each sheet's header, row counts and first non-numeric cell per column.

    Which cells must be numeric depends on the header and the last row, which are not yet known.
    Recording one cell per column allows that check later without a second pass over the rows.
    """
    in_body = F.col("row_no") > header_row
    is_first_cell = F.zeroifnull("index") == 0
    is_non_numeric = in_body & parse(F.col("cell")).isNull()
    header = F.when(F.col("row_no") == header_row, F.col("cells")).alias("header")
    column_stats = (
        grid.select(
            *sheet_keys,
            "row_no",
            header,
            F.posexplode_outer("cells").alias("index", "cell"),
        )
        .filter(is_first_cell | is_non_numeric)
        .groupBy(*sheet_keys, "header", "index")
        .agg(
            F.min(F.when(is_non_numeric, F.col("row_no"))).alias("row_no"),
            F.max("row_no").alias("last_row"),
            F.count_if(in_body & is_first_cell).alias("body_rows"),
        )
    )
    first_non_numeric = F.when(F.col("row_no").isNotNull(), F.struct("index", "row_no"))
    return column_stats.groupBy(*sheet_keys).agg(
        F.max("header").alias("header"),
        F.max("last_row").alias("last_row"),
        F.sum("body_rows").alias("body_rows"),
        F.map_from_entries(F.collect_list(first_non_numeric)).alias("non_numbers"),
    )

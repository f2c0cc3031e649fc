"""Parse the first sheet of an .xlsx file inside a Spark task.

Cells are returned as text with a one-letter type code. Header handling, casting and validation
happen downstream in Spark.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
from datetime import date, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

TEXT, NUMBER, DATE, NO_VALUE = "t", "n", "d", " "

# Built-in date format IDs and the maximum number of columns in a sheet (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
_MAX_COLUMNS = 16384

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

SheetRow = tuple[int, list[str | None], str]


def read_first_sheet(content: bytes) -> list[SheetRow]:
    """Return each non-empty row as (row number, cells starting at column A, type codes)."""
    with ZipFile(io.BytesIO(content)) as package:
        workbook = _Workbook(package)
        rows, row_no = [], 0
        for _, element in iterparse(package.open(workbook.first_sheet)):
            if element.tag == workbook.tag("row"):
                row_no = int(element.get("r", row_no + 1))
                values = workbook.row_values(element)
                if values:
                    padded = [
                        values.get(i, (None, NO_VALUE)) for i in range(max(values) + 1)
                    ]
                    cells, type_codes = zip(*padded)
                    rows.append((row_no, list(cells), "".join(type_codes)))
                element.clear()
    return rows


class _Workbook:
    """Cell decoder backed by a workbook's shared strings, number formats and date system."""

    def __init__(self, package: ZipFile):
        main_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, main_part)
        root = fromstring(package.read(main_part))
        self._namespace = root.tag.removesuffix("workbook")

        sheet = root.find("{*}sheets/{*}sheet")
        self.first_sheet = parts[next(v for k, v in sheet.items() if k.endswith("}id"))]
        settings = root.find("{*}workbookPr")
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

        def read_part(rel_type: str) -> Element:
            return (
                fromstring(package.read(parts[rel_type]))
                if rel_type in parts
                else Element(rel_type)
            )

        self._strings = [
            self._text(item) for item in read_part("sharedStrings").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(read_part("styles"))

    def tag(self, name: str) -> str:
        return self._namespace + name

    def row_values(self, row: Element) -> dict[int, tuple[str, str]]:
        """Return the text and type code of each non-empty cell, keyed by column index."""
        values, index = {}, -1
        for cell in row.findall(self.tag("c")):
            address = cell.get("r")
            index = _column_index(address) if address else index + 1
            text, type_code = self._value(cell)
            if text:
                values[index] = (text, type_code)
        return values

    def _value(self, cell: Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self.tag("v"))
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.tag("is")))), TEXT
        if not raw_value or cell_type == "e":
            return None, NO_VALUE
        if cell_type == "s":
            return self._strings[int(raw_value)], TEXT
        if cell_type == "str":
            return _unescape(raw_value), TEXT
        if cell_type == "b":
            return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE", TEXT
        if cell_type == "d":
            return date.fromisoformat(raw_value.partition("T")[0]).isoformat(), DATE
        number = float(raw_value)
        if cell.get("s", "0") in self._date_styles and (
            parsed_date := self._day(number)
        ):
            return parsed_date.isoformat(), DATE
        return (
            raw_value if raw_value.isdigit() else repr(number).removesuffix(".0")
        ), NUMBER

    def _text(self, item: Element) -> str:
        """Extract plain or rich text, excluding phonetic runs."""
        runs = (item, *item.findall(self.tag("r")))
        return _unescape("".join(run.findtext(self.tag("t"), "") for run in runs))

    def _day(self, serial: float) -> date | None:
        """Convert an Excel serial number to a date, or return None if it is out of range.

        The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        """
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        try:
            return epoch + timedelta(days=math.floor(serial))
        except (OverflowError, ValueError):
            return None


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _date_styles(styles: Element) -> set[str]:
    custom_formats = {
        int(entry.get("numFmtId")): entry.get("formatCode", "")
        for entry in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in custom_formats:
            return format_id in _DATE_FORMAT_IDS
        symbols = set(_FORMAT_LITERALS.sub("", custom_formats[format_id]).lower())
        return bool(symbols & set("dy")) or (
            "m" in symbols and not symbols & set("hs:")
        )

    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number - 1


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

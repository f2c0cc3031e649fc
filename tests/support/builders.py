"""Builders for synthetic payroll sheets, phone-system API responses and Excel workbooks."""

import io
import json
from datetime import date, datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from yardbook.sources.feeds import ROUTE_WORK

HOURS_HEADERS = [
    "TUE",
    "WED",
    "THU",
    "FRI",
    "SAT",
    "REG",
    "OT1",
    "OT2",
    "OT3",
    "UNPAID",
    "TOTAL",
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_payroll_sheet(employees, hours_headers=HOURS_HEADERS):
    """Build a payroll sheet as rows of cells. Each employee is (code, name, hours by header)."""
    body = [
        [
            code,
            "Field",
            name,
            None,
            "Day",
            *(hours.get(h) for h in ("SUN", "MON", *hours_headers)),
        ]
        for code, name, hours in employees
    ]
    header = ["Code", "Dept", "Name", "Badge", "Shift", "Su", "Mo", *hours_headers]
    return [["Time summary"], ["This week"], header, *body, ["Totals", *["-"] * 17]]


def sheet_to_raw_rows(sheet, **file_metadata):
    """Convert a sheet to raw payroll rows, adding ``file_metadata`` to each row."""
    return [
        {
            "row_no": row_no,
            "cells": [None if c is None else str(c) for c in cells],
            **file_metadata,
        }
        for row_no, cells in enumerate(sheet, 1)
    ]


def make_queue_group(name="incoming", agents=("201",), waiting=0, **overrides):
    """Build a queue group for an API response. Each agent is an ID or a dict of fields."""
    return {
        "grp_id": "g1",
        "grp_name": name,
        "grp_agents_total": len(agents or ()),
        "grp_stats": [{"grp_queue_calls": waiting}],
        "agents": agents
        and [{"agt_id": a} if isinstance(a, str) else a for a in agents],
        **overrides,
    }


def make_poll(poll_id, captured_at, *groups, site="desk", **overrides):
    return {
        "poll_id": poll_id,
        "site": site,
        "captured_at": datetime.fromisoformat(str(captured_at)),
        "http_status": 200,
        "body": json.dumps({"content": groups}),
        **overrides,
    }


def report_path(branch, month, suffix=".xlsx"):
    """Return the path of a branch's route report version, relative to the landing zone."""
    return f"{branch}/{ROUTE_WORK.name}/{ROUTE_WORK.name}_{month}{suffix}"


def build_workbook(sheet, shared_text=True, from_1904=False):
    """Return .xlsx bytes whose first sheet holds the given rows of strings, numbers, dates and None."""
    shared_strings = {}
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell(address, value):
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - epoch).days}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if shared_text:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(text_xml, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'

    def render_row(row_no, cells):
        non_null_cells = (
            (chr(ord("A") + i), value)
            for i, value in enumerate(cells)
            if value is not None
        )
        return "".join(
            render_cell(f"{letter}{row_no}", value) for letter, value in non_null_cells
        )

    rows_xml = "".join(
        f'<row r="{n}">{render_row(n, cells)}</row>' for n, cells in enumerate(sheet, 1)
    )
    return build_xlsx_package(rows_xml, shared_strings, from_1904=from_1904)


def build_xlsx_package(rows_xml, strings=(), formats=(), from_1904=False):
    """Package raw row XML as .xlsx bytes. Style 1 is a date; styles 2 and up use ``formats``.

    The first worksheet part holds the second tab, to catch readers that select parts by position.
    """
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in enumerate(formats, 164)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}"/>' for n in (0, 14, *range(164, 164 + len(formats)))
    )
    strings_xml = "".join(f"<si>{text}</si>" for text in strings)
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": _worksheet_xml(
            '<row r="1"><c r="A1"><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _worksheet_xml(rows_xml),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings_xml}</sst>",
        "xl/styles.xml": f"""<styleSheet {_SPREADSHEET_XMLNS}>
            <numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _worksheet_xml(rows_xml):
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries}</Relationships>"

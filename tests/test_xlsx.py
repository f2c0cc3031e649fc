from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import build_xlsx_package, build_workbook
from yardbook.sources.xlsx import DATE, NUMBER, TEXT, read_first_sheet

PRINTABLE_CHARS = st.characters(
    exclude_categories=["Cc", "Cs", "Cn"], exclude_characters="_"
)
CELL_VALUES = st.one_of(
    st.none(),
    st.text(PRINTABLE_CHARS, min_size=1),
    st.floats(allow_nan=False, allow_infinity=False),
    st.dates(date(1904, 1, 1)),
)
PARSERS_BY_CELL_TYPE = {TEXT: str, NUMBER: float, DATE: date.fromisoformat}


def read_single_cell(cell_xml, **parts):
    parsed_rows = read_first_sheet(
        build_xlsx_package(f'<row r="1">{cell_xml}</row>', **parts)
    )
    return (parsed_rows[0][1][0], parsed_rows[0][2]) if parsed_rows else None


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.lists(CELL_VALUES, max_size=6), max_size=6),
    st.booleans(),
    st.booleans(),
)
def test_cell_values_round_trip(sheet, shared_text, from_1904):
    actual = {
        (row_no, index): PARSERS_BY_CELL_TYPE[cell_types[index]](cell)
        for row_no, cells, cell_types in read_first_sheet(
            build_workbook(sheet, shared_text, from_1904)
        )
        for index, cell in enumerate(cells)
        if cell is not None
    }
    written = {
        (n, i): cell for n, cells in enumerate(sheet, 1) for i, cell in enumerate(cells)
    }
    assert actual == {
        address: cell for address, cell in written.items() if cell is not None
    }


@pytest.mark.parametrize(
    "cell_xml, expected",
    [
        ("<c><f>1+1</f><v>2</v></c>", ("2", NUMBER)),
        ("<c><v>9007199254740993</v></c>", ("9007199254740993", NUMBER)),
        ("<c><v>1.1000000001E10</v></c>", ("11000000001", NUMBER)),
        ('<c t="str"><f>A2</f><v> 007 </v></c>', (" 007 ", TEXT)),
        ('<c t="str"><v>a_x000D_b_x005F_x000D_</v></c>', ("a\rb_x000D_", TEXT)),
        ('<c t="b"><v>1</v></c>', ("TRUE", TEXT)),
        ('<c t="b"><v>0</v></c>', ("FALSE", TEXT)),
        ('<c t="d"><v>2024-06-16T08:00:00</v></c>', ("2024-06-16", DATE)),
        ('<c s="1"><v>45459.99</v></c>', ("2024-06-16", DATE)),
        ('<c s="1"><v>59</v></c>', ("1900-02-28", DATE)),
        ('<c s="1"><v>61</v></c>', ("1900-03-01", DATE)),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="inlineStr"><is><t></t></is></c>', None),
        ("<c><f>1+1</f></c>", None),
    ],
)
def test_parses_cell_types(cell_xml, expected):
    assert read_single_cell(cell_xml) == expected


def test_rich_text_is_concatenated_without_phonetic_runs():
    runs = "<r><t>Tree </t></r><r><rPr><b/></rPr><t>Spray</t></r><rPh><t>hint</t></rPh>"
    assert read_single_cell('<c t="s"><v>0</v></c>', strings=[runs]) == (
        "Tree Spray",
        TEXT,
    )


@pytest.mark.parametrize(
    "code, kind",
    [
        *(
            (code, DATE)
            for code in ("yyyy\\-mm\\-dd", "[$-409]d-mmm;@", "mmmm", "M/D/YY h:mm")
        ),
        *(
            (code, NUMBER)
            for code in ('0.0 "days"', "[Red]0.00", "0\\d", "[h]:mm", "General")
        ),
    ],
)
def test_custom_format_is_parsed_as_date_only_with_date_tokens(code, kind):
    assert read_single_cell('<c s="2"><v>45459</v></c>', formats=[code])[1] == kind


def test_missing_cell_reference_defaults_to_next_position():
    rows_xml = '<row r="4"><c r="AA4"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    actual = [
        (row_no, cells)
        for row_no, cells, _ in read_first_sheet(build_xlsx_package(rows_xml))
    ]
    assert actual == [(4, [None] * 26 + ["1", "2"]), (5, ["3"])]

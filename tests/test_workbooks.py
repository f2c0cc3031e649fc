"""Test ingestion of landed workbooks into tables. Invalid files are corrupted on purpose."""

import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.support.builders import build_workbook
from tests.support.compare import rows, values
from tests.support.frames import frame, write_exports
from tests.support.odd_exports import MAPPING, generate_edge_case_exports
from yardbook.sources import feeds
from yardbook.sources.feeds import ROUTE_WORK
from yardbook.sources.landing import Landing

APRIL, MAY, JUNE, JULY = (date(2024, month, 1) for month in (4, 5, 6, 7))
WEEK = date(2024, 6, 16)
MEASURES = ["amountbilled", "prodvalue"]


def write_archive(folder, files):
    """Write an exports folder whose archive contains ``files``, a mapping of path to content."""
    records = [(path, datetime(2024, 7, 1), content) for path, content in files.items()]
    return write_exports(
        folder, {"export_files": records, "event_service_mapping": MAPPING}
    )


def exports_to_workbooks(tables):
    """Build source workbooks equivalent to the edge-case export tables, keyed by path."""
    sheets = defaultdict(list)
    for feed in (feeds.WORK_ORDERS, feeds.MATERIALS, *feeds.MONTHLY_FEEDS):
        headers = ["zone", *reversed(feed.columns)]
        for row in tables[feed.source]:
            folder = feed.name if feed.measures else "weekly"
            file_name = row.get("file_name", f"{feed.name}_{row['file_date']}.xlsx")
            sheet = sheets[f"{row['branch']}/{folder}/{file_name}"]
            cells = (row.get(header, "z") for header in headers)
            sheet += [] if sheet else [headers]
            sheet.append(
                [None if isinstance(c, float) and math.isnan(c) else c for c in cells]
            )
    for row in sorted(tables[feeds.PAYROLL.source], key=lambda row: row["row_no"]):
        sheets[f"{row['branch']}/weekly/work_hours_{row['file_date']}.xlsx"].append(
            row["cells"]
        )
    return {
        path: build_workbook(sheet, shared_text=n % 2 == 0, from_1904=n % 3 == 0)
        for n, (path, sheet) in enumerate(sheets.items())
    }


@pytest.fixture(scope="module")
def odd_files():
    return exports_to_workbooks(generate_edge_case_exports(seed=1))


@pytest.fixture(scope="module")
def rows_dir(spark, tmp_path_factory):
    """Write the rows of ``odd_files`` as tables. Empty strings in a worksheet are read as null."""
    tables = generate_edge_case_exports(seed=1)
    for row in tables[feeds.WORK_ORDERS.source] + tables[feeds.MATERIALS.source]:
        row.update({name: None for name, value in row.items() if value == ""})
    return write_exports(tmp_path_factory.mktemp("rows"), tables)


def test_restore_rejects_path_traversal(spark, tmp_path):
    traversal_df = frame(
        spark, "file_path string, file_bytes binary", [("../outside", b"x")]
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        Landing(spark, str(tmp_path / "landing")).restore(traversal_df)
    assert not (tmp_path / "outside").exists()

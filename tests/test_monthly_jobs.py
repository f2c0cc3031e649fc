import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.compare import rows, values
from tests.support.frames import make_export_df
from yardbook.errors import SchemaError
from yardbook.sources.exports import Exports
from yardbook.sources.feeds import PAID_INVOICES, ROUTE_WORK

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))
APRIL_DUE_DATE = date(2024, 5, 2)


def make_billing_row(branch, month, amount, file_name="r.xlsx"):
    return {
        "branch": branch,
        "file_date": month,
        "amountbilled": amount,
        "file_name": file_name,
    }


@pytest.mark.parametrize("odd_file", ["a.parquet", "c.parquet"])
def test_schema_is_validated_for_every_export_file(spark, tmp_path, odd_file):
    base_table = make_export_df(
        spark, ROUTE_WORK, [make_billing_row("n", APRIL, "1")]
    ).toArrow()
    folder = tmp_path / "route_work_rows.parquet"
    exports = Exports(spark, str(tmp_path))
    folder.mkdir()
    pq.write_table(base_table, folder / "b.parquet")
    pq.write_table(base_table.append_column("tip", [[2.5]]), folder / odd_file)
    assert rows(exports.rows(ROUTE_WORK), "tip") == [(None,), (2.5,)]
    pq.write_table(base_table.drop_columns("prodvalue"), folder / odd_file)
    with pytest.raises(
        SchemaError, match=f"{odd_file} lacks required columns: prodvalue"
    ):
        exports.rows(ROUTE_WORK)

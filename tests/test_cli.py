"""End-to-end tests that run the CLI commands in the same order as a deployment."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support.builders import report_path, build_workbook
from tests.support.compare import run_duckdb_sql, values
from tests.support.frames import write_landing_files
from yardbook.cli import build_parser, main
from yardbook.plans.statements import load_sql_statements


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def expected(odd_dir):
    return lambda name: run_duckdb_sql(load_sql_statements()[name], odd_dir)


def test_run_date_defaults_to_today_unless_overridden():
    def parse_run_date(*args):
        path_args = ["--warehouse", "w", "--exports", "e"]
        return build_parser().parse_args(["weekly-report", *path_args, *args]).run_date

    assert abs(parse_run_date() - date.today()).days <= 1
    assert parse_run_date("--run-date", "2024-06-26") == date(2024, 6, 26)
    assert parse_run_date("--all") is None


def test_query_accepts_date_options(spark, odd_dir, tmp_path):
    output_path = f"{tmp_path}/aging"
    main(
        [
            "query",
            "receivables_aging",
            "--data",
            odd_dir,
            "--as-of",
            "2030-01-01",
            "--out",
            output_path,
        ]
    )
    assert set(values(spark.read.parquet(output_path), "days_0_30")) == {0}


def test_run_fails_when_export_is_missing(run, odd_dir, caplog):
    past_date_args = ["--exports", odd_dir, "--run-date", "2020-02-02"]
    assert run("load-monthly", "route_work", *past_date_args) == 0
    assert run("load-monthly", "paid_invoices", *past_date_args) == 1
    assert (
        run("append-route-work", "2024-06-17", "2020-02-03", "--exports", odd_dir) == 1
    )
    assert "no weekly route report for 2020-02-02" in caplog.text


def test_run_fails_when_month_has_no_workbooks(run, tmp_path, caplog):
    assert (
        run("monthly-workbooks", "--landing", tmp_path, "--run-date", "2024-06-02") == 1
    )
    assert "paid_invoices_by_route export for 2024-05-01" in caplog.text


@pytest.mark.parametrize(
    "command",
    [
        ["load-monthly", "route_work", "--exports"],
        ["weekly-report", "--exports"],
        ["monthly-workbooks", "--all", "--landing"],
    ],
)
def test_run_fails_when_input_directory_does_not_exist(run, tmp_path, caplog, command):
    assert run(*command, tmp_path / "typo") == 1
    assert f"folder {tmp_path / 'typo'}" in caplog.text


def test_infers_workbook_column_types_from_cells(spark, warehouse, run, tmp_path):
    workbook = build_workbook(
        [["amountbilled", "prodvalue", "wocount"], [1, 2, "several"]]
    )
    landing = write_landing_files(
        spark, tmp_path / "landing", {report_path("n", date(2024, 5, 1)): workbook}
    )
    assert (
        run("monthly-workbooks", "--landing", landing.folder, "--all", "--infer-types")
        == 0
    )
    assert values(warehouse.open("route_work").read(), "wocount") == ["several"]


def test_appends_weekly_route_report_from_workbooks(spark, warehouse, run, tmp_path):
    sunday = date(2024, 6, 16)
    amounts = {
        report_path("n", sunday): 1,
        report_path("n", sunday, "_v2.xlsx"): 2,
        report_path("n", date(2024, 6, 1)): 3,
        report_path("s", sunday): "junk",
    }
    files = {
        path: build_workbook([["amountbilled", "prodvalue"], [a]])
        for path, a in amounts.items()
    }
    landing = write_landing_files(spark, tmp_path / "landing", files)
    assert run("append-route-work", "2024-06-17", "--landing", landing.folder) == 0
    assert values(warehouse.open("route_work_weekly").read(), "amountbilled") == [2]
    assert values(warehouse.open("quarantine/route_work_weekly").read(), "branch") == [
        "s"
    ]


def test_lists_superseded_partition_after_month_is_reloaded(
    spark, run, tmp_path, capsys
):
    workbook = build_workbook([["amountbilled", "prodvalue"], [1, 2]])
    landing = write_landing_files(
        spark, tmp_path / "landing", {report_path("n", date(2024, 5, 1)): workbook}
    )
    assert run("monthly-workbooks", "--landing", landing.folder, "--all") == 0
    assert run("stream-workbooks", "--landing", landing.folder) == 0
    assert run("superseded", "route_work") == 0
    (partition_dir,) = capsys.readouterr().out.splitlines()
    assert (
        partition_dir.endswith("lastupdateddate=2024-05-01")
        and Path(partition_dir).is_dir()
    )

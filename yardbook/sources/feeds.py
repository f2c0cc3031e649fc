"""Definitions and schemas of the export feeds that branches deliver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Partition column holding the first day of each stored row's week or month.
PERIOD_COLUMN = "lastupdateddate"

# Keys identifying a row's source: a weekly sheet, or one version of a monthly report.
SHEET_KEY = ["branch", "file_date"]
FILE_KEY = [*SHEET_KEY, "file_name"]


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of one export type.

    ``name`` is the file name prefix, ``source`` is the raw table, ``table`` is the target table,
    and ``columns`` maps exported columns to their types. A feed with ``measures`` is a monthly
    report: it requires only those columns and passes any others through. A weekly feed requires
    all of its columns and drops any others. If ``fills_absent_columns`` is false, an undeclared
    column stays null in rows from a workbook that lacks it.
    """

    name: str
    source: str
    table: str
    columns: Mapping[str, str]
    measures: tuple[str, ...] = ()
    must_arrive: bool = False
    fills_absent_columns: bool = True

    @property
    def required(self) -> tuple[str, ...]:
        return self.measures or tuple(self.columns)

    @property
    def origin(self) -> dict[str, str]:
        """The source metadata columns that follow the exported columns in the raw table."""
        sheet_columns = {"branch": "string", "file_date": "date"}
        return (
            {**sheet_columns, "file_name": "string"} if self.measures else sheet_columns
        )

    @property
    def raw_columns(self) -> dict[str, str]:
        return {**self.columns, **self.origin}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


WORK_ORDERS = Feed(
    name="complete_work_order",
    source="work_orders",
    table="work_orders",
    columns={
        "accountid": "bigint",
        "woheaderid": "bigint",
        "routename": "string",
        "description": "string",
        "eventname": "string",
        "completeddate": "date",
        "measurement": "double",
        "employeenumber": "bigint",
        "empfirstname": "string",
        "emplastname": "string",
        "completedamount": "double",
        "prodamount": "double",
        "emailaddress": "string",
    },
)

MATERIALS = Feed(
    name="material_report",
    source="material_lines",
    table="materials",
    columns={
        "completeddate": "date",
        "routename": "string",
        "employee": "string",
        "accountnum": "bigint",
        "wonumber": "bigint",
        "name": "string",
        "eventname": "string",
        "itemdescription": "string",
        "materialquantity": "double",
        "useunit": "string",
    },
)

PAYROLL = Feed(
    name="work_hours",
    source="payroll_sheet_rows",
    table="payroll_hours",
    columns={"row_no": "int", "cells": "array<string>"},
)

ROUTE_WORK = Feed(
    name="completed_wo_by_route",
    source="route_work_rows",
    table="route_work",
    columns={
        "routename": "string",
        "eventname": "string",
        "wocount": "bigint",
        "amountbilled": "string",
        "prodvalue": "string",
    },
    measures=("amountbilled", "prodvalue"),
)

EMPLOYEE_TOTALS = Feed(
    name="completed_wo_totals_by_primary_employee_by_service",
    source="employee_total_rows",
    table="employee_totals",
    columns={
        "employeenumber": "bigint",
        "employee": "string",
        "programcategory": "string",
        "completedamount": "double",
        "prodamount": "double",
        "commissionamount": "double",
    },
    measures=("completedamount", "prodamount", "commissionamount"),
    must_arrive=True,
)

# Programs, accounts and annual dollars: at the month's start, added, cancelled, and at its end.
_GROWTH_MEASURES = (
    "prgcountstart",
    "accountcountstart",
    "annualstart",
    "prgcountbetween",
    "accountbetween",
    "annualbetween",
    "prgcountcancelbetween",
    "accountcountcancelbetween",
    "annualcancelbetween",
    "prgcountend",
    "accountcountend",
    "annualend",
)

CUSTOMER_GROWTH = Feed(
    name="customer_growth_loss_by_program_category_by_account",
    source="customer_growth_rows",
    table="customer_growth",
    columns={
        "accountid": "bigint",
        "programcategory": "string",
        **dict.fromkeys(_GROWTH_MEASURES, "double"),
    },
    measures=_GROWTH_MEASURES,
    must_arrive=True,
)

PAID_INVOICES = Feed(
    name="paid_invoices_by_route",
    source="paid_invoice_rows",
    table="paid_invoices",
    columns={
        "invoiceid": "bigint",
        "accountid": "bigint",
        "routename": "string",
        "invoicedate": "date",
        "paiddate": "date",
        "invoicedue": "string",
        "paid": "string",
        "balance": "string",
    },
    measures=("invoicedue", "paid", "balance"),
    must_arrive=True,
)

WEEKLY_FEEDS = (WORK_ORDERS, MATERIALS, PAYROLL)
MONTHLY_FEEDS = (ROUTE_WORK, EMPLOYEE_TOTALS, CUSTOMER_GROWTH, PAID_INVOICES)
ALL_FEEDS = (*WEEKLY_FEEDS, *MONTHLY_FEEDS)

# Monthly feeds with only their measures declared. Other column types are inferred from cell values.
UNDECLARED_MONTHLY_FEEDS = tuple(
    replace(
        feed, columns=dict.fromkeys(feed.measures, "string"), fills_absent_columns=False
    )
    for feed in MONTHLY_FEEDS
)

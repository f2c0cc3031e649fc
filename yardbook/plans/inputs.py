"""Inputs for the predefined queries, read from a folder of raw exports or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.cleaning.ledgers import INVOICE_DEDUP, ORDER_DEDUP
from yardbook.cleaning.monthly import clean_monthly_report
from yardbook.cleaning.payroll import clean_payroll
from yardbook.cleaning.services import Labeller, label_materials, label_work_orders
from yardbook.cleaning.weekly import normalize_weekly_export
from yardbook.folders import Folder
from yardbook.session import create_scratch_path
from yardbook.sinks.table import Warehouse
from yardbook.sources.exports import Exports
from yardbook.sources.feeds import MATERIALS, PAID_INVOICES, PAYROLL, WORK_ORDERS, Feed
from yardbook.sources.landing import Landing
from yardbook.sources.polls import read_poll_files

# Default query dates, based on the close of the first half of 2024.
WEEKLY_RUN_DATE = date(2024, 6, 26)
EXTRA_APPEND_RUN_DATE = date(2024, 6, 23)
CLOSING_DATE = date(2024, 6, 30)
ERASURE_RUN_DATE = date(2024, 7, 1)
FIRST_SCORED_MONTH = date(2024, 5, 1)
FIRST_FORECAST_WEEK = date(2024, 6, 2)


class Inputs(Exports):
    """Reader for the cleaned rows of each feed.

    Warehouse tables are read as stored. Raw exports are cleaned on read with the same logic as the
    load jobs. If present, the ``landing`` and ``polls`` subfolders take precedence over the tables
    of archived files and poll responses.
    """

    def delivered(self, feed: Feed) -> DataFrame:
        """Return the feed's delivered rows.

        A warehouse has no raw rows, which must not be mistaken for a feed with no deliveries.
        """
        return self.rows(feed) if self._is_stored(feed) else super().delivered(feed)

    def orders(self) -> DataFrame:
        if self._is_stored(WORK_ORDERS):
            return self._stored(WORK_ORDERS)
        return normalize_weekly_export(self.rows(WORK_ORDERS), WORK_ORDERS)

    def materials(self) -> DataFrame:
        if self._is_stored(MATERIALS):
            return self._stored(MATERIALS)
        return normalize_weekly_export(self.rows(MATERIALS), MATERIALS)

    def payroll(self) -> DataFrame:
        if self._is_stored(PAYROLL):
            return self._stored(PAYROLL)
        return clean_payroll(self.rows(PAYROLL))

    def monthly(self, feed: Feed) -> DataFrame:
        if self._is_stored(feed):
            return self._stored(feed)
        return clean_monthly_report(self.rows(feed), feed)

    def current_orders(self, up_to: str = "branch") -> DataFrame:
        """Return the latest version of each order, with the ledger columns through ``up_to``."""
        orders = self.orders()
        label_columns = ["service"] if "service" in orders.columns else []
        return ORDER_DEDUP.up_to(up_to).current(orders, *label_columns)

    def invoice_ledger(self) -> DataFrame:
        return INVOICE_DEDUP.current(self.monthly(PAID_INVOICES))

    def labelled_orders(self) -> DataFrame:
        return self._labelled(self.orders(), label_work_orders)

    def labelled_current_orders(self, up_to: str = "branch") -> DataFrame:
        return self._labelled(self.current_orders(up_to), label_work_orders)

    def labelled_materials(self) -> DataFrame:
        return self._labelled(self.materials(), label_materials)

    def landing(self) -> Landing:
        """Return the live landing zone if it exists, or restore archived files to a scratch one."""
        if landing_path := self._subfolder("landing"):
            return Landing(self.spark, landing_path)
        scratch_path = create_scratch_path(self.spark, "landing")
        return Landing(self.spark, scratch_path).restore(self.archived_files())

    def listing(self) -> DataFrame:
        """Return the ``file_path``, ``modified_at`` and ``size_bytes`` of every landed file."""
        if self._subfolder("landing"):
            return self.landing().list_files()
        size = F.length("file_bytes").cast("bigint").alias("size_bytes")
        return self.archived_files().select("file_path", "modified_at", size)

    def polls(self) -> DataFrame:
        if polls_path := self._subfolder("polls"):
            return read_poll_files(self.spark, polls_path)
        return super().polls()

    def _subfolder(self, name: str) -> str | None:
        return (
            f"{self.folder}/{name}"
            if Folder(self.spark, self.folder).has(name)
            else None
        )

    def _is_stored(self, feed: Feed) -> bool:
        return Warehouse(self.spark, self.folder).has(feed.table)

    def _stored(self, feed: Feed) -> DataFrame:
        return Warehouse(self.spark, self.folder).open(feed.table).read()

    def _labelled(self, df: DataFrame, labeller: Labeller) -> DataFrame:
        """Add service labels unless the rows were already labelled at load time."""
        return df if "service" in df.columns else labeller(df, self.mapping())


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_path(spark, "warehouse"))

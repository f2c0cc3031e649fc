"""The command line: one subcommand per scheduled job, plus the streams and the queries.

The exit status is 0 on success and 1 if the job failed, so that a scheduler can alert and retry.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardbook.errors import MissingExportError, YardbookError
from yardbook.jobs import erasure, monthly, publishing, upkeep, weekly, workbooks
from yardbook.periods import Span
from yardbook.plans.catalog import discover_queries
from yardbook.reports.productivity import ReportRules
from yardbook.session import build_session
from yardbook.sinks.database import Database
from yardbook.sinks.table import Warehouse
from yardbook.sources import feeds
from yardbook.sources.exports import Exports
from yardbook.sources.landing import Landing
from yardbook.sources.polls import read_poll_stream
from yardbook.streaming import calls as call_streams
from yardbook.streaming import work_orders as order_streams
from yardbook.streaming.workbooks import start_monthly_workbook_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_MONTHLY_FEEDS_BY_TABLE = {feed.table: feed for feed in feeds.MONTHLY_FEEDS}
_CALL_STREAMS = {
    "snapshot": call_streams.keep_snapshot,
    "queue-windows": call_streams.keep_queue_windows,
    "backlog-episodes": call_streams.keep_backlog_episodes,
}
_CONNECTION_HELP = "a JSON file with the JDBC url and properties of a database"
_FOLDER_HELP = {
    "warehouse": "folder of the stored tables",
    "exports": "folder of Parquet tables with the raw rows and the event mapping",
    "landing": "folder tree into which branches drop their workbooks",
    "polls": "folder of JSON files with the phone systems' replies",
    "data": "folder of raw exports, or a warehouse",
}


def load_monthly(spark: SparkSession, args: Namespace) -> None:
    """Load one monthly report from its raw rows."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = _MONTHLY_FEEDS_BY_TABLE[args.report]
    exported = Exports(spark, args.exports).delivered(feed)
    monthly.load_monthly_report(warehouse, feed, exported, args.run_date)
    _publish_if_requested(warehouse, args, feed.table)


def load_weekly(spark: SparkSession, args: Namespace) -> None:
    """Load one weekly feed from its raw rows, without reporting."""
    warehouse = Warehouse(spark, args.warehouse)
    exports = Exports(spark, args.exports)
    weeks = Span.weekly(args.run_date)
    if args.feed == feeds.PAYROLL.table:
        weekly.load_payroll(warehouse, exports.delivered(feeds.PAYROLL), weeks)
    elif args.feed == feeds.MATERIALS.table:
        lines = exports.delivered(feeds.MATERIALS)
        weekly.load_materials(warehouse, lines, _load_mapping(spark, args), weeks)
    else:
        orders = exports.delivered(feeds.WORK_ORDERS)
        weekly.load_work_orders(warehouse, orders, _load_mapping(spark, args), weeks)
    _publish_if_requested(warehouse, args, args.feed)


def weekly_report(spark: SparkSession, args: Namespace) -> None:
    """Load the three weekly feeds, from raw rows or workbooks, and store the technician report."""
    warehouse = Warehouse(spark, args.warehouse)
    mapping = _load_mapping(spark, args)
    rules = ReportRules(week_hours_only=args.corrected, merge_renumbered=args.corrected)
    if args.landing:
        workbooks.run_weekly(
            warehouse, Landing(spark, args.landing), mapping, args.run_date, rules
        )
    else:
        exported = map(Exports(spark, args.exports).delivered, feeds.WEEKLY_FEEDS)
        weekly.run_weekly(
            warehouse, weekly.WeeklyInputs(*exported, mapping), args.run_date, rules
        )
    _publish_if_requested(warehouse, args, *publishing.WEEKLY_TABLES)


def monthly_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load all four monthly reports from workbooks."""
    warehouse = Warehouse(spark, args.warehouse)
    reports = (
        feeds.UNDECLARED_MONTHLY_FEEDS if args.infer_types else feeds.MONTHLY_FEEDS
    )
    workbooks.run_monthly(
        warehouse, Landing(spark, args.landing), args.run_date, reports
    )
    _publish_if_requested(warehouse, args, *_MONTHLY_FEEDS_BY_TABLE)


def append_route_work(spark: SparkSession, args: Namespace) -> None:
    """Append the latest weekly route report, once for each run date."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.landing:
        landing = Landing(spark, args.landing)
        runs = workbooks.append_weekly_route_work(warehouse, landing, args.run_dates)
    else:
        exported = Exports(spark, args.exports).delivered(feeds.ROUTE_WORK)
        runs = monthly.append_weekly_route_work(warehouse, exported, args.run_dates)
    if weeks := [str(run.week) for run in runs if run.failed]:
        raise MissingExportError(f"no weekly route report for {', '.join(weeks)}")


def call_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Refresh the call desks' snapshot from the files that landed since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    polls = read_poll_stream(spark, args.polls)
    call_streams.keep_snapshot(warehouse, polls, every=None).awaitTermination()
    if args.publish_to:
        publishing.publish_snapshot(warehouse, _load_database_config(args.publish_to))


def call_history(spark: SparkSession, args: Namespace) -> None:
    """Add the polls in the files that landed since the last run to the history of agents."""
    warehouse = Warehouse(spark, args.warehouse)
    polls = read_poll_stream(spark, args.polls)
    call_streams.start_agent_history_stream(
        warehouse, polls, every=None
    ).awaitTermination()


def update_ledgers(spark: SparkSession, args: Namespace) -> None:
    """Merge loaded orders and invoices into their ledgers, and rebuild the history of names."""
    upkeep.update_ledgers(Warehouse(spark, args.warehouse), args.since)


def backfill_services(spark: SparkSession, args: Namespace) -> None:
    """Label the stored rows that have no service yet, after the mapping has changed."""
    upkeep.backfill_services(
        Warehouse(spark, args.warehouse), _load_mapping(spark, args)
    )


def erase_former_customers(spark: SparkSession, args: Namespace) -> None:
    """Blank former customers' personal details, and print the old folders that must be expired."""
    warehouse = Warehouse(spark, args.warehouse)
    growth = warehouse.open(feeds.CUSTOMER_GROWTH.table).read()
    for folder in erasure.erase_former_customers(
        warehouse, growth, args.run_date, args.after_days
    ):
        print(folder)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored table to a relational database."""
    database = _load_database_config(args.connection)
    upkeep.publish_table(
        Warehouse(spark, args.warehouse), args.table, database, args.since
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a table that its current version no longer uses."""
    for folder in (
        Warehouse(spark, args.warehouse).open(args.table).superseded_folders()
    ):
        print(folder)


def stream_calls(spark: SparkSession, args: Namespace) -> None:
    """Keep a view of the call desks current as polls land."""
    warehouse = Warehouse(spark, args.warehouse)
    polls = read_poll_stream(spark, args.polls)
    _CALL_STREAMS[args.view](warehouse, polls, args.every).awaitTermination()


def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Keep a view of the work orders current as files are added to their export tables."""
    warehouse = Warehouse(spark, args.warehouse)
    exports = Exports(spark, args.exports)
    _start_order_stream(warehouse, exports, args.view, args.every).awaitTermination()


def stream_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load monthly workbooks as they land."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    start_monthly_workbook_stream(
        warehouse, landing, every=args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model, and show its first rows or write all of them."""
    run = discover_queries()[args.name]
    result = run(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_date_parameters(run)},
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="yardbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        options = commands.add_parser(name, help=about, description=about)
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return options

    _add_load_commands(add)
    _add_maintenance_commands(add)
    _add_stream_commands(add)
    _add_query_commands(add(query))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("yardbook").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except YardbookError as error:
        log.error("%s", error)
        return 1
    return 0


def _add_load_commands(add: Callable[..., ArgumentParser]) -> None:
    one_report = add(load_monthly, "warehouse", "exports")
    one_report.add_argument("report", choices=_MONTHLY_FEEDS_BY_TABLE)
    one_feed = add(load_weekly, "warehouse", "exports")
    one_feed.add_argument("feed", choices=[feed.table for feed in feeds.WEEKLY_FEEDS])
    report = add(weekly_report, "warehouse", "exports")
    report.add_argument(
        "--landing", help="read the feeds from the workbooks in this folder tree"
    )
    report.add_argument(
        "--corrected",
        action="store_true",
        help="count the week's hours only, once per name",
    )
    all_reports = add(monthly_workbooks, "warehouse", "landing")
    all_reports.add_argument(
        "--infer-types",
        action="store_true",
        help="type all columns but measures by their cells",
    )
    for options in (one_report, one_feed, report, all_reports):
        options.add_argument(
            "--publish-to", type=Path, help=f"publish the changes; {_CONNECTION_HELP}"
        )
        when = options.add_mutually_exclusive_group()
        when.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        when.add_argument(
            "--all",
            dest="run_date",
            action="store_const",
            const=None,
            help="load every period",
        )
    for options in (one_feed, report, add(backfill_services, "warehouse", "exports")):
        options.add_argument(
            "--mapping-from", type=Path, help=f"read the mapping; {_CONNECTION_HELP}"
        )
    append = add(append_route_work, "warehouse")
    append.add_argument(
        "run_dates", nargs="*", type=date.fromisoformat, default=[date.today()]
    )
    source = append.add_mutually_exclusive_group(required=True)
    for folder in ("exports", "landing"):
        source.add_argument(f"--{folder}", help=_FOLDER_HELP[folder])
    snapshot = add(call_snapshot, "warehouse", "polls")
    snapshot.add_argument(
        "--publish-to", type=Path, help=f"replace its table; {_CONNECTION_HELP}"
    )
    add(call_history, "warehouse", "polls")


def _add_maintenance_commands(add: Callable[..., ArgumentParser]) -> None:
    ledgers = add(update_ledgers, "warehouse")
    published = add(publish, "warehouse")
    for options in (ledgers, published):
        options.add_argument(
            "--since", type=date.fromisoformat, help="default: all periods"
        )
    published.add_argument(
        "--connection", type=Path, required=True, help=_CONNECTION_HELP
    )
    for options in (published, add(superseded, "warehouse")):
        options.add_argument("table", help="a table's name, such as technician_report")
    erase = add(erase_former_customers, "warehouse")
    erase.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    erase.add_argument(
        "--after-days",
        type=int,
        default=erasure.RETENTION_DAYS,
        help="the retention period",
    )


def _add_stream_commands(add: Callable[..., ArgumentParser]) -> None:
    of_calls = add(stream_calls, "warehouse", "polls")
    of_calls.add_argument("view", choices=_CALL_STREAMS)
    of_orders = add(stream_orders, "warehouse", "exports")
    of_orders.add_argument(
        "view", choices=["distinct", "technician-totals", "materials"]
    )
    for options in (of_calls, of_orders, add(stream_workbooks, "warehouse", "landing")):
        options.add_argument(
            "--every", help="such as '5 minutes'; default: drain and end"
        )


def _add_query_commands(parent: ArgumentParser) -> None:
    names = parent.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, run in discover_queries().items():
        about = inspect.getdoc(run)
        options = names.add_parser(name, help=about.splitlines()[0], description=about)
        options.add_argument("--data", required=True, help=_FOLDER_HELP["data"])
        options.add_argument(
            "--out", help="new folder for the whole result, as Parquet"
        )
        for option in _get_date_parameters(run):
            flag = f"--{option.replace('_', '-')}"
            options.add_argument(
                flag, type=date.fromisoformat, required=True, metavar="DATE"
            )


def _get_date_parameters(run: Callable) -> list[str]:
    """A query's date parameters. Their defaults suit only the sample, so they must be given."""
    parameters = inspect.signature(run).parameters.values()
    return [each.name for each in parameters if isinstance(each.default, date)]


def _load_database_config(connection: Path) -> Database:
    return Database(**json.loads(connection.read_text()))


def _load_mapping(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.mapping_from:
        return Exports(spark, args.exports).mapping()
    return publishing.read_mapping(spark, _load_database_config(args.mapping_from))


def _publish_if_requested(warehouse: Warehouse, args: Namespace, *tables: str) -> None:
    if args.publish_to:
        upkeep.publish_changes(
            warehouse, tables, _load_database_config(args.publish_to)
        )


def _start_order_stream(
    warehouse: Warehouse, exports: Exports, view: str, every: str | None
) -> StreamingQuery:
    orders = exports.watch(feeds.WORK_ORDERS)
    if view == "distinct":
        return order_streams.load_distinct_orders(
            warehouse, orders, exports.mapping(), every
        )
    if view == "technician-totals":
        return order_streams.keep_technician_totals(
            warehouse, orders, exports.mapping(), every
        )
    lines = exports.watch(feeds.MATERIALS)
    return order_streams.start_order_materials_stream(warehouse, orders, lines, every)

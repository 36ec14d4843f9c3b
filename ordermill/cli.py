"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
import signal
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import to_naive_utc, utc_now
from ordermill.jobs import (
    catalog,
    chain,
    dashboard,
    exports,
    loads,
    maintenance,
    recovery,
)
from ordermill.jobs.archive import (
    archive_events,
    archive_messages,
    compact_consumed_batches,
)
from ordermill.jobs.daily_revenue import DailyRevenue
from ordermill.operators.generate import DEFAULT_SEED
from ordermill.plans import (
    ingestion,
    insights,
    live,
    monitoring,
    quality,
    sales,
    stand_ins,
    upkeep,
)
from ordermill.plans import loads as load_plans
from ordermill.schemas import EXTRACT
from ordermill.session import build_session
from ordermill.sources.csv_files import CsvFolder
from ordermill.sources.topics import KafkaTopic, Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.alerts import BurstWatch, LandingWatch, QualityMonitor
from ordermill.streaming.consumer import LANDING, MAX_MESSAGES, Consumer
from ordermill.streaming.figures import LiveDailyRevenue, LiveKpis, LiveTopProducts
from ordermill.streaming.job import StreamJob
from ordermill.streaming.merge_task import MergeTask, UpsertTask
from ordermill.streaming.replay import Replay

Command = Callable[[Warehouse, Namespace], int | None]

_STREAM_JOB_FACTORIES: dict[str, Callable[[Warehouse, Topic], StreamJob]] = {
    "kpis": lambda warehouse, topic: LiveKpis(warehouse, warehouse.orders),
    "daily-revenue": lambda warehouse, topic: LiveDailyRevenue(
        warehouse, warehouse.events
    ),
    "top-products": lambda warehouse, topic: LiveTopProducts(
        warehouse, warehouse.orders, warehouse.inventory.read()
    ),
    "quality": lambda warehouse, topic: QualityMonitor(warehouse, warehouse.events),
    "bursts": BurstWatch,
    "landings": lambda warehouse, topic: LandingWatch(
        warehouse, topic, warehouse.events
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    clock = (lambda: to_naive_utc(args.as_of)) if args.as_of else utc_now
    spark = spark or build_session(args.master, {"spark.log.level": args.log_level})
    return args.command(Warehouse(spark, args.warehouse, clock), args) or 0


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``ordermill.plans``, by name."""
    return {
        name: function
        for module in (
            ingestion,
            insights,
            live,
            load_plans,
            monitoring,
            quality,
            sales,
            stand_ins,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the layers and tables where they are missing, and list them."""
    catalog.set_up_catalog(warehouse, args.prefix)
    _show_or_save(catalog.list_tables(warehouse.spark, args.prefix), args)


def seed(warehouse: Warehouse, args: Namespace) -> None:
    """Generate matching customers, products and orders as CSV files."""
    exports.export_seed(
        warehouse.spark,
        args.folder,
        args.customers,
        args.products,
        args.orders,
        args.seed,
    )
    _show_or_save(exports.audit_seed(warehouse.spark, args.folder), args)


def load_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert customer CSV files into the customer table."""
    loads.load_customers(warehouse, CsvFolder(warehouse.spark, args.folder).read())


def load_inventory(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert product CSV files into the inventory."""
    loads.load_inventory(warehouse, CsvFolder(warehouse.spark, args.folder).read())


def load_extract(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a Parquet extract into the analytics table and append it to the sales table."""
    extract = warehouse.spark.read.schema(EXTRACT).parquet(args.folder)
    loads.load_extract(warehouse, extract)
    loads.append_sales(warehouse, extract)


def screen(warehouse: Warehouse, args: Namespace) -> None:
    """Split the analytics table into rows fit for the orders table and rows that break its constraints."""
    loads.split_valid_orders(warehouse, warehouse.analytics.read())
    _show_or_save(warehouse.unfit_orders.read().groupBy("reason").count(), args)


def replay(warehouse: Warehouse, args: Namespace) -> None:
    """Publish order CSV files to the topic."""
    _run_stream_job(
        Replay(
            warehouse,
            CsvFolder(warehouse.spark, args.folder),
            _resolve_topic(warehouse, args),
            args.max_files,
        ),
        args,
    )


def consume(warehouse: Warehouse, args: Namespace) -> None:
    """Land the topic in the raw table."""
    _run_stream_job(
        Consumer(
            warehouse,
            _resolve_topic(warehouse, args),
            args.group,
            args.start,
            args.max_messages,
        ),
        args,
    )


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge new raw events into the orders table."""
    _run_stream_job(
        (UpsertTask if args.upsert else MergeTask)(
            warehouse, max_bytes=args.max_megabytes * 2**20
        ),
        args,
    )


def waiting(warehouse: Warehouse, args: Namespace) -> None:
    """Show the raw rows that the merge has not consumed, without consuming them."""
    rows = MergeTask(warehouse).waiting()
    print(json.dumps({"waiting": rows.count()}))
    _show_or_save(rows, args)


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Replay, consume and merge, once each."""
    chain.ingest_files(
        warehouse,
        CsvFolder(warehouse.spark, args.folder),
        _resolve_topic(warehouse, args),
    )


def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Consume, merge and validate once, and show each stage's count and the headline figures."""
    _show_or_save(
        chain.ingest_and_report(warehouse, _resolve_topic(warehouse, args)), args
    )


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a live figure or an alert table current."""
    job = _STREAM_JOB_FACTORIES[args.what](warehouse, _resolve_topic(warehouse, args))
    _run_stream_job(job, args)
    _show_or_save(job.read(), args)


def validate(warehouse: Warehouse, args: Namespace) -> int:
    """Run the ingestion checks and save a report; exit with 1 unless they pass."""
    report = chain.validate_warehouse(warehouse)
    for name, check in report.content["checks"].items():
        print(f"{check['status']:5} {name}")
    print(f"{report.content['status']:5} {report.path}")
    return 0 if report.passed else 1


def snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the dashboard's data."""
    star = [
        table.read()
        for table in (warehouse.orders, warehouse.customers, warehouse.inventory)
    ]
    panels = dashboard.publish_snapshot(
        warehouse, *star, warehouse.clock(), args.range, warehouse.orders.read_since
    )
    _show_or_save(panels, args)


def refresh_revenue(warehouse: Warehouse, args: Namespace) -> None:
    """Add newly ingested orders to the daily revenue table."""
    daily = DailyRevenue(warehouse)
    since = daily.covered_until()
    daily.refresh(
        warehouse.orders.read_since("ingested_at", since)
        if since
        else warehouse.orders.read()
    )
    _show_or_save(daily.read().orderBy("order_date", ascending=False), args)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run SQL over the warehouse's tables, such as orders, customers and inventory."""
    tables = {name: table.read() for name, table in warehouse.tables().items()}
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    _show_or_save(
        catalog.run_sql(warehouse.spark, args.statement, tables, parameters), args
    )


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the orders table as CSV files that can be replayed."""
    print(exports.export_orders(warehouse.orders.read(), args.folder))


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Publish every stored order to the topic."""
    exports.backfill_topic(
        warehouse.orders.read(), _resolve_topic(warehouse, args), warehouse.clock()
    )


def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the orders table with one row per order."""
    with warehouse.orders.rewriting() as orders:
        maintenance.deduplicate_orders(
            orders, warehouse.orders, warehouse.removed_orders
        )


def rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Derive a second orders table from the raw table alone."""
    maintenance.rebuild_orders(warehouse, warehouse.events.read())


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the raw table in large files with each event once, and gather the small files of the orders."""
    with warehouse.events.rewriting() as events:
        maintenance.compact_events(events, warehouse.events)
    for table in (warehouse.orders, warehouse.task_runs, warehouse.consumer_batches):
        maintenance.compact_partitions(table)


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Of the raw rows and messages that every job has consumed, archive the old ones and gather the others."""
    archive_events(warehouse, warehouse.clock(), args.keep_days)
    archive_messages(warehouse, warehouse.clock(), args.keep_days)
    compact_consumed_batches(warehouse)


def recover(warehouse: Warehouse, args: Namespace) -> None:
    """Land the messages that the warehouse's topic lost on the way, merge skipped orders, and audit each stage."""
    _show_or_save(recovery.recover(warehouse, warehouse.topic), args)


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a ready-made query over a folder of exported tables, or over the root of a warehouse."""
    function = get_builtin_queries()[args.name]
    timed = args.as_of and "as_of" in inspect.signature(function).parameters
    _show_or_save(
        function(
            warehouse.spark,
            args.folder,
            **({"as_of": warehouse.clock()} if timed else {}),
        ),
        args,
    )


def _format_query_catalog() -> str:
    return "\n".join(
        f"{name:30}{function.__doc__}"
        for name, function in get_builtin_queries().items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ordermill",
        description="Retail order pipeline and analytics on Apache Spark.",
    )
    parser.add_argument(
        "--warehouse",
        default="warehouse",
        help="the warehouse's root folder (default: %(default)s)",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to treat as now; UTC without a zone",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use these brokers instead of the warehouse's own topic",
    )
    parser.add_argument(
        "--topic", default="orders_topic", help="the Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=3,
        help="the Kafka topic's partitions (default: %(default)s)",
    )
    parser.add_argument(
        "--max-messages",
        type=int,
        default=MAX_MESSAGES,
        help="per batch (default: %(default)s)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, folder: str | None = None, streams: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        if folder:
            subparser.add_argument("folder", help=folder)
        if streams:
            subparser.add_argument(
                "--every",
                help="keep running at an interval such as '5 seconds', instead of once",
            )
        return subparser

    add(setup).add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )
    seeding = add(seed, "where to write")
    for option, default in (
        ("--customers", 1000),
        ("--products", 200),
        ("--orders", 5000),
        ("--seed", DEFAULT_SEED),
    ):
        seeding.add_argument(
            option, type=int, default=default, help="default: %(default)s"
        )
    add(load_customers, "the CSV files")
    add(load_inventory, "the CSV files")
    add(load_extract, "the Parquet files")
    add(replay, "the CSV files", streams=True).add_argument(
        "--max-files", type=int, help="most files per trigger"
    )
    consuming = add(consume, streams=True)
    consuming.add_argument(
        "--group", default=LANDING, help="the consumer group (default: %(default)s)"
    )
    consuming.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="for a new group",
    )
    merging = add(merge, streams=True)
    merging.add_argument(
        "--upsert", action="store_true", help="also update known orders"
    )
    merging.add_argument(
        "--max-megabytes",
        type=int,
        default=16384,
        help="per batch (default: %(default)s)",
    )
    add(archive).add_argument(
        "--keep-days", type=int, default=7, help="default: %(default)s"
    )
    add(ingest, "the CSV files")
    add(watch, streams=True).add_argument("what", choices=_STREAM_JOB_FACTORIES)
    add(validate)
    add(snapshot).add_argument("--range", choices=dashboard.RANGE_DAYS, default="7d")
    add(refresh_revenue)
    asking = add(sql)
    asking.add_argument("statement")
    asking.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value of :NAME",
    )
    add(export, "where to write")
    for command in (
        screen,
        catch_up,
        waiting,
        backfill,
        repair,
        rebuild,
        compact,
        recover,
    ):
        add(command)
    querying = add(query, "the exported tables, or a warehouse")
    querying.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="one of those below"
    )
    querying.epilog, querying.formatter_class = (
        _format_query_catalog(),
        RawDescriptionHelpFormatter,
    )
    return parser


def _resolve_topic(warehouse: Warehouse, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(
            warehouse.spark, args.kafka, args.topic, args.partitions, args.max_messages
        )
    return warehouse.topic


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        _run_until_signalled(job, args.every)
    else:
        job.drain()
    print(json.dumps(job.status()))


def _run_until_signalled(job: StreamJob, every: str) -> None:
    stop_requested = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop_requested.set())
    job.start(every)
    while not job.wait(1):
        if stop_requested.is_set():
            job.stop()


def _show_or_save(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.show, truncate=False)

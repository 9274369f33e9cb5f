"""Command-line interface, with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.catalog import discover_table_jobs
from quayside.functions.dates import timestamp_ntz_literal
from quayside.operators.scd2 import Dimension
from quayside.plans.customers.merge import DimensionMerge
from quayside.plans.opportunities.load import ExtractLoad
from quayside.plans.orders.streams import OrderTotals
from quayside.plans.orders.warehouse import OrderWarehouse
from quayside.plans.retail.daily import DailyBatch
from quayside.plans.retail.layout import RetailLayout
from quayside.plans.retail.streams import SaleLineDeduplicator, HoldAndRelease
from quayside.plans.slots import streams as slot_streams
from quayside.plans.slots import watches
from quayside.plans.slots.following import WatchBoard
from quayside.plans.slots.places import STATE_IDS, district_lists, known_states
from quayside.plans.slots.responses import AGES, DOSES, get_response_landing_zone
from quayside.plans.titles.recommendations import recommend
from quayside.session import build_session
from quayside.sinks.versioned import VersionedTable
from quayside.sources.database import DatabaseTable
from quayside.sources.folders import join_path
from quayside.sources.scratch import new_scratch_path
from quayside.sources.tables import ParquetFolder, TableStore
from quayside.streaming.job import StreamJob

CREDENTIAL_VARIABLES = {"user": "QUAYSIDE_DB_USER", "password": "QUAYSIDE_DB_PASSWORD"}

STREAM_JOBS = {
    "distinct-sales": SaleLineDeduplicator,
    "released-sales": HoldAndRelease,
    "order-totals": OrderTotals,
    "slot-alerts": slot_streams.Alerts,
    "slot-sessions": slot_streams.OpenSessions,
    "slot-board": slot_streams.LatestBoard,
    "slot-changes": slot_streams.ChangeAlerts,
    "slot-health": slot_streams.FeedHealth,
}


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the retail batch for one day, or catch up on all landed days."""
    batch = DailyBatch(
        spark, RetailLayout.from_toml(args.config), retry_delay=args.retry_delay
    )
    if args.day:
        {"refine": batch.refine, "report": batch.report, "both": batch.run_day}[
            args.task
        ](args.day)
    else:
        batch.catch_up()


def load_extract(spark: SparkSession, args: Namespace) -> None:
    """Apply a full extract to a type-2 dimension."""
    source = _open_store(spark, args, args.source)
    target = _open_store(spark, args, args.target)
    ledger = (
        VersionedTable(spark, join_path(args.work, "ledger")) if args.ledger else None
    )
    load = ExtractLoad(
        spark,
        source,
        target,
        _build_dimension(args),
        args.run_time,
        join_path(args.work, "staging"),
        ledger,
    )
    if args.mode == "sync":
        load.synchronize(VersionedTable(spark, join_path(args.work, "quarantine")))
    else:
        load.rewrite(strict=args.mode == "strict")


def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Merge incremental loads into a type-2 dimension."""
    merge = DimensionMerge(spark, args.work, _build_dimension(args))
    merge.run(
        _open_store(spark, args, args.source),
        _open_store(spark, args, args.target),
        args.load_date,
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll a merged dimension back to the snapshot taken after an earlier load."""
    DimensionMerge(spark, args.work, _build_dimension(args)).roll_back(
        args.snapshot, _open_store(spark, args, args.target)
    )


def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Load the branches' order files into the warehouse."""
    OrderWarehouse(spark, args.warehouse).load_files(args.files)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory and output its result table when it ends."""
    _run_stream(STREAM_JOBS[args.job](spark, args.work), args.landing, args)


def find_slots(spark: SparkSession, args: Namespace) -> None:
    """List the centres that first showed available slots for the day after a given timestamp."""
    calls_df = get_response_landing_zone(spark, args.responses).read()
    matches_df = watches.search(
        _build_watch_from_args(calls_df, args),
        calls_df,
        new_scratch_path(spark, "search"),
    )
    _write_or_show(matches_df.orderBy("session_pos"), args)


def watch_slots(spark: SparkSession, args: Namespace) -> None:
    """Monitor one location, age and dose, tracking the centres that are open in the latest poll."""
    calls_df = get_response_landing_zone(spark, args.responses).read()
    _run_stream(
        WatchBoard(
            spark,
            args.work,
            _build_watch_from_args(calls_df, args),
            calls_df,
            known_states(spark),
        ),
        args.responses,
        args,
    )


def recommend_titles(spark: SparkSession, args: Namespace) -> None:
    """List the films related to the given titles, highest rated first."""
    requests_df = spark.createDataFrame(
        [(0, title) for title in args.titles], "request_id bigint, title string"
    )
    _write_or_show(
        recommend(requests_df, spark.read.parquet(args.calls))
        .drop("request_id")
        .orderBy("rank"),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed jobs on a directory of Parquet tables."""
    _write_or_show(discover_table_jobs()[args.job](spark, args.data_dir), args)


def list_jobs() -> None:
    """List the jobs that the run command accepts."""
    for name, job in discover_table_jobs().items():
        print(f"{name:40} {_get_doc_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    if args.command is list_jobs:
        list_jobs()
    else:
        args.command(build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside",
        description="Spark jobs for feeds that land late, incomplete or twice.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
            parents=parents,
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    dimension_options = _dimension_options()
    result_options = _result_options()
    stream_options = _stream_options()
    watch_options = _choice_options()

    subparser = add_command("daily", daily)
    subparser.add_argument(
        "config", help="a TOML file with the folders and, optionally, the schemas"
    )
    subparser.add_argument(
        "--day", type=date.fromisoformat, help="run this day, even if it has run before"
    )
    subparser.add_argument(
        "--task",
        choices=["refine", "report", "both"],
        default="both",
        help="what to run for --day",
    )
    subparser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed task is tried again",
    )

    subparser = add_command("load-extract", load_extract, dimension_options)
    subparser.add_argument(
        "--source", required=True, help="the extract's folder or table"
    )
    subparser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="names and stamps the run; by default, now",
    )
    subparser.add_argument(
        "--ledger",
        action="store_true",
        help="log each rewrite's row counts in WORK/ledger",
    )
    subparser.add_argument(
        "--mode", choices=["rewrite", "strict", "sync"], default="rewrite"
    )

    subparser = add_command("merge-loads", merge_loads, dimension_options)
    subparser.add_argument("--source", required=True, help="the loads' folder or table")
    subparser.add_argument(
        "--load-date",
        type=date.fromisoformat,
        help="for a source without a load_date column",
    )

    subparser = add_command("roll-back", roll_back, dimension_options)
    subparser.add_argument(
        "--snapshot",
        type=int,
        required=True,
        help="0 is the dimension before the first load",
    )

    subparser = add_command("load-orders", load_orders)
    subparser.add_argument(
        "files", help="a folder or glob of comma-separated order files"
    )
    subparser.add_argument("warehouse", help="the warehouse's folder")

    subparser = add_command("follow", follow, stream_options, result_options)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "landing",
        help="the folder in which the feed lands: JSON lines for slots, else Parquet",
    )
    subparser.add_argument(
        "work", help="the folder for the job's checkpoint and tables"
    )

    add_command("find-slots", find_slots, watch_options, result_options)

    subparser = add_command(
        "watch-slots", watch_slots, watch_options, stream_options, result_options
    )
    subparser.add_argument(
        "--work",
        required=True,
        help="a folder for this one choice's checkpoint and tables",
    )

    subparser = add_command("recommend", recommend_titles, result_options)
    subparser.add_argument(
        "calls", help="the Parquet table of calls to the two film services"
    )
    subparser.add_argument("titles", nargs="+")

    subparser = add_command("run", run, result_options)
    subparser.add_argument("job", choices=discover_table_jobs(), metavar="job")
    subparser.add_argument("data_dir")

    add_command("list", list_jobs)
    return parser


def _dimension_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--target",
        required=True,
        help="the dimension's Parquet folder, or its table with --database",
    )
    parser.add_argument("--keys", nargs="+", required=True)
    parser.add_argument(
        "--tracked",
        nargs="+",
        required=True,
        help="in the order in which the hash joins them",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="a folder that this dimension's runs keep their state in",
    )
    parser.add_argument(
        "--database",
        help=f"a JDBC URL; log in by {' and '.join(CREDENTIAL_VARIABLES.values())}",
    )
    parser.add_argument(
        "--partition-column",
        help="the number or date column by which tables are read in parallel",
    )
    return parser


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--show", type=int, default=50, help="how many rows to show")
    return parser


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--interval", help="keep checking, such as every '5 seconds', instead of ending"
    )
    return parser


def _choice_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "responses", help="the folder in which responses land as JSON lines"
    )
    parser.add_argument("state")
    parser.add_argument("district")
    parser.add_argument("--age", type=int, choices=AGES, required=True)
    parser.add_argument("--dose", type=int, choices=DOSES, required=True)
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="by default now, which searches for tomorrow",
    )
    return parser


def _build_watch_from_args(calls_df: DataFrame, args: Namespace) -> DataFrame:
    """Build a one-row watch from the CLI arguments. On an unknown state or district, exit listing the valid names."""
    if args.state not in STATE_IDS:
        raise SystemExit(f"The states are: {', '.join(STATE_IDS)}")
    districts_row = (
        district_lists(calls_df.filter(col("state_name") == args.state))
        .select("districts.district_name")
        .first()
    )
    if districts_row is None:
        raise SystemExit(
            f"No district list has landed for {args.state} (state_id={STATE_IDS[args.state]})"
        )
    if args.district not in districts_row.district_name:
        raise SystemExit(
            f"The districts of {args.state} are: {', '.join(filter(None, districts_row.district_name))}"
        )
    watch_row = (0, args.state, args.district, args.age, args.dose, None, None)
    watch_df = calls_df.sparkSession.createDataFrame([watch_row], watches.WATCH_SCHEMA)
    return watch_df.withColumn(
        "started_at", timestamp_ntz_literal(args.since or datetime.now())
    )


def _run_stream(job: StreamJob, landing_dir: str, args: Namespace) -> None:
    """Run a streaming job. With `--interval` and no `--output`, also show its result after each micro-batch."""
    query = job.follow(landing_dir, args.interval)
    last_shown_batch_id = None
    while not query.awaitTermination(1):
        batch_id = max(
            (
                progress.batchId
                for progress in query.recentProgress
                if progress.numInputRows
            ),
            default=last_shown_batch_id,
        )
        if args.interval and not args.output and batch_id != last_shown_batch_id:
            last_shown_batch_id = batch_id
            _write_or_show(job.result(), args)
    if job.has_run():
        _write_or_show(job.result(), args)


def _build_dimension(args: Namespace) -> Dimension:
    return Dimension(args.keys, args.tracked)


def _open_store(spark: SparkSession, args: Namespace, name: str) -> TableStore:
    if not args.database:
        return ParquetFolder(spark, name)
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, args.database, name, credentials, args.partition_column)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]

"""The command line: list the jobs, run one, make a search, follow a feed or compact a store."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators.search import search_once
from fleetdeed.operators.search_requests import PROPERTIES
from fleetdeed.plans.catalog import JOBS
from fleetdeed.plans.upload_queue import stream_uploads
from fleetdeed.session import build_session
from fleetdeed.settings import HOME_DEALER, Settings, WritesDisabledError
from fleetdeed.sources.lookup_table import (
    get_maintained_lookup_table,
    get_or_build_lookup_store,
)
from fleetdeed.sources.registry_store import compact, registry_store
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.scratch import temporary_tables
from fleetdeed.sources.snapshots import SnapshotStore
from fleetdeed.sources.tables import Tables
from fleetdeed.streaming import drift, intake, lookups, registry_feed, reply_log
from fleetdeed.streaming.feeds import read_feed

# Maps each stream to the source tables it reads incoming files from.
STREAMS = {
    "lookups": ["lookup_keys"],
    "commands": ["commands"],
    "deliveries": ["command_deliveries"],
    "journal": ["dealer_ledger"],
    "uploads": ["dealer_files"],
    "intake": ["commands"],
    "drift": ["dealer_ledger"],
    "failures": ["responses"],
    "receipts": ["commands", "responses"],
}

_SEARCH_LISTS = ("sort_by", "order_by", "response_attributes")
_OPTION_TYPES = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except WritesDisabledError as error:
        raise SystemExit(
            "This changes the stored registry. Pass --enable-writes."
        ) from error


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    common_options = {"output_dir": args.output, "settings": _build_settings(args)}
    options = {
        name: value for name, value in common_options.items() if name in parameters
    }
    for name, _, raw_value in (option.partition("=") for option in args.options):
        if name not in parameters or parameters[name].annotation not in _OPTION_TYPES:
            raise SystemExit(f"{args.job} has no option {name!r}")
        options[name] = _OPTION_TYPES[parameters[name].annotation](raw_value)

    spark = build_session(args.master)
    with temporary_tables(spark):
        result = job(spark, args.data, **options)
        name = ResultFolder(spark, args.output).write(args.job, result, args.format)
    print(f"{args.output}/{name}")


def _search(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    tables = Tables(spark, args.data)
    columns = (*PROPERTIES.values(), "case_sensitive", *_SEARCH_LISTS)
    request = {name: getattr(args, name) for name in columns}
    registry = tables.registry()
    master = tables.master()
    lookup_table = get_maintained_lookup_table(tables)
    with temporary_tables(spark):
        try:
            result = search_once(
                registry, master, _build_settings(args), lookup_table, **request
            )
        except ValueError as error:
            raise SystemExit(str(error)) from error
        name = ResultFolder(spark, args.output).write(
            "Search Results", result, args.format
        )
    print(f"{args.output}/{name}")


def _run_stream(args: argparse.Namespace) -> None:
    _start_stream(build_session(args.master), args).awaitTermination()


def _compact_store(args: argparse.Namespace) -> None:
    snapshot = compact(SnapshotStore(build_session(args.master), args.store))
    print(f"{args.store} is at version {snapshot.version}")


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    tables = Tables(spark, args.data)
    settings = _build_settings(args)
    interval = args.interval
    feeds = [
        read_feed(spark, f"{args.feed}/{table}", table)
        for table in STREAMS[args.stream]
    ]
    store = SnapshotStore(spark, f"{args.output}/{args.stream}", args.keep_snapshots)
    match args.stream:
        case "lookups":
            lookup_store = get_or_build_lookup_store(tables, args.output)
            return lookups.follow_lookups(*feeds, store, lookup_store, interval)
        case "uploads":
            registry = tables.registry()
            master = tables.master()
            return stream_uploads(
                *feeds, registry, master, args.output, settings, interval
            )
        case "intake":
            return intake.follow_intake(
                *feeds, store, tables.master(), settings, interval
            )
        case "drift":
            return drift.follow_drift(*feeds, store, tables.registry(), interval)
        case "failures":
            return reply_log.follow_failures(*feeds, store, interval)
        case "receipts":
            return reply_log.follow_receipts(*feeds, store, interval)

    settings.require_writes()
    store = registry_store(spark, args.output, args.keep_snapshots)
    registry_feed.seed(store, tables.registry(), with_inbox=True)
    is_journal = args.stream == "journal"
    start_query = (
        registry_feed.follow_journal if is_journal else registry_feed.follow_commands
    )
    return start_query(*feeds, store, tables.master(), settings, interval)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(args.enable_writes, args.force_dealer, args.default_dealer)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("fleetdeed", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show the jobs").set_defaults(action=_list_jobs)

    def add_subcommand(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--data", required=True, help="the folder of input tables or files"
        )
        sub.add_argument(
            "--output", required=True, help="the folder for results and snapshots"
        )
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        sub.add_argument(
            "--enable-writes", action="store_true", help="let commands take effect"
        )
        sub.add_argument(
            "--force-dealer", help="act as this dealer, whatever a row says"
        )
        sub.add_argument(
            "--default-dealer", default=HOME_DEALER, help="for rows that name none"
        )
        return sub

    run = add_subcommand("run", _run_job, "run a job and store its result")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's own arguments"
    )

    search = add_subcommand("search", _search, "search by one or two fields")
    for column in PROPERTIES.values():
        search.add_argument(f"--{column.replace('_', '-')}")
    for column in _SEARCH_LISTS:
        search.add_argument(f"--{column.replace('_', '-')}", nargs="+")
    search.add_argument("--case-sensitive", action="store_true")
    for sub in (run, search):
        sub.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )

    follow = add_subcommand(
        "follow", _run_stream, "keep stored tables current from arriving files"
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--feed", required=True, help="where files arrive, in a folder per table"
    )
    follow.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    follow.add_argument(
        "--keep-snapshots", type=int, help="remove this run's older snapshots"
    )

    compaction = subparsers.add_parser(
        "compact", help="fold all patches of a store into its tables"
    )
    compaction.set_defaults(action=_compact_store)
    compaction.add_argument(
        "store", help="such as OUT/registry; no run may be writing to it"
    )
    compaction.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    return parser

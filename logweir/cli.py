"""Ingest web access logs, maintain the store and report on traffic."""

import inspect
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import partial
from threading import Event

from pyspark.sql import DataFrame

from logweir import jobs
from logweir.plans.ingest.backfill import load_log_folder
from logweir.plans.ingest.publish import (
    json_publisher,
    plain_publisher,
    publish_requests,
)
from logweir.plans.ingest.store_dump import DumpImport
from logweir.plans.upkeep.compaction import compact_closed_dates, compact_folders
from logweir.plans.upkeep.cycle import maintain_store
from logweir.plans.upkeep.privacy import mask_addresses
from logweir.plans.upkeep.retention import (
    MESSAGE_RETENTION,
    POINT_RETENTION,
    trim_live_topics,
)
from logweir.schemas import ENCODED_TOPICS, SERVICES, TOPIC_ROUTES
from logweir.session import create_session
from logweir.sources.datasets import dataset_topics, read_dataset, register_views
from logweir.sources.folders import Folder
from logweir.sources.kafka import KafkaTopics
from logweir.sources.scratch import short_lived_steps
from logweir.sources.table import list_obsolete_folders
from logweir.sources.topics import FolderTopics, Source, StartingOffsets
from logweir.streaming.bot_traffic import BotTraffic
from logweir.streaming.client_state import ClientState
from logweir.streaming.deployment import STAGES, Deployment
from logweir.streaming.error_alerts import ErrorAlerts
from logweir.streaming.heavy_paths import HeavyHitterPaths
from logweir.streaming.live_sessions import LiveSessions
from logweir.streaming.retries import FailureRetries
from logweir.streaming.runtime import run
from logweir.streaming.silences import TopicSilences
from logweir.streaming.status_counts import StatusCounts
from logweir.streaming.store import StoreStage
from logweir.streaming.unique_sends import MessageDeduplicator

TOPICS = {"raw_messages": SERVICES, "encoded_messages": ENCODED_TOPICS}

# Maps each streaming view name to its class and input dataset.
VIEWS = {
    "bot-traffic": (BotTraffic, "raw_messages"),
    "client-state": (ClientState, "encoded_messages"),
    "error-alerts": (ErrorAlerts, "raw_messages"),
    "failure-retries": (FailureRetries, "raw_messages"),
    "heavy-paths": (HeavyHitterPaths, "raw_messages"),
    "live-sessions": (LiveSessions, "raw_messages"),
    "status-counts": (StatusCounts, "encoded_messages"),
    "topic-silences": (TopicSilences, "raw_messages"),
    "unique-sends": (MessageDeduplicator, "encoded_messages"),
}


def create_view(name: str, work_dir: str, data_dir: str):
    """Create a streaming view that writes to ``work_dir`` and reads lookups from ``data_dir``."""
    spark, (view_cls, _) = create_session(), VIEWS[name]
    lookups = (
        [read_dataset(spark, data_dir, "address_labels")]
        if view_cls is BotTraffic
        else []
    )
    return view_cls(spark, work_dir, *lookups)


def list_jobs(args: Namespace) -> None:
    """List the jobs available to the run command."""
    summaries = {
        name: inspect.getdoc(getattr(jobs, name)).splitlines()[0]
        for name in jobs.__all__
    }
    print(
        "".join(f"{name:31}{summary}\n" for name, summary in summaries.items()), end=""
    )


def run_job(args: Namespace) -> None:
    """Run a job on a data directory."""
    job = getattr(jobs, args.job)
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    options = {"work_dir": args.work_dir} if accepts_work_dir else {}
    _write_or_show(job(create_session(), args.data_dir, **options), args.output)


def run_sql(args: Namespace) -> None:
    """Run a Spark SQL query against the datasets in a data directory."""
    spark = create_session()
    register_views(spark, args.data_dir)
    _write_or_show(spark.sql(args.query), args.output)


def publish(args: Namespace) -> None:
    """Publish request records from a data directory to the raw topics as log lines."""
    spark = create_session()
    raw_dir = f"{args.work_dir}/raw_messages"
    raw_topics = (
        KafkaTopics(spark, args.kafka) if args.kafka else FolderTopics(spark, raw_dir)
    )
    publisher = json_publisher(args.zone) if args.json else plain_publisher()
    requests_df = read_dataset(spark, args.data_dir, "request_records")
    publish_requests(requests_df, publisher, raw_topics, args.work_dir)


def ingest(args: Namespace) -> None:
    """Ingest the raw topics into the point table through the encode and store stages."""
    raw_topics = _create_source(args, "raw_messages")
    encoded_topics = raw_topics if args.kafka else None
    routes = dict(args.route or TOPIC_ROUTES)
    deployment = Deployment(
        create_session(), args.work_dir, raw_topics, encoded_topics, routes, args.unwrap
    )
    stages = [args.only] if args.only else STAGES
    with _stop_on_signal() as stop, _run_periodically(
        args.upkeep_hours, lambda: upkeep(args), stop
    ):
        deployment.ingest(
            stages, StartingOffsets[args.start.upper()], args.interval, stop
        )


def watch(args: Namespace) -> None:
    """Keep the tables of the selected streaming views up to date."""
    dirs = args.work_dir, args.data_dir or args.work_dir
    streams = [
        create_view(name, *dirs).job(_create_source(args, VIEWS[name][1]))
        for name in args.views
    ]
    with _stop_on_signal() as stop:
        run(*streams, interval=args.interval, stop=stop)


def backfill(args: Namespace) -> None:
    """Load the daily log files under a directory and show line counts by service and outcome."""
    outcomes_df = load_log_folder(create_session(), args.log_dir, args.work_dir)
    outcomes_df.groupBy("service", "outcome").count().orderBy(
        "service", "outcome"
    ).show()


def import_dump(args: Namespace) -> None:
    """Import a time-series store's text dump and print counts of points and rejected records."""
    job = DumpImport(create_session(), args.work_dir)
    print(f"points: {job.load(args.dump_dir).count()}")
    for table in (job.bad_entries, job.bad_points):
        for reason, count in (
            table.read().groupBy("reason").count().orderBy("reason").collect()
        ):
            print(f"{reason}: {count}")


@short_lived_steps()
def upkeep(args: Namespace) -> None:
    """Expire old points and messages, compact small files and list obsolete directories."""
    spark = create_session()
    now = datetime.now(timezone.utc)
    store = StoreStage(spark, args.work_dir)
    maintain_store(store.points, now, timedelta(days=args.keep_days))
    if args.mask_after_days is not None:
        mask_addresses(store.points, now, timedelta(days=args.mask_after_days))
    for name in TOPICS:
        topics = FolderTopics(spark, f"{args.work_dir}/{name}")
        trim_live_topics(topics, now, timedelta(days=args.topic_days))

    date_partitioned_tables = [
        ClientState(spark, args.work_dir).ledger.table,
        FailureRetries(spark, args.work_dir).requests,
        MessageDeduplicator(spark, args.work_dir).sends,
    ]
    for table in date_partitioned_tables:
        compact_closed_dates(table, today=now.date())
    compact_folders(store.quarantine, store.quarantine.folders())
    store.quarantine.sweep()
    for path in list_obsolete_folders(Folder(spark, args.work_dir)):
        print(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _create_source(args: Namespace, dataset: str) -> Source:
    if args.kafka:
        return KafkaTopics(create_session(), args.kafka, TOPICS[dataset])
    return dataset_topics(create_session(), args.data_dir or args.work_dir, dataset)


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    stop = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set()) for signum in signals
    }
    try:
        yield stop
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def _run_periodically(
    hours: float | None, action: Callable[[], None], stop: Event
) -> Iterator[None]:
    """Run ``action`` periodically in a background thread, and once after the block completes.

    If the action fails, ``stop`` is set so that the block shuts down too.
    """
    if hours is None:
        yield
        return

    def run_until_stopped() -> None:
        try:
            while not stop.wait(hours * 3600):
                action()
        finally:
            stop.set()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_until_stopped)
        try:
            yield
        finally:
            stop.set()
    future.result()
    action()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, *parents: ArgumentParser) -> Callable:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    report_parser = ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--data-dir", required=True, help="folder of input datasets"
    )
    report_parser.add_argument(
        "--output", help="new folder for the result; default: show the beginning"
    )
    work_dir_parser = ArgumentParser(add_help=False)
    work_dir_parser.add_argument(
        "--work-dir", required=True, help="shared folder for tables and progress"
    )
    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and finish"
    )
    source_group = stream_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read topics from these brokers"
    )
    source_group.add_argument(
        "--data-dir", help="read topics from here, not from the work folder"
    )
    retention_parser = ArgumentParser(add_help=False)
    add_days_argument = partial(
        retention_parser.add_argument, type=float, metavar="DAYS"
    )
    add_days_argument(
        "--keep-days", default=POINT_RETENTION.days, help="retention of points"
    )
    add_days_argument(
        "--topic-days",
        default=MESSAGE_RETENTION.days,
        help="retention of topics in folders",
    )
    add_days_argument("--mask-after-days", help="retention of whole client addresses")

    add_command("jobs", list_jobs)

    add_argument = add_command("run", run_job, report_parser)
    add_argument("job", choices=jobs.__all__, metavar="JOB")
    add_argument(
        "--work-dir",
        help="where a job that writes tables keeps them; default: scratch space",
    )

    add_argument = add_command("sql", run_sql, report_parser)
    add_argument("query", help="such as 'SELECT count(*) FROM access_points'")

    add_argument = add_command("publish", publish, work_dir_parser)
    add_argument(
        "--data-dir", required=True, help="folder that holds request_records.parquet"
    )
    add_argument(
        "--kafka",
        metavar="SERVERS",
        help="send to these brokers, not to the work folder",
    )
    add_argument(
        "--json", action="store_true", help="wrap each line in a JSON envelope"
    )
    add_argument("--zone", default="UTC", help="time zone of the clock in JSON lines")

    add_argument = add_command(
        "ingest", ingest, work_dir_parser, stream_parser, retention_parser
    )
    add_argument("--only", choices=STAGES, help="run just this stage")
    add_argument(
        "--start",
        choices=["oldest", "latest"],
        default="oldest",
        help="at the first start",
    )
    add_argument(
        "--route",
        nargs=2,
        action="append",
        metavar=("RAW", "ENCODED"),
        help="a pair of topics",
    )
    add_argument(
        "--unwrap", action="store_true", help="accept lines in JSON envelopes too"
    )
    add_argument(
        "--upkeep-hours", type=float, help="also run upkeep this often, and at the end"
    )

    add_argument = add_command("watch", watch, work_dir_parser, stream_parser)
    add_argument(
        "views", nargs="+", choices=VIEWS, metavar="VIEW", help=", ".join(VIEWS)
    )

    add_argument = add_command("backfill", backfill, work_dir_parser)
    add_argument("log_dir", help="folder tree of SERVICE_access_log_YYYYMMDD.log files")

    add_argument = add_command("import-dump", import_dump, work_dir_parser)
    add_argument("dump_dir", help="folder tree of text files with one entry per field")

    add_command("upkeep", upkeep, work_dir_parser, retention_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(args)

"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookwright.functions.times import DAY, resolve_run_date
from bookwright.plans import curate, export
from bookwright.plans.archive import compact_closed_days
from bookwright.plans.batch import BatchRun, run_and_merge
from bookwright.plans.catch_up import catch_up
from bookwright.plans.gate import gate_files
from bookwright.plans.launch import launch
from bookwright.plans.scheduled import run_scheduled
from bookwright.queries.index import discover_queries
from bookwright.session import build_session
from bookwright.sinks.editions import Editions
from bookwright.sinks.outputs import Outputs
from bookwright.sinks.replaceable import open_book
from bookwright.sinks.tables import find_table
from bookwright.sinks.topics import (
    FolderTopic,
    KafkaTopic,
    to_rejection_messages,
    trade_messages,
)
from bookwright.sources.lines import read_lines
from bookwright.sources.messages import subscribe_folder, subscribe_kafka
from bookwright.streaming.book import COMPACTION_INTERVAL, LiveBook
from bookwright.streaming.followers import AuditLogWriter, ExpiryNotices, LiveExposure
from bookwright.streaming.landing import QuarantineWriter
from bookwright.streaming.monitors import (
    AmendmentSessions,
    LateArrivalMonitor,
    SurgeMonitor,
    ThroughputMonitor,
)
from bookwright.streaming.stream import Stream
from bookwright.streaming.windowed import merge_windows

Command = Callable[[SparkSession, Namespace], None]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_HELP = {
    "input": "JSON-lines event files: a file, a folder or a glob",
    "snapshot": "JSON-lines files of the stored trades",
    "events": "Parquet files of typed events, with seq and received_at",
    "topic": "a folder of message files or, with --kafka, the name of a topic",
    "kafka": "Kafka bootstrap servers",
    "output": "the folder to write to",
    "valid-folder": "where to write current trades as JSON lines",
    "rejected-folder": "where to write rejections as JSON lines",
    "quarantine": "where to set bad records aside; a run without it fails on a malformed line",
    "whole-book": "for files: also write the stored trades that no event touched",
    "ready": "where the lines of sound files go",
    "held": "where the lines of faulty files go",
    "valid-table": "the table to append current trades to",
    "audit-table": "the table of rejections",
    "staging-table": "the table of rows that wait for a merge",
    "book-table": "the curated table with one row per trade",
    "log-table": "merge only new batches, and log them in this table",
    "name": "prefix of a stream's own tables, such as trading.live",
    "checkpoint": "the shared folder for a stream's progress",
    "run-id": "what tables and topics know this run by, so that a retry adds nothing",
    "run-date": "YYYY-MM-DD; by default today in UTC",
    "through": "the last day to run; by default yesterday in UTC",
    "run-at": "do only the run scheduled for this UTC time",
    "clock": "the UTC time put on rejections; by default now",
    "every": "seconds between batches; without it, stop when no message is left",
    "allowed-delay": "seconds to wait for a window's messages, dropping later ones",
    "fold-every": f"batches after which the book is rewritten as a whole; by default {COMPACTION_INTERVAL}",
    "end-of-input": "no more messages will come: close the windows that are still open",
    "cutoff": "the first day that is not closed; by default today in UTC",
    "folder": "an output folder, or the folder <table>.editions of a table",
    "data": "a dataset folder",
    "query": "the name of a query; the subcommand 'queries' lists them",
}

# Extra argparse settings for non-string options.
_OPTION_KWARGS = {
    "run-date": {"type": date.fromisoformat},
    "through": {"type": date.fromisoformat},
    "run-at": {"type": datetime.fromisoformat},
    "clock": {"type": datetime.fromisoformat},
    "every": {"type": _seconds},
    "allowed-delay": {"type": _seconds},
    "cutoff": {"type": date.fromisoformat},
    "end-of-input": {"action": "store_true"},
    "fold-every": {"type": int, "default": COMPACTION_INTERVAL},
    "whole-book": {"action": "store_true"},
}

_COMMANDS: dict[str, tuple[Command, str, str]] = {}


def _command(
    name: str, required: str = "", optional: str = ""
) -> Callable[[Command], Command]:
    """Register a subcommand. ``required`` and ``optional`` are space-separated option names."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required, optional)
        return handler

    return register


def _build_stream(spark: SparkSession, args: Namespace) -> Stream:
    if not (args.name and args.checkpoint):
        raise ValueError("A stream needs --name and --checkpoint.")
    if args.kafka:
        messages = subscribe_kafka(spark, args.kafka, args.topic)
    else:
        messages = subscribe_folder(spark, args.topic)
    return Stream(
        messages, args.name, args.checkpoint, args.allowed_delay, args.every, args.clock
    )


def _file_run_kwargs(args: Namespace) -> dict:
    return {
        "input_path": args.input,
        "snapshot_path": args.snapshot,
        "quarantine_folder": args.quarantine,
        "run_date": args.run_date,
        "clock": args.clock,
        "run_id": args.run_id,
    }


def _publish(messages: DataFrame, args: Namespace) -> None:
    if args.kafka:
        KafkaTopic(args.kafka, args.topic).publish(messages)
    else:
        FolderTopic(args.topic).publish(messages, args.run_id)


@_command(
    "run",
    optional="input snapshot run-date valid-folder rejected-folder valid-table audit-table "
    "whole-book quarantine run-id clock topic kafka name checkpoint every allowed-delay "
    "end-of-input",
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Reconcile event files, or a topic in five-minute windows, with a snapshot."""
    outputs = Outputs(
        args.valid_folder, args.rejected_folder, args.valid_table, args.audit_table
    )
    stream = _build_stream(spark, args) if args.topic else None
    options = _file_run_kwargs(args) | {
        "whole_book": args.whole_book,
        "end_of_input": args.end_of_input,
    }
    launch(spark, outputs, stream=stream, **options)


@_command(
    "run-and-merge",
    "input staging-table audit-table book-table",
    "snapshot run-date quarantine run-id clock",
)
def _run_and_merge(spark: SparkSession, args: Namespace) -> None:
    """Reconcile event files, audit the rejections, stage the rest and merge it into the book."""
    run_and_merge(
        spark,
        BatchRun(**_file_run_kwargs(args)),
        staging_table=args.staging_table,
        audit_table=args.audit_table,
        book_table=args.book_table,
    )


@_command(
    "scheduled",
    "input valid-folder rejected-folder",
    "snapshot quarantine run-at clock",
)
def _scheduled(spark: SparkSession, args: Namespace) -> None:
    """Reconcile each subfolder of the input, such as run=20260502T090000Z, on its own."""
    run_scheduled(
        spark,
        args.input,
        valid_folder=args.valid_folder,
        rejected_folder=args.rejected_folder,
        snapshot_path=args.snapshot,
        quarantine_folder=args.quarantine,
        runs=[args.run_at] if args.run_at else None,
        clock=args.clock,
    )


@_command("catch-up", "events book-table audit-table", "through clock")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Bring the book up to date with a backlog of typed events, one run per day."""
    end_date = args.through or resolve_run_date() - DAY
    events = spark.read.parquet(args.events)
    catch_up(
        events, args.book_table, args.audit_table, through=end_date, clock=args.clock
    )


@_command(
    "live",
    "topic name checkpoint book-table",
    "kafka every allowed-delay end-of-input fold-every clock",
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep the book, its audit trail, exposure and expiry notices current from a topic."""
    stream = _build_stream(spark, args)
    book = LiveBook(stream, args.book_table, fold_every=args.fold_every)
    writers = (
        QuarantineWriter(stream),
        AuditLogWriter(stream, book),
        ExpiryNotices(stream, book),
    )
    stream.run(
        *writers, book, LiveExposure(stream, book), end_of_input=args.end_of_input
    )


@_command(
    "monitor", "topic name checkpoint", "kafka every allowed-delay end-of-input clock"
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Watch a topic's throughput, lateness, surges of bad messages and amendment storms."""
    stream = _build_stream(spark, args)
    monitor_classes = (
        ThroughputMonitor,
        LateArrivalMonitor,
        SurgeMonitor,
        AmendmentSessions,
    )
    stream.run(
        *[cls(stream) for cls in monitor_classes], end_of_input=args.end_of_input
    )


@_command("merge", "staging-table book-table", "log-table")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged rows into the book."""
    if args.log_table:
        curate.merge_new_batches(
            spark, args.staging_table, args.book_table, args.log_table
        )
    else:
        curate.merge_staging(spark, args.staging_table, args.book_table)


@_command("merge-windows", "valid-table book-table")
def _merge_windows(spark: SparkSession, args: Namespace) -> None:
    """Merge the valid rows of a windowed stream into the book."""
    merge_windows(spark, args.valid_table, args.book_table)


@_command("compact", "staging-table book-table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Shrink staging to the rows that would still change the book."""
    curate.compact(spark, args.staging_table, args.book_table)


@_command("compact-audit", "audit-table", "cutoff")
def _compact_audit(spark: SparkSession, args: Namespace) -> None:
    """Store each closed day of an audit table in one partition of few files."""
    compact_closed_days(spark, args.audit_table, args.cutoff)


@_command("expire", "book-table", "run-date")
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Refresh the status of every stored trade."""
    status_changes = curate.sweep_expired(spark, args.book_table, args.run_date)
    status_changes.groupBy("old_status", "new_status").count().show()


@_command("gate", "input ready held")
def _gate(spark: SparkSession, args: Namespace) -> None:
    """Hold back the event files that have a malformed line."""
    lines = read_lines(spark, args.input).withColumn("file_name", col("seq.file"))
    gate_files(lines, args.ready, args.held).filter(~col("passed")).show(truncate=False)


@_command("export-events", "events output")
def _export_events(spark: SparkSession, args: Namespace) -> None:
    """Write typed events as JSON lines, for replay."""
    export.export_events(spark.read.parquet(args.events), args.output)


@_command("export-snapshot", "book-table output quarantine")
def _export_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write the book as the snapshot for the next run."""
    book = open_book(spark, args.book_table, create=False)
    export.export_snapshot(book.read(), args.output, args.quarantine)


@_command("publish-events", "events topic", "kafka run-id")
def _publish_events(spark: SparkSession, args: Namespace) -> None:
    """Send typed events to a topic, keyed by trade."""
    _publish(trade_messages(spark.read.parquet(args.events)), args)


@_command("publish-rejections", "audit-table topic", "kafka run-id")
def _publish_rejections(spark: SparkSession, args: Namespace) -> None:
    """Send audit records to a topic, keyed by trade."""
    _publish(to_rejection_messages(find_table(spark, args.audit_table).read()), args)


@_command("current", "folder")
def _list_current(spark: SparkSession, args: Namespace) -> None:
    """List the folders that together hold the present content of an output folder."""
    for path in Editions(spark, args.folder).current_paths():
        print(path)


@_command("superseded", "folder")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the editions in an output folder that no reader and no job needs any more."""
    for path in Editions(spark, args.folder).superseded():
        print(path)


@_command("query", "query data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a dataset; show its first rows, or write all of them as Parquet."""
    query = discover_queries().get(args.query)
    if query is None:
        raise ValueError(f"There is no query {args.query}")
    result = query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="bookwright", description="Keep a book of versioned trades."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for options, is_required in ((required, True), (optional, False)):
            for option in options.split():
                kwargs = _OPTION_KWARGS.get(option, {}) | {"required": is_required}
                subparser.add_argument(f"--{option}", help=_HELP[option], **kwargs)
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print a one-line error and return exit code 2."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bookwright").setLevel(logging.INFO)
    handler, *_ = _COMMANDS[args.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as error:
        print(f"bookwright: {error}", file=sys.stderr)
        return 2
    return 0

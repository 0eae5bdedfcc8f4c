"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
import signal
import textwrap
import threading
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwharf.catalogue import AUDITS, QUERIES, REPORTS
from logwharf.functions.times import utc_now
from logwharf.plans import (
    compaction,
    incremental,
    ingest,
    maintenance,
    recovery,
    workflow,
)
from logwharf.session import build_session
from logwharf.sources import exports, folders, topic
from logwharf.storage.compression import DEFAULT_CODEC
from logwharf.storage.files import Location, run_folder
from logwharf.storage.landing import AfterLoad, LandingFolder
from logwharf.storage.warehouse import Warehouse, remove_scratch
from logwharf.streaming import app_tables, atm_tables
from logwharf.streaming.batches import CATCH_UP, Pace, Trigger, keep_current, run_until
from logwharf.streaming.ingest import land_atm_messages
from logwharf.streaming.loader import load_folder
from logwharf.streaming.uploads import report_uploads, watch_share

log = logging.getLogger("logwharf")

_APP_TABLES = (
    incremental.TextCounts,
    incremental.StructuredEvents,
    app_tables.FirstReceivedEvents,
    app_tables.SessionTotals,
    app_tables.MinuteVolumes,
)
_ATM_TABLES = (
    atm_tables.LatestStatus,
    atm_tables.UnansweredRequests,
    atm_tables.FailureRates,
)
_TABLES = {table_cls.name: table_cls for table_cls in _APP_TABLES + _ATM_TABLES}

_OPTIONS = {
    "--master": {"help": "the Spark master, unless spark-submit names one"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting; may be repeated",
    },
    "--warehouse": {"required": True, "help": "the folder of the tables"},
    "--database": {"help": "the name under which SQL sees the tables"},
    "--codec": {
        "default": DEFAULT_CODEC,
        "help": "Parquet compression: snappy, gzip, zstd or brotli",
    },
    "--share": {
        "required": True,
        "help": "the folder with the appId=/year=/month=/day= exports",
    },
    "--folder": {"required": True, "help": "the folder of the files"},
    "--app": {"help": "the id of one app; by default all"},
    "--date": {"help": "the day of the exports as yyyy-MM-dd; by default yesterday"},
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day to read",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last day to read",
    },
    "--day": {"required": True, "help": "the value of tarih"},
    "--lenient": {
        "action": "store_true",
        "help": "give unreadable times the ingest time instead of rejecting them",
    },
    "--step": {
        "type": int,
        "nargs": "+",
        "choices": workflow.STEPS,
        "default": workflow.STEPS,
        "help": "only these",
    },
    "--run-id": {
        "help": "the name under which a stopped run is continued; by default its app and day"
    },
    "--archive": {
        "help": "move finished files into this folder; by default they are kept"
    },
    "--flat": {
        "action": "store_true",
        "help": "write into one folder instead of date=/hour=/minute=",
    },
    "--load": {
        "action": "store_true",
        "help": "also append each batch's files to the landing table at once",
    },
    "--records": {
        "type": int,
        "default": Pace.records,
        "help": "about how many records a batch has; 0 for any",
    },
    "--seconds": {
        "type": int,
        "default": Pace.seconds,
        "help": "how long a record may wait for its batch",
    },
    "--catch-up": {"action": "store_true", "help": "end when nothing is pending"},
    "--data": {"required": True, "help": "the folder of the archived datasets"},
    "--output": {
        "help": "a new folder for the result as Parquet; by default its first rows are shown"
    },
    "app_table": {"choices": [table_cls.name for table_cls in _APP_TABLES]},
    "atm_table": {"choices": [table_cls.name for table_cls in _ATM_TABLES]},
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
    "audit": {"choices": AUDITS, "metavar": "NAME", "help": "one of %(choices)s"},
    "query": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database", "--codec")
_EXPORT_OPTIONS = ("--share", "--first", "--last", "--app")
_TRIGGER_OPTIONS = ("--records", "--seconds", "--catch-up")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand by name. Its docstring is the help text; a returned DataFrame is shown."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


def _build_warehouse(spark: SparkSession, given: Options) -> Warehouse:
    return Warehouse(
        Location(spark, given.warehouse), given.database, codec=given.codec
    )


def _read_export_files(spark: SparkSession, given: Options) -> DataFrame:
    return exports.read_share(
        Location(spark, given.share),
        exports.days_between(given.first, given.last),
        given.app,
    )


def _build_after_load_policy(spark: SparkSession, given: Options) -> AfterLoad:
    return (
        AfterLoad("archive", Location(spark, given.archive))
        if given.archive
        else AfterLoad("keep")
    )


def _run_stream(
    start_query: Callable[[Trigger], StreamingQuery], given: Options
) -> None:
    """Run a streaming query until it has caught up or, without ``--catch-up``, until SIGINT or SIGTERM."""
    if given.catch_up:
        start_query(CATCH_UP).awaitTermination()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run_until(stop_event, start_query, Pace(given.records, given.seconds))


@_register_command(*_WAREHOUSE_OPTIONS, "--share", "--app", "--date", "--lenient")
def ingest_day(spark: SparkSession, given: Options) -> DataFrame:
    """Ingest the gzip exports for one day."""
    share = Location(spark, given.share)
    return ingest.ingest_day(
        _build_warehouse(spark, given),
        share,
        given.app,
        given.date,
        lenient=given.lenient,
    )


@_register_command(*_WAREHOUSE_OPTIONS, *_EXPORT_OPTIONS, "--lenient")
def backfill(spark: SparkSession, given: Options) -> DataFrame:
    """Ingest the gzip exports for a date range."""
    share = Location(spark, given.share)
    return ingest.backfill(
        _build_warehouse(spark, given),
        share,
        given.first,
        given.last,
        given.app,
        lenient=given.lenient,
    )


@_register_command(*_WAREHOUSE_OPTIONS, "--step")
def steps(spark: SparkSession, given: Options) -> None:
    """Rebuild the staging (2), count (3) and structured (4) tables from the landing table."""
    workflow.run_steps(_build_warehouse(spark, given), given.step)


@_register_command(
    *_WAREHOUSE_OPTIONS, "--share", "--app", "--date", "--lenient", "--run-id"
)
def daily(spark: SparkSession, given: Options) -> None:
    """Ingest one day and run all steps, resuming where a previous attempt stopped."""
    warehouse = _build_warehouse(spark, given)
    day = exports.resolve_ingest_day(given.date, utc_now()).isoformat()
    run_ingest = partial(
        ingest.ingest_day,
        warehouse,
        Location(spark, given.share),
        given.app,
        day,
        lenient=given.lenient,
    )
    workflow.run_with_ingest(
        warehouse, given.run_id or f"{given.app or 'all'}_{day}", run_ingest
    )


@_register_command(*_WAREHOUSE_OPTIONS, *_EXPORT_OPTIONS)
def stage_exports(spark: SparkSession, given: Options) -> DataFrame:
    """Load the staging table directly from gzip exports and show any corrupt files."""
    return workflow.stage_export_files(
        _build_warehouse(spark, given), _read_export_files(spark, given)
    )


@_register_command(*_WAREHOUSE_OPTIONS)
def refresh(spark: SparkSession, given: Options) -> None:
    """Incrementally update the count and structured tables from new loads, rewriting only the affected days."""
    log.info(
        "%d days rewritten",
        len(incremental.take_in_new_loads(_build_warehouse(spark, given))),
    )


@_register_command(*_WAREHOUSE_OPTIONS, "--day")
def rebuild_day(spark: SparkSession, given: Options) -> None:
    """Rebuild one daily partition of the structured table from the count table."""
    maintenance.rebuild_day(_build_warehouse(spark, given), given.day)


@_register_command(*_WAREHOUSE_OPTIONS)
def merge(spark: SparkSession, given: Options) -> DataFrame:
    """Insert staged events missing from the structured table, keeping all existing rows."""
    warehouse = _build_warehouse(spark, given)
    return maintenance.merge_new_events(warehouse.structured, warehouse.staging.read())


@_register_command(*_WAREHOUSE_OPTIONS, "--output")
def diff(spark: SparkSession, given: Options) -> DataFrame:
    """Show the events that step 4 would remove, add or change if it ran now."""
    warehouse = _build_warehouse(spark, given)
    diff_df = maintenance.diff_against_rebuild(
        warehouse.structured.read(), warehouse.staging.read()
    )
    return diff_df.filter("status <> 'same'")


@_register_command(*_WAREHOUSE_OPTIONS)
def readmit(spark: SparkSession, given: Options) -> None:
    """Re-ingest export lines quarantined for an unparseable timestamp using the current time, then refresh."""
    recovery.readmit_lines(_build_warehouse(spark, given), utc_now())


@_register_command(*_WAREHOUSE_OPTIONS)
def repair(spark: SparkSession, given: Options) -> DataFrame:
    """Remove duplicate rows from the structured table."""
    return maintenance.deduplicate_table(_build_warehouse(spark, given).structured)


@_register_command(*_WAREHOUSE_OPTIONS, "--folder", "--archive")
def compact(spark: SparkSession, given: Options) -> None:
    """Compact small landing files into a few files per hour."""
    compaction.compact(
        _build_warehouse(spark, given),
        Location(spark, given.folder),
        _build_after_load_policy(spark, given),
    )


@_register_command(*_WAREHOUSE_OPTIONS, *_EXPORT_OPTIONS)
def salvage(spark: SparkSession, given: Options) -> None:
    """Recover readable lines from corrupt exports into the salvaged_lines table."""
    recovery.salvage(_build_warehouse(spark, given), _read_export_files(spark, given))


@_register_command(*_WAREHOUSE_OPTIONS, "--folder")
def replay_dumps(spark: SparkSession, given: Options) -> None:
    """Ingest records dumped to JSON files after failed flushes."""
    recovery.replay_dumps(
        _build_warehouse(spark, given),
        folders.read_dumps(Location(spark, given.folder)),
        utc_now(),
    )


@_register_command(*_WAREHOUSE_OPTIONS, "--share", "--lenient", *_TRIGGER_OPTIONS)
def stream_exports(spark: SparkSession, given: Options) -> DataFrame:
    """Ingest gzip exports for all apps as they arrive or change, and show any corrupt files on exit."""
    warehouse = _build_warehouse(spark, given)
    share = Location(spark, given.share)
    batch_policy = Pace(given.records, given.seconds)
    _run_stream(
        partial(
            watch_share, warehouse, share, pace=batch_policy, lenient=given.lenient
        ),
        given,
    )
    return report_uploads(warehouse).filter("was_damaged")


@_register_command(
    *_WAREHOUSE_OPTIONS, "--folder", "--flat", "--load", "--lenient", *_TRIGGER_OPTIONS
)
def stream_topic(spark: SparkSession, given: Options) -> None:
    """Stream the ATM topic to a folder of Parquet files with all columns as strings."""
    folder = LandingFolder(
        Location(spark, given.folder), by_minute=not given.flat, codec=given.codec
    )
    warehouse = _build_warehouse(spark, given)
    messages = topic.stream_topic(spark, given.records, given.seconds)
    _run_stream(
        partial(
            land_atm_messages,
            warehouse,
            messages,
            folder,
            lenient=given.lenient,
            load=given.load,
        ),
        given,
    )


@_register_command(
    *_WAREHOUSE_OPTIONS, "--folder", "--archive", "--seconds", "--catch-up"
)
def load_files(spark: SparkSession, given: Options) -> None:
    """Load Parquet files into the landing table as they arrive in a folder."""
    folder = Location(spark, given.folder)
    _run_stream(
        partial(
            load_folder,
            _build_warehouse(spark, given),
            folder,
            _build_after_load_policy(spark, given),
        ),
        given,
    )


@_register_command("app_table", *_WAREHOUSE_OPTIONS, "--share", *_TRIGGER_OPTIONS)
def follow_exports(spark: SparkSession, given: Options) -> None:
    """Incrementally update a table as gzip exports arrive."""
    lines = exports.stream_share(
        Location(spark, given.share), given.records
    ).withColumnRenamed("line", "log_text")
    table = _TABLES[given.app_table](_build_warehouse(spark, given))
    _run_stream(partial(keep_current, table, lines), given)
    if isinstance(table, incremental.PublishedTable):
        table.publish()


@_register_command("atm_table", *_WAREHOUSE_OPTIONS, *_TRIGGER_OPTIONS)
def follow_topic(spark: SparkSession, given: Options) -> None:
    """Incrementally update a table from the ATM topic."""
    messages = topic.stream_topic(spark, given.records, given.seconds)
    _run_stream(
        partial(
            keep_current,
            _TABLES[given.atm_table](_build_warehouse(spark, given)),
            messages,
        ),
        given,
    )


@_register_command("report", *_WAREHOUSE_OPTIONS, "--first", "--last", "--output")
def report(spark: SparkSession, given: Options) -> DataFrame:
    """Run a report on the structured table for a date range."""
    days = [day.isoformat() for day in exports.days_between(given.first, given.last)]
    return REPORTS[given.report](_build_warehouse(spark, given).structured.read(days))


@_register_command("audit", *_EXPORT_OPTIONS, "--output")
def audit(spark: SparkSession, given: Options) -> DataFrame:
    """Audit the gzip exports for a date range without ingesting them, skipping corrupt files."""
    return AUDITS[given.audit](
        exports.export_lines(_read_export_files(spark, given)).filter(
            "line IS NOT NULL"
        )
    )


@_register_command("query", "--data", "--output")
def query(spark: SparkSession, given: Options) -> DataFrame:
    """Run a job, audit, report or model on archived datasets."""
    return QUERIES[given.query](spark, given.data)


def _format_query_list() -> str:
    entries = (f"{name:27}{function.__doc__}" for name, function in QUERIES.items())
    return "\n".join(
        textwrap.fill(entry, 120, subsequent_indent=" " * 27) for entry in entries
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logwharf", description="Land, clean and analyse app and ATM logs."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command, output=None, records=Pace.records)
        for option in (*options, "--master", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. On failure, the exception propagates to the scheduler and scratch files are kept."""
    given = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        given.master, dict(setting.split("=", 1) for setting in given.conf)
    )
    log.info("scratch files go to %s", run_folder(spark))
    result = given.command(spark, given)
    if given.output:
        result.write.parquet(given.output)
    elif result is not None:
        result.show(truncate=80)
    remove_scratch(spark)
    return 0

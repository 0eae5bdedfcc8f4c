"""Batch jobs that run against a folder of archived datasets.

Each function runs its job in its own scratch warehouse and returns the result read back from the output
tables. The default dates match the March 2025 archive.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from logwharf.functions.json_text import with_members
from logwharf.functions.times import timestamp_literal
from logwharf.operators import events
from logwharf.operators.admission import validate_app_lines
from logwharf.operators.all_text import (
    key_columns,
    timestamp_string_columns,
    expand_to_columns,
)
from logwharf.operators.envelopes import parse_envelopes, parse_transaction_messages
from logwharf.operators.flatten import flatten_records
from logwharf.operators.joins import (
    count_by,
    merge_counts,
    join_summary,
    prefilter_by_batch_keys,
)
from logwharf.plans import (
    compaction,
    incremental,
    ingest,
    maintenance,
    recovery,
    workflow,
)
from logwharf.schemas import EVENT_KEY, SUMMARY_COLUMNS, MESSAGE_KEY
from logwharf.session import apply_tuning
from logwharf.sources import archive
from logwharf.sources.exports import resolve_ingest_day, days_between
from logwharf.sources.replay import replay_as_landed_files, replay_as_share
from logwharf.storage.files import parked, scratch_folder, materialize
from logwharf.storage.landing import MINUTE_FOLDERS, AfterLoad
from logwharf.storage.tables import isin_null_safe
from logwharf.storage.warehouse import Warehouse


def ingest_app_day(
    spark: SparkSession,
    data_dir: str,
    *,
    app_id: str = "RETAIL01",
    date_argument: str | None = None,
    ingest_time: datetime = datetime(2025, 3, 11, 3),
) -> DataFrame:
    """Ingest one app's gzip files for one day (by default the day before the run) and return the landed rows."""
    warehouse = Warehouse.scratch(spark, "ingest-day")
    day = resolve_ingest_day(date_argument, ingest_time)
    lines = archive.read_dataset(spark, data_dir, "app_log_lines")
    day_lines = lines.filter((col("app_id") == app_id) & (col("folder_day") == day))
    with replay_as_share(day_lines) as share:
        ingest.ingest_day(
            warehouse, share, app_id, date_argument, ingest_time=ingest_time
        )
    landing_df = warehouse.landing.read()
    id_columns = key_columns(landing_df, "customerId", "eventId")
    return landing_df.select(
        *MINUTE_FOLDERS,
        "timestamp_str",
        "at_timestamp_str",
        *id_columns,
        "parsed_message",
    )


def backfill_gzip_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 3, 16),
    last: date = date(2025, 3, 19),
) -> DataFrame:
    """Run a backfill and return each file's status and its counts of read, rejected and landed lines."""
    warehouse = Warehouse.scratch(spark, "backfill")
    return ingest.ingest_exports(
        warehouse, archive.app_files(spark, data_dir), days_between(first, last)
    )


def salvage_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the readable lines from truncated or incorrectly encoded export files."""
    return recovery.salvage(
        Warehouse.scratch(spark, "salvage"), archive.app_files(spark, data_dir)
    )


def replay_buffer_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    ingest_time: datetime = archive.TOPIC_INGEST_TIME,
) -> DataFrame:
    """Replay buffer dumps into a copy of the landing table and return the recovered records."""
    warehouse = Warehouse.scratch(spark, "dump-replay")
    landing_df = archive.read_dataset(spark, data_dir, "landing_rows")
    warehouse.landing.load(landing_df.withColumn("load_id", lit("archive")))
    recovered_df = recovery.replay_dumps(
        warehouse,
        archive.read_for_parsing(spark, data_dir, "buffer_dumps"),
        ingest_time,
    )
    return recovered_df.select(
        col("source_id").alias("dump_file"),
        col("source_position").cast("int").alias("element_no"),
        *key_columns(recovered_df, "customerId", "eventId"),
        "timestamp_str",
    )


def quarantine_app_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    ingest_time: datetime = archive.EXPORTS_INGEST_TIME,
) -> DataFrame:
    """Quarantine invalid export lines and return them with their rejection reason and source file."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    quarantined_df = recovery.quarantine_lines(
        warehouse, archive.app_lines(spark, data_dir), "exports", ingest_time
    )
    return quarantined_df.selectExpr(
        "source_position AS line_id",
        "reason",
        "source_id AS source_file",
        "raw",
        "ingest_ts",
    )


def readmit_quarantined_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    event_time: datetime = datetime(2025, 3, 18, 3),
) -> DataFrame:
    """Reprocess export lines with unparseable timestamps and return the outcome for every quarantined line."""
    warehouse = Warehouse.scratch(spark, "readmission")
    ingest.land_export_lines(
        warehouse,
        archive.app_lines(spark, data_dir),
        "archive",
        archive.EXPORTS_INGEST_TIME,
    )
    recovery.readmit_lines(warehouse, event_time)
    landing_df = warehouse.landing.read([f"{recovery.READMITTED}_archive"])
    payloads = landing_df.selectExpr(
        "bigint(source_position) AS line_id",
        "timestamp_str",
        "parsed_message AS log_text",
    )
    runs = incremental.StructuredEvents(warehouse).read_runs()
    deduped_df = events.first_received(
        prefilter_by_batch_keys(runs, events.parse_events(payloads), EVENT_KEY)
    )
    matched_df = join_summary(
        deduped_df,
        warehouse.structured.read().select(*EVENT_KEY),
        EVENT_KEY,
        "left_semi",
    )
    outcomes = join_summary(
        events.with_day(payloads),
        matched_df.selectExpr("log_text", "true AS in_structured"),
        ["log_text"],
    )
    return (
        warehouse.quarantine.read()
        .select(
            col("source_position").alias("line_id"),
            (col("reason") == recovery.READMITTED).alias("readmitted"),
        )
        .join(outcomes.drop("log_text"), "line_id", "left")
        .fillna({"in_structured": False})
    )


def quarantine_atm_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    ingest_time: datetime = archive.TOPIC_INGEST_TIME,
) -> DataFrame:
    """Quarantine invalid ATM messages and return them along with those accepted despite malformed embedded JSON."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    return recovery.quarantine_messages(
        warehouse, archive.atm_messages(spark, data_dir), "topic", ingest_time
    )


def resolve_event_times(
    spark: SparkSession,
    data_dir: str,
    *,
    ingest_time: datetime = archive.EXPORTS_INGEST_TIME,
) -> DataFrame:
    """Return each app record's event time and time source in lenient mode, which falls back to the ingest time."""
    lines = archive.app_lines(spark, data_dir).withColumn(
        "ingest_ts", timestamp_literal(ingest_time)
    )
    records = validate_app_lines(lines, lenient=True, for_landing=False).filter(
        "is_record"
    )
    return records.select(
        "line_id", "time_source", "event_time", *timestamp_string_columns()
    )


def landing_all_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table with one string column per top-level key of the app records, and return selected columns."""
    records = (
        with_members(archive.app_lines(spark, data_dir), "line")
        .filter("is_record")
        .select("line_id", "members")
    )
    with parked(records) as parsed_df:
        wide_df = Warehouse.scratch(spark, "all-text").save(
            "app_records", expand_to_columns(parsed_df, ["line_id"])
        )
    selected_keys = (
        "eventId",
        "customerId",
        "receivedAt",
        "retryCount",
        "debug",
        "attributes",
        "network",
        "experiments",
    )
    return wide_df.select("line_id", *key_columns(wide_df, *selected_keys))


def flatten_atm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ATM message's embedded record into one row per leaf field."""
    messages = (
        archive.read_dataset(spark, data_dir, "atm_messages")
        .select(*MESSAGE_KEY, "msg_value")
        .distinct()
    )
    return flatten_records(
        parse_envelopes(messages),
        "message_text",
        MESSAGE_KEY,
        scratch_folder(spark, "flatten"),
    )


def atm_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ATM transaction messages into a typed table."""
    transactions = parse_transaction_messages(archive.atm_messages(spark, data_dir))
    return Warehouse.scratch(spark, "transactions").save(
        "atm_transactions", transactions
    )


def stage_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the landed rows (step 2)."""
    warehouse = Warehouse.scratch(spark, "staging")
    workflow.stage_landed_payloads(
        warehouse, archive.read_dataset(spark, data_dir, "landing_rows")
    )
    return warehouse.staging.read()


def stage_from_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table directly from the intact export files (step 2)."""
    warehouse = Warehouse.scratch(spark, "staging")
    workflow.stage_export_files(warehouse, archive.app_files(spark, data_dir))
    return warehouse.staging.read()


def day_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count table from the export lines (step 3)."""
    warehouse = Warehouse.scratch(spark, "text-counts")
    workflow.count_staged_texts(warehouse, archive.line_texts(spark, data_dir))
    return warehouse.text_counts.read()


def structured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the structured table from the export lines (step 4)."""
    warehouse = Warehouse.scratch(spark, "structured")
    workflow.structure_staged_texts(warehouse, archive.staged_lines(spark, data_dir))
    return warehouse.structured.read()


def parsed_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loaded events, including duplicates, with their rank from the ``parsed_events`` view."""
    view = workflow.create_parsed_events_view(
        archive.staged_lines(spark, data_dir).select("line_id", "log_text")
    )
    return view.select(
        "line_id",
        "tarih",
        "customerid",
        "eventid",
        "eventdisplayname",
        "clientcreationdate",
        "cs_start_hour",
        "push_key",
        "inapp_name",
        "message_string",
        "receivedat",
        "rn",
    )


def stored_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the persistent ``parsed_events`` view, populate staging, then read the view from a new session."""
    warehouse = Warehouse.scratch(spark, "view")
    view_name = workflow.store_parsed_events_view(warehouse)
    workflow.stage_landed_payloads(
        warehouse, archive.read_dataset(spark, data_dir, "landing_rows")
    )
    return apply_tuning(spark.newSession()).table(view_name)


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run steps 2 to 4 on the landed rows and return daily row counts for the staging, count and structured tables."""
    warehouse = Warehouse.scratch(spark, "workflow")
    workflow.run_steps(
        warehouse, landed=archive.read_for_parsing(spark, data_dir, "landing_rows")
    )
    counts_by_day = warehouse.text_counts.read().groupBy("tarih")
    return merge_counts(
        "tarih",
        count_by(events.with_day(warehouse.staging.read()), "tarih", "staged_rows"),
        counts_by_day.agg(
            count("*").alias("count_rows"), F.sum("adet").alias("adet_sum")
        ),
        count_by(warehouse.structured.read(), "tarih", "structured_rows"),
    )


def exports_to_structured(
    spark: SparkSession,
    data_dir: str,
    *,
    ingest_time: datetime = archive.EXPORTS_INGEST_TIME,
) -> DataFrame:
    """Ingest the export lines, run steps 2 to 4 and return the structured events."""
    warehouse = Warehouse.scratch(spark, "end-to-end")
    ingest_fn = partial(
        ingest.land_export_lines,
        warehouse,
        archive.app_lines(spark, data_dir),
        "archive",
        ingest_time,
    )
    workflow.run_with_ingest(warehouse, "archive", ingest_fn)
    return warehouse.structured.read().select(*SUMMARY_COLUMNS)


def refresh_touched_days(
    spark: SparkSession, data_dir: str, *, new_from: date = date(2025, 3, 12)
) -> DataFrame:
    """Return the structured table's daily row counts before and after applying deliveries from ``new_from`` onward."""
    table = incremental.StructuredEvents(Warehouse.scratch(spark, "refresh"))
    lines = archive.staged_lines(spark, data_dir)
    is_new = col("folder_day") >= new_from
    table.apply(lines.filter(~is_new), "earlier")
    table.publish()
    counts_before = materialize(count_by(table.plain.read(), "tarih", "rows_before"))
    table.apply(lines.filter(is_new), "new")
    rewritten_days = table.publish()
    counts = merge_counts(
        "tarih", counts_before, count_by(table.plain.read(), "tarih", "rows_after")
    )
    return counts.withColumn(
        "rewritten", coalesce(isin_null_safe("tarih", rewritten_days), lit(False))
    )


def refresh_from_landing(
    spark: SparkSession, data_dir: str, *, new_from: date = date(2025, 3, 21)
) -> DataFrame:
    """Load the landed rows in two batches, refresh incrementally after each, and return the structured events."""
    warehouse = Warehouse.scratch(spark, "refresh")
    landing_df = archive.read_for_parsing(spark, data_dir, "landing_rows")
    is_new = coalesce(col("timestamp_str") >= new_from.isoformat(), lit(False))
    for load_id, batch_df in {
        "earlier": landing_df.filter(~is_new),
        "new": landing_df.filter(is_new),
    }.items():
        warehouse.landing.load(batch_df.withColumn("load_id", lit(load_id)))
        incremental.take_in_new_loads(warehouse)
    return warehouse.structured.read().select(*SUMMARY_COLUMNS)


def rebuild_day_from_counts(
    spark: SparkSession, data_dir: str, *, day: str = "2025-03-05"
) -> DataFrame:
    """Rebuild one day partition of the structured table using only the count table."""
    warehouse = Warehouse.scratch(spark, "rebuild")
    workflow.count_staged_texts(warehouse, archive.line_texts(spark, data_dir))
    maintenance.rebuild_day(warehouse, day)
    return warehouse.structured.read([day]).select(*SUMMARY_COLUMNS)


def _create_warehouse_with_screen_events(
    spark: SparkSession, data_dir: str, label: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, label)
    warehouse.structured.append(
        maintenance.empty_day_as_null(archive.screen_events(spark, data_dir))
    )
    return warehouse


def merge_into_screen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export lines into a copy of the structured table and return inserted and skipped counts per day."""
    table = _create_warehouse_with_screen_events(spark, data_dir, "merge").structured
    return maintenance.merge_new_events(table, archive.staged_lines(spark, data_dir))


def diff_structured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the structured events that a rebuild from the exports would drop, add or change, and in which columns."""
    return maintenance.diff_against_rebuild(
        archive.screen_events(spark, data_dir), archive.staged_lines(spark, data_dir)
    )


def repair_doubled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the structured table and return daily row counts before and after."""
    return maintenance.deduplicate_table(
        _create_warehouse_with_screen_events(spark, data_dir, "repair").structured
    )


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landing files and return hourly row and file counts before and after."""
    with replay_as_landed_files(
        archive.read_dataset(spark, data_dir, "landing_rows")
    ) as folder:
        table = compaction.compact(
            Warehouse.scratch(spark, "compaction"), folder, AfterLoad("delete")
        )
    return compaction.files_per_hour(table)

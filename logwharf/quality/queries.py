"""Entry points that run the data quality audits on a folder of archived datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwharf.quality import (
    atm_topic,
    deliveries,
    losses,
    shapes,
    sketches,
    stored_tables,
)
from logwharf.sources import archive
from logwharf.storage.files import scratch_folder
from logwharf.storage.landing import LandingFolder
from logwharf.storage.warehouse import Warehouse


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines read, accepted and rejected per export file, day folder and app, and in total."""
    return deliveries.count_ingested_lines(archive.app_lines(spark, data_dir))


def resolve_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the day folder of each daily ingest run and report whether it contains data."""
    runs, lines = (
        archive.read_dataset(spark, data_dir, name)
        for name in ("ingest_runs", "app_log_lines")
    )
    return deliveries.locate_runs(runs, lines)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that were redelivered under a different name or day."""
    return deliveries.find_redelivered_files(archive.app_lines(spark, data_dir))


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event day's completeness by delivery day, to help size the lookback window of a refresh."""
    return deliveries.tabulate_late_arrivals(archive.app_lines(spark, data_dir))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device-to-server lag percentiles per platform and app version."""
    return deliveries.measure_delivery_lag(archive.app_lines(spark, data_dir))


def reconcile_line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery day's lines by outcome: loaded into the structured table, or dropped and why."""
    return losses.trace_line_fates(archive.staged_lines(spark, data_dir))


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events and the line that deduplication keeps for each."""
    return losses.find_duplicate_events(archive.staged_lines(spark, data_dir))


def covered_session_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the session stops that step 4 drops because they have a matching view."""
    return losses.find_covered_stops(archive.staged_lines(spark, data_dir))


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per typed field, the missing values and the values that step 4 converts to null."""
    return losses.count_conversion_failures(archive.staged_lines(spark, data_dir))


def event_name_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all event names in the exports and whether step 4 loads them."""
    return losses.list_event_names(archive.staged_lines(spark, data_dir))


def schema_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types that each app version sends."""
    return shapes.describe_drift(archive.app_lines(spark, data_dir))


def landing_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the merged schema of landed app and ATM batches, including each column's source JSON types."""
    texts_by_source = {
        "app": archive.app_lines(spark, data_dir).selectExpr("line AS text"),
        "atm": archive.atm_messages(spark, data_dir).selectExpr("msg_value AS text"),
    }
    folder = LandingFolder(
        scratch_folder(spark, "schema-union") / "batches", by_minute=False
    )
    shapes.land_with_key_types(folder, texts_by_source)
    return shapes.profile_landed_keys(folder.read(), list(texts_by_source))


def check_screen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per validation rule in the structured table and save the failing rows to ``failing_events``."""
    events = archive.screen_events(spark, data_dir)
    failing = Warehouse.scratch(spark, "validation").save(
        "failing_events", stored_tables.find_failing_rows(events)
    )
    return stored_tables.count_rule_failures(events, failing)


def compression_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows with each codec, read them back, and report content metrics and file size."""
    landed = archive.read_dataset(spark, data_dir, "landing_rows")
    return stored_tables.compare_codecs(landed, scratch_folder(spark, "codecs"))


def reflushed_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landed files written by flush retries, which inflate the counts of step 3."""
    return stored_tables.find_reflushed_files(
        archive.read_dataset(spark, data_dir, "landing_rows")
    )


def atm_sender_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ATM's message retries, which inflate its transaction totals."""
    return atm_topic.count_sender_retries(archive.atm_messages(spark, data_dir))


def atm_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and re-read messages per topic partition."""
    return atm_topic.audit_offsets(
        archive.read_dataset(spark, data_dir, "atm_messages")
    )


def atm_error_bursts(
    spark: SparkSession, data_dir: str, *, tolerance: int = atm_topic.ERROR_TOLERANCE
) -> DataFrame:
    """Find ranges of the topic with too many consecutive invalid messages."""
    return atm_topic.find_error_bursts(archive.atm_messages(spark, data_dir), tolerance)


def atm_silent_terminals(
    spark: SparkSession,
    data_dir: str,
    *,
    checked_at: datetime = datetime(2025, 3, 22, 2)
) -> DataFrame:
    """Find gaps of more than 30 minutes in which an ATM sent no messages."""
    return atm_topic.find_silences(archive.atm_messages(spark, data_dir), checked_at)


def approx_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of duplicate lines in each delivery."""
    return sketches.estimate_repeats(
        archive.read_dataset(spark, data_dir, "app_log_lines")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer IDs in the exports, such as those of shared or malfunctioning devices."""
    return sketches.estimate_heavy_customers(archive.app_lines(spark, data_dir))


def sample_customer_lines(
    spark: SparkSession, data_dir: str, *, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all lines for a deterministic sample of customers, for testing pipeline steps on complete histories."""
    return sketches.sample_customers(archive.app_lines(spark, data_dir), rate, seed)

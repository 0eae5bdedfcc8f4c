"""Readers for archived datasets, each stored as ``<name>.parquet`` in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwharf.schemas import STRUCTURED_EVENTS_SCHEMA
from logwharf.session import apply_tuning
from logwharf.storage.files import Location

DATASETS = {
    "app_log_lines": "line_id bigint, app_id string, folder_day date, file_name string, line string",
    "app_log_files": "file_path string, modified_at timestamp_ntz, content binary",
    "app_log_uploads": "file_path string, modified_at timestamp_ntz, content binary",
    "atm_messages": "partition_no bigint, offset_no bigint, broker_time timestamp_ntz, msg_value string",
    "landing_rows": """
        landed_file string, timestamp_str string, at_timestamp_str string, customerid string, eventid string,
        message string, parsed_message string
    """,
    "buffer_dumps": "dump_file string, content string",
    "screen_events": STRUCTURED_EVENTS_SCHEMA,
    "ingest_runs": "run_id bigint, app_id string, date_arg string, started_at timestamp_ntz",
}

# Year and ingest times of the March 2025 archive. Queries default to these so that their results are reproducible.
YEAR = 2025
EXPORTS_INGEST_TIME = datetime(2025, 3, 17, 3)
TOPIC_INGEST_TIME = datetime(2025, 3, 22, 3)

# Input splits smaller than this rarely get their own Parquet row group.
_MIN_SPLIT_BYTES = 4 << 20


def dataset_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of a dataset's Parquet file or directory."""
    return Location(spark, f"{data_dir}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``DATASETS`` as stored. Also apply session tuning, since every query starts here."""
    return (
        apply_tuning(spark)
        .read.schema(DATASETS[name])
        .parquet(dataset_location(spark, data_dir, name).uri)
    )


def ensure_parallelism(df: DataFrame, location: Location) -> DataFrame:
    """Repartition ``df`` across all cores for expensive processing if its files are too small for Spark to split.

    Text compresses well, so even a few megabytes take seconds to process. Larger datasets are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if location.size() < parallelism // 2 * _MIN_SPLIT_BYTES
        else df
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``DATASETS``, repartitioning small inputs to use all cores."""
    return ensure_parallelism(
        read_dataset(spark, data_dir, name), dataset_location(spark, data_dir, name)
    )


def app_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the daily app exports, along with its source file."""
    return read_for_parsing(spark, data_dir, "app_log_lines")


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export lines with ``line`` renamed to ``log_text``, as the workflow steps expect."""
    return app_lines(spark, data_dir).withColumnRenamed("line", "log_text")


def line_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ``log_text`` of the export lines, without repartitioning, for jobs that shuffle before parsing."""
    return read_dataset(spark, data_dir, "app_log_lines").selectExpr("line AS log_text")


def app_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw binary content of the export files, with their paths on the share."""
    return read_for_parsing(spark, data_dir, "app_log_files").selectExpr(
        "*", "length(content) AS length"
    )


def app_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every export file snapshot seen by a file watcher: partial, complete, appended or re-uploaded."""
    files, uploads = (
        read_dataset(spark, data_dir, name)
        for name in ("app_log_files", "app_log_uploads")
    )
    return files.union(uploads).selectExpr(
        "*", "bigint(length(content)) length", "xxhash64(content) content_hash"
    )


def atm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ATM topic messages as consumed, including redelivered messages."""
    return read_for_parsing(spark, data_dir, "atm_messages")


def screen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived copy of the structured event table."""
    return read_dataset(spark, data_dir, "screen_events")

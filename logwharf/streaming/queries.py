"""Entry points that run the streaming jobs on a directory of archived datasets.

Each function replays a full dataset as a stream into a scratch warehouse, waits for the job to catch up, and
returns the resulting table. ``pace`` sets the batch size. All rows are available from the start of a replay,
so it never waits for the batch interval, and it processes several batches per trigger if the backlog is large.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif

from logwharf.functions.times import timestamp_literal
from logwharf.operators.all_text import key_columns
from logwharf.operators.joins import join_summary
from logwharf.plans.incremental import PublishedTable, StructuredEvents, TextCounts
from logwharf.schemas import SUMMARY_COLUMNS, MESSAGE_KEY
from logwharf.sources import archive
from logwharf.sources.replay import (
    replay_as_feed,
    replay_as_landed_files,
    replay_as_uploads,
)
from logwharf.storage.files import materialize
from logwharf.storage.landing import MINUTE_FOLDERS, AfterLoad, LandingFolder
from logwharf.storage.live_tables import LiveTable
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming.app_tables import (
    FirstReceivedEvents,
    MinuteVolumes,
    SessionTotals,
)
from logwharf.streaming.atm_tables import FailureRates, LatestStatus, UnansweredRequests
from logwharf.streaming.batches import CATCH_UP, Pace, keep_current, start_batches
from logwharf.streaming.ingest import land_app_lines, land_atm_messages
from logwharf.streaming.loader import load_folder
from logwharf.streaming.uploads import land_states


def ingest_app_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    ingest_time: datetime = archive.EXPORTS_INGEST_TIME,
) -> DataFrame:
    """Ingest the export lines of all apps and return the landing table."""
    warehouse = Warehouse.scratch(spark, "app-stream")
    with replay_as_feed(
        archive.read_dataset(spark, data_dir, "app_log_lines"),
        pace.records,
        pace.at_once,
    ) as feed:
        land_app_lines(
            warehouse, feed.stream, ingest_time=ingest_time
        ).awaitTermination()
    line_id = col("source_position").cast("bigint").alias("line_id")
    return warehouse.landing.read().select(
        line_id, "app_id", "date", "timestamp_str", "parsed_message"
    )


def stream_gzip_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    ingest_time: datetime = datetime(2025, 3, 24, 3),
) -> DataFrame:
    """Ingest partial, complete, appended and re-uploaded export files and return the landing table."""
    warehouse = Warehouse.scratch(spark, "uploads")

    def process_batch(batch_df: DataFrame, trigger_name: str) -> None:
        land_states(warehouse, batch_df, trigger_name, ingest_time=ingest_time)

    with replay_as_uploads(
        archive.app_file_states(spark, data_dir), pace.records, pace.at_once
    ) as file_states:
        start_batches(
            file_states, process_batch, warehouse.checkpoint("uploads"), CATCH_UP
        ).awaitTermination()
    return warehouse.landing.read().selectExpr(
        "source_id AS file_path", "timestamp", *MINUTE_FOLDERS, "parsed_message"
    )


def _land_topic(
    warehouse: Warehouse, data_dir: str, pace: Pace, time: datetime, *, by_minute: bool
) -> LandingFolder:
    folder = LandingFolder(warehouse.root / "atm_files", by_minute=by_minute)
    messages = archive.read_dataset(warehouse.spark, data_dir, "atm_messages")
    with replay_as_feed(messages, pace.records, pace.at_once) as feed:
        land_atm_messages(
            warehouse, feed.stream, folder, ingest_time=time
        ).awaitTermination()
    return folder


def _message_key() -> list[Column]:
    return [
        col("source_id").cast("bigint").alias("partition_no"),
        col("source_position").cast("bigint").alias("offset_no"),
    ]


def ingest_atm_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    ingest_time: datetime = archive.TOPIC_INGEST_TIME,
) -> DataFrame:
    """Ingest the ATM topic into files partitioned by minute and return their rows."""
    warehouse = Warehouse.scratch(spark, "atm-stream")
    folder = _land_topic(warehouse, data_dir, pace, ingest_time, by_minute=True)
    landing_df = folder.read(folder.columns() or warehouse.landing.columns)
    level_columns = key_columns(landing_df, "level")
    return landing_df.select(
        *_message_key(),
        *MINUTE_FOLDERS,
        "timestamp_str",
        *level_columns,
        "parsed_message",
    )


def ingest_atm_to_table(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    ingest_time: datetime = archive.TOPIC_INGEST_TIME,
) -> DataFrame:
    """Write the ATM topic to a flat directory, load and retain the files, and return the landing table."""
    warehouse = Warehouse.scratch(spark, "atm-table")
    folder = _land_topic(warehouse, data_dir, pace, ingest_time, by_minute=False)
    load_folder(warehouse, folder.location, AfterLoad("keep")).awaitTermination()
    landing_df = warehouse.landing.read()
    envelope_columns = key_columns(
        landing_df, "level", "agentBuild", "message", "host", "tags"
    )
    return landing_df.select(
        *_message_key(),
        "timestamp_str",
        "at_timestamp_str",
        "parsed_message",
        *envelope_columns,
    )


def stream_atm_write_and_load(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    ingest_time: datetime = archive.TOPIC_INGEST_TIME,
    read_at: datetime = datetime(2025, 3, 21, 23),
) -> DataFrame:
    """Write and load each batch in one consumer. Return the landing table, flagging rows visible at ``read_at``."""
    warehouse = Warehouse.scratch(spark, "atm-consumer")
    folder = LandingFolder(warehouse.root / "atm_files", by_minute=False)
    messages = archive.read_dataset(spark, data_dir, "atm_messages")
    is_before_read = col("broker_time") < timestamp_literal(read_at)
    with replay_as_feed(messages.filter(is_before_read), pace.records) as topic:
        consumer = land_atm_messages(
            warehouse,
            topic.stream,
            folder,
            pace.trigger,
            ingest_time=ingest_time,
            load=True,
        )
        try:
            consumer.processAllAvailable()
            snapshot_df = materialize(
                warehouse.landing.read()
                .select(*_message_key(), lit(True).alias("seen_early"))
                .distinct()
            )
            topic.send(messages.filter(~is_before_read))
            consumer.processAllAvailable()
        finally:
            consumer.stop()
    landing_df = warehouse.landing.read().select(
        *_message_key(), "timestamp", "timestamp_str", "parsed_message"
    )
    return join_summary(landing_df, snapshot_df, MESSAGE_KEY).fillna(
        {"seen_early": False}
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into the landing table and return its row count, payload count and time range per file."""
    warehouse = Warehouse.scratch(spark, "loader")
    with replay_as_landed_files(
        archive.read_dataset(spark, data_dir, "landing_rows")
    ) as folder:
        load_folder(warehouse, folder, AfterLoad("delete")).awaitTermination()
    event_time = nullif("timestamp_str", lit(""))
    return (
        warehouse.landing.read()
        .groupBy("landed_file")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("parsed_message") != "").alias("n_payloads"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )


def _replay_into_table(
    spark: SparkSession, data_dir: str, dataset: str, kind: type[LiveTable], pace: Pace
) -> DataFrame:
    table = kind(Warehouse.scratch(spark, kind.name))
    with replay_as_feed(
        archive.read_dataset(spark, data_dir, dataset), pace.records, pace.at_once
    ) as feed:
        keep_current(
            table, feed.stream.withColumnRenamed("line", "log_text")
        ).awaitTermination()
    if not isinstance(table, PublishedTable):
        return table.read()
    table.publish()
    return table.plain.read()


def stream_day_text_counts(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Build the text counts table incrementally from the stream of export lines."""
    return _replay_into_table(spark, data_dir, "app_log_lines", TextCounts, pace)


def stream_structured_events(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Build the structured events table incrementally. New export lines may supersede earlier rows."""
    return _replay_into_table(
        spark, data_dir, "app_log_lines", StructuredEvents, pace
    ).select(*SUMMARY_COLUMNS)


def stream_first_received(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate events of any name, keeping the earliest received record regardless of delivery order."""
    return _replay_into_table(
        spark, data_dir, "app_log_lines", FirstReceivedEvents, pace
    )


def stream_session_totals(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Return the event count, screen count and time range of each app session, open or closed."""
    return _replay_into_table(spark, data_dir, "app_log_lines", SessionTotals, pace)


def stream_minute_volumes(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Return total and late record counts per app and event minute."""
    return _replay_into_table(spark, data_dir, "app_log_lines", MinuteVolumes, pace)


def stream_atm_latest_status(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Return the latest status of each ATM transaction."""
    return _replay_into_table(spark, data_dir, "atm_messages", LatestStatus, pace)


def stream_atm_unanswered(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Return the ATM transactions whose request had no result within two minutes."""
    return _replay_into_table(spark, data_dir, "atm_messages", UnansweredRequests, pace)


def stream_atm_failure_rates(
    spark: SparkSession, data_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Return the ATM transaction failure rate per region and 15-minute sliding window."""
    return _replay_into_table(spark, data_dir, "atm_messages", FailureRates, pace)

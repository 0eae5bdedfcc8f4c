"""Health checks for the ATM topic and the hosts that produce to it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    shiftright,
    when,
)

from logwharf.functions.json_text import with_fields
from logwharf.functions.times import instant, timestamp_literal, time_bucket_index, span
from logwharf.operators.envelopes import parse_envelopes, with_inner_fields
from logwharf.operators.sequences import Sequences
from logwharf.schemas import MESSAGE_KEY

# Minimum number of consecutive invalid messages that counts as an error burst.
ERROR_TOLERANCE = 5
SILENCE_THRESHOLD = timedelta(minutes=30)
_OFFSET_BUCKET_BITS = 16


def _offset_order() -> Sequences:
    return Sequences(
        ["partition_no"], ["offset_no"], shiftright("offset_no", _OFFSET_BUCKET_BITS)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, redelivered messages and offset gaps for each topic partition."""
    offsets = messages.groupBy(*MESSAGE_KEY).agg(count("*").alias("n_reads"))
    gap = coalesce(col("offset_no") - col("previous") - 1, lit(0))
    return (
        _offset_order()
        .with_neighbours(offsets, previous=("offset_no", -1))
        .groupBy("partition_no")
        .agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.sum("n_reads").alias("n_rows"),
            count("*").alias("n_messages"),
            count_if(col("n_reads") > 1).alias("n_reread"),
            count_if(gap > 0).alias("n_gaps"),
            F.sum(gap).alias("n_missing"),
            F.max(gap).alias("largest_gap"),
        )
    )


def find_error_bursts(
    messages: DataFrame, tolerance: int = ERROR_TOLERANCE
) -> DataFrame:
    """Find runs of at least ``tolerance`` consecutive messages in a topic partition that do not parse as records."""
    deduped_df = (
        with_fields(messages, "msg_value", {"level": "level"})
        .groupBy(*MESSAGE_KEY)
        .agg(
            bool_and("is_record").alias("is_usable"),
            F.min("broker_time").alias("started_at"),
        )
    )
    runs = _offset_order().runs(
        deduped_df,
        lambda previous, current: previous["is_usable"] == current["is_usable"],
        compared=["is_usable"],
        totals={"started_at": F.min},
    )
    return runs.filter(~col("first.is_usable") & (col("n_rows") >= tolerance)).select(
        "partition_no",
        col("first.offset_no").alias("first_offset"),
        col("last.offset_no").alias("last_offset"),
        col("n_rows").alias("n_messages"),
        "started_at",
    )


def find_silences(
    messages: DataFrame, checked_at: datetime, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Find periods longer than ``threshold`` in which a host sent no messages. ``silent_until`` is null if ongoing."""
    host_messages = with_fields(
        messages, "msg_value", {"host_name": "host.name"}
    ).filter(col("host_name").isNotNull())
    # Buckets are one threshold wide, so a longer gap cannot fit in one. Only their first and last timestamps matter.
    buckets = host_messages.groupBy(
        "host_name", time_bucket_index(col("broker_time"), threshold).alias("slot")
    ).agg(
        F.min("broker_time").alias("heard_from"),
        F.max("broker_time").alias("silent_from"),
    )
    return (
        buckets.withColumn(
            "silent_until",
            lead("heard_from").over(Window.partitionBy("host_name").orderBy("slot")),
        )
        .filter(
            coalesce("silent_until", timestamp_literal(checked_at))
            > col("silent_from") + span(threshold)
        )
        .select("host_name", "silent_from", "silent_until")
    )


def count_sender_retries(messages: DataFrame) -> DataFrame:
    """Count producer retries per host: identical payloads resent at a new offset, which are ingested as duplicates.

    ``n_messages`` counts all messages that pass validation. Identical messages without a timestamp may match by
    coincidence, so that subset of ``n_retries`` is also reported as ``n_untimed_retries``.
    """
    host_messages = with_fields(messages, "msg_value", {"host_name": "host.name"}).drop(
        "is_record"
    )
    raw_timestamp = coalesce("at_timestamp", "transaction_time")
    n_retries = col("n_sent") - 1
    flag_columns = col("transaction_id").isNotNull().alias(
        "is_transaction"
    ), raw_timestamp.isNull().alias("is_untimed")
    return (
        with_inner_fields(
            parse_envelopes(host_messages), "transaction_id", "transaction_time"
        )
        .filter(
            col("is_record")
            & (raw_timestamp.isNull() | instant(raw_timestamp).isNotNull())
        )
        .groupBy("host_name", *flag_columns, "msg_value")
        .agg(count_distinct(*MESSAGE_KEY).alias("n_sent"))
        .groupBy("host_name")
        .agg(
            F.sum("n_sent").alias("n_messages"),
            F.sum(n_retries).alias("n_retries"),
            F.sum(when(col("is_transaction"), n_retries).otherwise(0)).alias(
                "n_transaction_retries"
            ),
            F.sum(when(col("is_untimed"), n_retries).otherwise(0)).alias(
                "n_untimed_retries"
            ),
        )
        .withColumn("retry_share", col("n_retries") / col("n_messages"))
    )

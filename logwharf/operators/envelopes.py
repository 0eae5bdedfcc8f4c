"""Parse ATM messages: envelopes whose ``message`` field may hold a JSON-encoded string, the *inner payload*."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logwharf.functions.evaluation import with_pushdown_barrier
from logwharf.functions.json_text import with_fields
from logwharf.functions.numbers import money
from logwharf.functions.times import instant
from logwharf.schemas import MESSAGE_KEY

REQUESTED = "requested"
FAILURES = ("declined", "failed")
RESULTS = ("approved", *FAILURES)

# Maps column names to JSON paths for the inner payload fields that the library reads.
INNER_FIELDS = {
    "terminal_id": "terminal.id",
    "region": "terminal.region",
    "transaction_id": "transaction.id",
    "transaction_type": "transaction.type",
    "status": "transaction.status",
    "currency": "transaction.currency",
    "amount": "transaction.amount",
    "transaction_time": "transaction.timestamp",
}


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``is_record``, ``at_timestamp`` and ``message_text`` (the ``message`` field, if it is a JSON string)."""
    paths = {"at_timestamp": "@timestamp", "message_text": "message"}
    return with_fields(messages, "msg_value", paths, strings_only=["message_text"])


def with_inner_fields(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Add the requested ``INNER_FIELDS`` to parsed envelopes as strings."""
    paths = {name: INNER_FIELDS[name] for name in fields}
    return with_fields(envelopes, "message_text", paths, flag="has_inner_record")


def parse_inner_records(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the message key, ``fields`` and parsed ``transaction_time`` of each delivery with an inner record."""
    records = with_inner_fields(
        parse_envelopes(messages), *fields, "transaction_time"
    ).filter("has_inner_record")
    return records.select(
        *MESSAGE_KEY,
        *fields,
        with_pushdown_barrier(instant(col("transaction_time"))).alias(
            "transaction_time"
        )
    )


def parse_transaction_messages(messages: DataFrame) -> DataFrame:
    """Return one typed row per message with a transaction id, deduplicating redelivered messages."""
    fields = (
        "terminal_id",
        "transaction_id",
        "transaction_type",
        "status",
        "currency",
        "amount",
    )
    transactions = parse_inner_records(messages, *fields).filter(
        col("transaction_id").isNotNull()
    )
    return transactions.withColumn("amount", money(col("amount"))).distinct()

"""Validate incoming records for landing and assign their event time.

App lines, ATM messages and dumped records are normalized to a common schema, *arrivals*: the input columns plus

- ``raw``: the original text, and ``parsed_message``: the payload read by downstream workflow steps;
- ``event_time``, ``time_source`` (where it came from) and ``at_time`` (the parsed ``@timestamp``);
- ``reason``: the rejection reason, or null if the record is accepted;
- ``members``: the top-level keys and values, if the arrivals are to be landed.

The input must have an ``ingest_ts`` column, which is the fallback event time for records without a timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from logwharf.functions.evaluation import with_pushdown_barrier
from logwharf.functions.json_text import split_json_array, is_json, with_members
from logwharf.functions.times import instant
from logwharf.operators.app_records import APP_FIELDS, with_app_fields
from logwharf.operators.envelopes import parse_envelopes, with_inner_fields

_APP_TIME_FIELDS = ("at_timestamp", "clientcreationdate")


def _with_event_time(
    records: DataFrame, fallback_col: str, fallback_source: str
) -> DataFrame:
    """Derive event time from ``@timestamp``, using ``fallback_col`` only if it is missing, not if it is unparseable."""
    primary_ts = col("at_timestamp")
    fallback_ts = col(fallback_col)
    parsed_ts = col("stated_time")
    time_source = (
        when(primary_ts.isNull() & fallback_ts.isNull(), "missing")
        .when(parsed_ts.isNull(), "unreadable")
        .when(primary_ts.isNotNull(), "at_timestamp")
        .otherwise(fallback_source)
    )
    return records.withColumn(
        "stated_time", with_pushdown_barrier(instant(coalesce(primary_ts, fallback_ts)))
    ).withColumns(
        {
            "time_source": time_source,
            "event_time": coalesce(parsed_ts, col("ingest_ts")),
            "at_time": when(primary_ts.isNotNull(), parsed_ts),
        }
    )


def _bad_time_reason(lenient: bool) -> Column:
    return when((col("time_source") == "unreadable") & lit(not lenient), "bad_time")


def validate_app_lines(
    lines: DataFrame, *, lenient: bool = False, for_landing: bool = True
) -> DataFrame:
    """Validate the ``line`` column of app exports and return arrivals. A null line represents a corrupt file.

    Event time comes from ``@timestamp``, falling back to ``clientCreationDate``. If it is unparseable, the line is
    rejected, or given the ingest time if ``lenient``. Audits that land no data run faster with ``for_landing=False``.
    """
    if for_landing:
        time_cols = {
            name: col("members")[APP_FIELDS[name]] for name in _APP_TIME_FIELDS
        }
        records = with_members(lines, "line").withColumns(time_cols)
    else:
        records = with_app_fields(lines, *_APP_TIME_FIELDS)
    line = col("line")
    reason = (
        when(col("is_record"), _bad_time_reason(lenient))
        .when(line.isNull(), "damaged_file")
        .when(line.rlike(r"^[ \t]*\z"), "blank")
        .when(is_json("line"), "not_object")
        .otherwise("malformed")
    )
    timestamped = _with_event_time(records, "clientcreationdate", "client")
    return timestamped.withColumns(
        {"reason": reason, "raw": line, "parsed_message": line}
    )


def validate_atm_messages(
    messages: DataFrame, *, lenient: bool = False, for_landing: bool = True
) -> DataFrame:
    """Validate ATM messages and return arrivals. An envelope without an inner JSON payload is still accepted.

    Event time comes from the envelope's ``@timestamp``, falling back to the inner ``transaction.timestamp``.
    """
    envelopes = parse_envelopes(
        with_members(messages, "msg_value").drop("is_record")
        if for_landing
        else messages
    )
    timestamped = _with_event_time(
        with_inner_fields(envelopes, "transaction_time"),
        "transaction_time",
        "transaction",
    )
    value = col("msg_value")
    payload = col("message_text")
    reason = (
        when(col("is_record"), _bad_time_reason(lenient))
        .when(value != "", "not_record")
        .otherwise("no_value")
    )
    return timestamped.withColumns(
        {
            "source_id": col("partition_no").cast("string"),
            "source_position": col("offset_no"),
            "reason": reason,
            "raw": value,
            "parsed_message": when(
                col("has_inner_record") | is_json("message_text"), payload
            ),
        }
    )


def validate_dumped_records(dumps: DataFrame) -> DataFrame:
    """Validate JSON array dump files (``dump_file``, ``content``) and return one arrival per element.

    A dumped record stores its previously assigned event time in ``timestamp``. A file that is not an array is
    rejected as a whole, as one arrival with a null position.
    """
    parsed = dumps.withColumn(
        "elements", with_pushdown_barrier(split_json_array("content"))
    )
    elements = parsed.select(
        col("dump_file").alias("source_id"),
        "ingest_ts",
        "elements",
        when(col("elements").isNull(), col("content")).alias("unreadable"),
    ).select(
        "source_id",
        "ingest_ts",
        "unreadable",
        posexplode_outer("elements").alias("place", "element"),
    )
    payloads = elements.filter(
        col("place").isNotNull() | col("unreadable").isNotNull()
    ).select(
        "source_id",
        col("place").cast("bigint").alias("source_position"),
        "ingest_ts",
        "unreadable",
        col("element").alias("parsed_message"),
    )
    # A single task splits each dump regardless of its size, so repartition to parse the elements in parallel.
    records = with_members(
        payloads.repartition("source_id", "source_position"), "parsed_message"
    )
    timestamped = records.withColumn(
        "event_time", with_pushdown_barrier(instant(col("members")["timestamp"]))
    )
    reason = (
        when(col("source_position").isNull(), "unreadable_dump")
        .when(~col("is_record"), "not_object")
        .when(col("event_time").isNull(), "bad_time")
    )
    at_time = instant(col("members")[APP_FIELDS["at_timestamp"]])
    return timestamped.withColumns(
        {
            "reason": reason,
            "at_time": at_time,
            "raw": coalesce("unreadable", "parsed_message"),
        }
    )


def prune_columns(arrivals: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only the columns needed for landing and quarantine, plus ``extra_cols``. Use before caching arrivals."""
    rejected_text = when(col("reason").isNotNull(), col("raw")).alias("raw")
    landing_cols = ("event_time", "at_time", "parsed_message", "members")
    return arrivals.select(
        "source_id",
        "source_position",
        "ingest_ts",
        "reason",
        rejected_text,
        *landing_cols,
        *extra_cols
    )


def filter_accepted(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("reason").isNull())


def rejected(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("reason").isNotNull())

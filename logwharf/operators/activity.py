"""Activity definitions over the structured table, shared by reports and models.

A *session* is identified by a customer and a non-null session id. A *visit* is a distinct entry time and screen among
a session's views. A *transition* leads from a visit to the session's next visit, or exits the app.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from logwharf.functions.times import timestamp_literal
from logwharf.operators.sequences import Sequences
from logwharf.schemas import SESSION_KEY, VIEW_STOP

# Longer durations mean the app was left open in the background and do not reflect actual usage.
MAX_DURATION_MS = 3_600_000


def filter_by_name(events: DataFrame, name: str) -> DataFrame:
    """Return the events with the given display name."""
    return events.filter(col("eventdisplayname") == name)


def filter_by_time_range(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the events whose device time is between ``start`` (inclusive) and ``end`` (exclusive)."""
    device_time = col("clientcreationdate")
    return events.filter(
        (device_time >= timestamp_literal(start))
        & (device_time < timestamp_literal(end))
    )


def filter_by_year(events: DataFrame, year: int) -> DataFrame:
    """Return the events whose device time is in ``year``, which also excludes null times and badly set clocks."""
    return filter_by_time_range(events, datetime(year, 1, 1), datetime(year + 1, 1, 1))


def activity_date() -> Column:
    return col("clientcreationdate").cast("date").alias("activity_date")


def valid_duration() -> Column:
    """Return the event duration if it is positive and at most an hour, otherwise null."""
    duration = col("duration")
    return when((duration > 0) & (duration <= MAX_DURATION_MS), duration)


def get_view_entries(events: DataFrame) -> DataFrame:
    """Return visits without deduplication, for aggregates that duplicates do not affect."""
    entry_cols = [
        col("atr_entertime").alias("entered_at"),
        col("atr_viewid").alias("view_id"),
    ]
    entries = filter_by_name(events, VIEW_STOP).select(*SESSION_KEY, *entry_cols)
    # Use explicit null checks because the dropna predicate cannot be pushed down to Parquet scans.
    for name in entries.columns:
        entries = entries.filter(col(name).isNotNull())
    return entries


def get_visits(events: DataFrame) -> DataFrame:
    """Return one row per visit, with the session key, ``entered_at`` and ``view_id``."""
    return get_view_entries(events).distinct()


def visit_order() -> Sequences:
    """Return the ordering of visits within a session: by entry time, then by screen."""
    return Sequences.in_time(SESSION_KEY, "entered_at", "view_id")


def get_transitions(events: DataFrame) -> DataFrame:
    """Return each visit with ``next_view``, the session's next screen (null for the last visit)."""
    return visit_order().with_neighbours(get_visits(events), next_view=("view_id", 1))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate that returns the non-null value with the highest count, or the smallest such value on ties."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]

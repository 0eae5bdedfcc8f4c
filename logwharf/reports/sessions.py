"""Reports on in-session activity and session concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    stack,
    struct,
    when,
)

from logwharf.functions.times import time_bucket_index, time_bucket_start, span
from logwharf.operators.activity import filter_by_name
from logwharf.operators.intervals import with_enclosing_interval
from logwharf.operators.joins import join_summary
from logwharf.operators.sequences import Sequences
from logwharf.schemas import BUTTON_CLICK, PUSH_TAP, SESSION_KEY, VIEW_STOP
from logwharf.storage.files import materialize


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(col("cs_sessionid").isNotNull())


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, event, click and visit counts, and entry and exit screens."""
    event_name = col("eventdisplayname")
    visit = col("visit")
    is_visit = (
        (event_name == VIEW_STOP)
        & col("atr_entertime").isNotNull()
        & col("atr_viewid").isNotNull()
    )
    return (
        _filter_session_events(events)
        .withColumn("visit", when(is_visit, struct("atr_entertime", "atr_viewid")))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("clientcreationdate").alias("first_event"),
            F.max("clientcreationdate").alias("last_event"),
            count("*").alias("n_events"),
            count_if(event_name == BUTTON_CLICK).alias("n_clicks"),
            count_distinct(visit).alias("n_visits"),
            F.min(visit)["atr_viewid"].alias("entry_view"),
            F.max(visit)["atr_viewid"].alias("exit_view"),
            bool_or(event_name == PUSH_TAP).alias("has_push"),
        )
    )


def cut_at_pauses(
    events: DataFrame, pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each customer's events on inactivity gaps longer than ``pause``. Timestamps must not be null.

    Such a gap cannot occur within a time bucket of length ``pause``, so the window runs over buckets instead of
    events. This bounds the size of each window partition by the date range, regardless of event volume.
    """
    time = col("clientcreationdate")
    bucket_key = ("customerid", "slot")
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    session_buckets = events.groupBy(
        "customerid", time_bucket_index(time, pause).alias("slot"), "cs_sessionid"
    ).agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        count("*").alias("n_events"),
    )
    customer_window = Window.partitionBy("customerid").orderBy("slot")
    is_same_period = col("started_at") <= lag("ended_at").over(customer_window) + span(
        pause
    )
    period_numbers = (
        session_buckets.groupBy(*bucket_key)
        .agg(*time_range_aggs)
        .withColumn("starts", when(is_same_period, 0).otherwise(1))
        .select(
            *bucket_key,
            F.sum("starts").over(customer_window).cast("int").alias("period_no"),
        )
    )
    return (
        join_summary(session_buckets, period_numbers, bucket_key, "inner")
        .groupBy("customerid", "period_no")
        .agg(
            *time_range_aggs,
            F.sum("n_events").alias("n_events"),
            count_distinct("cs_sessionid").alias("n_app_sessions"),
        )
    )


def find_hourly_peaks(events: DataFrame) -> DataFrame:
    """For each hour with a session start, return the number of starts and the peak concurrency at those starts."""
    time = col("time")
    session_intervals = (
        _filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("clientcreationdate").alias("start"),
            F.max("clientcreationdate").alias("end"),
        )
    )
    concurrency_deltas = (
        session_intervals.select(
            stack(lit(2), "start", lit(1), "end", lit(-1)).alias("time", "change")
        )
        .groupBy(time)
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_started"),
        )
    )
    # Concurrency at a timestamp counts the sessions open just before it plus those starting at it.
    n_open = col("open_after") - col("change") + col("n_started")
    peak = F.min(struct((-n_open).alias("fewer"), time))
    return (
        Sequences.in_time([], "time")
        .with_running_sum(concurrency_deltas, "open_after", "change")
        .filter(col("n_started") > 0)
        .groupBy(time_bucket_start(time, timedelta(hours=1)).alias("hour_start"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max(n_open).alias("peak_open"),
            peak["time"].alias("peak_at"),
        )
    )


def place_clicks(events: DataFrame) -> DataFrame:
    """Attribute each distinct click to the most recently entered screen still open in its session at click time."""
    columns = (
        "eventdisplayname",
        "eventid",
        "clientcreationdate",
        "atr_entertime",
        "atr_exittime",
        "atr_viewid",
    )
    # Interval matching reads clicks and views several times, so materialize them to scan the source table only once.
    events = materialize(
        events.filter(col("eventdisplayname").isin(BUTTON_CLICK, VIEW_STOP)).select(
            *SESSION_KEY, *columns
        )
    )
    clicks = (
        filter_by_name(events, BUTTON_CLICK)
        .select(*SESSION_KEY, "eventid", "clientcreationdate")
        .distinct()
    )
    attributed_clicks = with_enclosing_interval(
        clicks,
        filter_by_name(events, VIEW_STOP),
        SESSION_KEY,
        time="clientcreationdate",
        start="atr_entertime",
        end="atr_exittime",
        label="atr_viewid",
    )
    return attributed_clicks.withColumnsRenamed(
        {"atr_viewid": "view_id", "atr_entertime": "view_entered"}
    )


def find_tap_bursts(
    events: DataFrame, gap: timedelta = timedelta(seconds=1), min_taps: int = 3
) -> DataFrame:
    """Find runs of at least ``min_taps`` taps per session and button, with consecutive taps at most ``gap`` apart."""
    button_key = [*SESSION_KEY, "atr_componentid"]
    time = "clientcreationdate"
    taps = (
        filter_by_name(events, BUTTON_CLICK)
        .select(*button_key, time)
        .dropna()
        .distinct()
    )
    runs = Sequences.in_time(button_key, time).runs(
        taps, lambda prev, curr: curr[time] <= prev[time] + span(gap)
    )
    return runs.filter(col("n_rows") >= min_taps).select(
        *button_key,
        col("first")[time].alias("started_at"),
        col("last")[time].alias("ended_at"),
        col("n_rows").alias("n_taps"),
    )

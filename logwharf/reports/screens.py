"""Usage reports for screens, buttons, in-app messages and push notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from logwharf.functions.times import time_bucket_index, span
from logwharf.operators.activity import (
    most_frequent,
    filter_by_name,
    valid_duration,
    get_view_entries,
)
from logwharf.operators.joins import join_summary
from logwharf.operators.sequences import with_value_ranks
from logwharf.schemas import (
    BUTTON_CLICK,
    INAPP_CLOSE,
    PUSH_TAP,
    SESSION_KEY,
    SESSION_STOP,
    VIEW_STOP,
)

_COUNT_COLUMNS = {
    "n_views": VIEW_STOP,
    "n_clicks": BUTTON_CLICK,
    "n_session_stops": SESSION_STOP,
    "n_inapp_closes": INAPP_CLOSE,
    "n_push_taps": PUSH_TAP,
}
_DURATION_BUCKET_MS = 1 << 16


def _screen_views(events: DataFrame) -> DataFrame:
    views = filter_by_name(events, VIEW_STOP).filter(col("atr_viewid").isNotNull())
    return views.withColumn("dwell", valid_duration())


def summarise_screen_days(events: DataFrame) -> DataFrame:
    """Aggregate views, distinct viewers, and total and exact median dwell time per day and screen."""
    group_keys = ("tarih", "atr_viewid")
    dwell = col("dwell")
    views = _screen_views(events)
    usage = views.groupBy(*group_keys).agg(
        count("*").alias("n_views"),
        count_distinct("customerid").alias("n_customers"),
        count(dwell).alias("n_timed"),
        coalesce(F.sum(dwell), lit(0.0)).alias("total_ms"),
    )
    dwell_counts = (
        views.filter(dwell.isNotNull())
        .groupBy(*group_keys, dwell)
        .agg(count("*").alias("n"))
    )
    # The median rank falls within one value's rank range, or exactly between two values, which are then averaged.
    is_median = col("n_total").between(2 * col("n_below"), 2 * col("n_up_to"))
    median_values = with_value_ranks(
        dwell_counts, group_keys, "dwell", _DURATION_BUCKET_MS
    ).filter(is_median)
    return join_summary(
        usage,
        median_values.groupBy(*group_keys).agg(avg(dwell).alias("median_ms")),
        group_keys,
    )


def estimate_dwell_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per screen, with a relative rank error of at most ``rank_error``."""
    quantiles = percentile_approx("dwell", [0.5, 0.9, 0.99], int(1 / rank_error))
    quantile_columns = [
        quantiles[i].alias(name)
        for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
    ]
    timed_views = _screen_views(events).filter(col("dwell").isNotNull())
    return timed_views.groupBy("atr_viewid").agg(
        count("*").alias("n_views"), *quantile_columns
    )


def profile_hours(events: DataFrame) -> DataFrame:
    """Count events of each type and session starts for all 24 hours of the day."""
    count_aggs = [
        count_if(col("eventdisplayname") == name).alias(column)
        for column, name in _COUNT_COLUMNS.items()
    ]
    event_counts = events.groupBy(col("enter_time_hour").alias("hour_of_day")).agg(
        *count_aggs
    )
    n_sessions = count_distinct(*SESSION_KEY).alias("n_sessions")
    session_counts = events.groupBy(col("cs_start_hour").alias("hour_of_day")).agg(
        n_sessions
    )
    hours = events.sparkSession.range(0, 24, numPartitions=1).select(
        col("id").cast("int").alias("hour_of_day")
    )
    return (
        hours.join(event_counts, "hour_of_day", "left")
        .join(session_counts, "hour_of_day", "left")
        .fillna(0)
    )


def rank_buttons(events: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` buttons per screen by clicks, with their click share and most frequent label."""
    click_counts = (
        filter_by_name(events, BUTTON_CLICK)
        .filter(col("atr_componentid").isNotNull())
        .groupBy("atr_viewid", "atr_componentid", "atr_label")
        .count()
    )
    screen_totals = click_counts.groupBy("atr_viewid").agg(
        F.sum("count").alias("screen_clicks")
    )
    rank = row_number().over(
        Window.partitionBy("atr_viewid").orderBy(desc("n_clicks"), "atr_componentid")
    )
    top_buttons = (
        click_counts.groupBy("atr_viewid", "atr_componentid")
        .agg(
            F.sum("count").alias("n_clicks"),
            most_frequent("atr_label", "count").alias("label"),
        )
        .withColumn("place", rank)
        .filter(col("place") <= places)
    )
    click_share = (col("n_clicks") / col("screen_clicks")).alias("share")
    with_totals = join_summary(top_buttons, screen_totals, ["atr_viewid"])
    return with_totals.select(
        "atr_viewid", "place", "atr_componentid", "n_clicks", click_share, "label"
    )


def measure_message_exposure(events: DataFrame) -> DataFrame:
    """Aggregate close events, distinct and repeat customers, and mean display duration per in-app message."""
    close_count = col("closes")
    open_ms = valid_duration()
    return (
        filter_by_name(events, INAPP_CLOSE)
        .groupBy("message_str", "customerid")
        .agg(
            count("*").alias("closes"),
            F.sum(open_ms).alias("ms"),
            count(open_ms).alias("timed"),
        )
        .groupBy("message_str")
        .agg(
            F.sum(close_count).alias("n_closes"),
            count("*").alias("n_customers"),
            count_if(close_count > 1).alias("n_repeat_customers"),
            F.max(close_count).alias("max_per_customer"),
            try_divide(F.sum("ms"), F.sum("timed")).alias("mean_open_ms"),
        )
    )


def follow_push_taps(
    events: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count taps and follow-up visits per push notification, and find the most frequent follow-up screen.

    A follow-up is the customer's first visit at most ``within`` after a tap. With time buckets of that length, it
    falls in the tap's bucket or the next one. Each tap is replicated to both buckets and unioned with the visits,
    then a reverse-chronological window per bucket finds the next visit. This avoids a range join of taps and visits.
    """
    tap_key = ("customerid", "message_str", "time")
    time = col("time")
    taps = (
        filter_by_name(events, PUSH_TAP)
        .select("customerid", "message_str", col("clientcreationdate").alias("time"))
        .filter(time.isNotNull())
        .distinct()
        .select(
            "*",
            explode(
                array(
                    time_bucket_index(time, within), time_bucket_index(time, within) + 1
                )
            ).alias("slot"),
        )
    )
    visits = (
        get_view_entries(events)
        .select("customerid", col("entered_at").alias("time"), "view_id")
        .distinct()
        .select(
            "customerid",
            time,
            time_bucket_index(time, within).alias("slot"),
            struct(time, "view_id").alias("visit"),
        )
    )
    is_tap = col("visit").isNull()
    reverse_window = Window.partitionBy("customerid", "slot").orderBy(
        time.desc(), is_tap
    )
    follow_ups = (
        taps.unionByName(visits, allowMissingColumns=True)
        .withColumn(
            "next",
            F.min("visit").over(
                reverse_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(is_tap)
        .groupBy(*tap_key)
        .agg(
            F.min(when(col("next.time") <= time + span(within), col("next")))[
                "view_id"
            ].alias("view_id")
        )
    )
    # Grouping sets count the taps by customer and by screen in one pass.
    grouping_sets = [["message_str", "customerid"], ["message_str", "view_id"]]
    is_customer_group = col("customerid").isNotNull()
    return (
        follow_ups.groupingSets(grouping_sets, "message_str", "customerid", "view_id")
        .agg(count("*").alias("taps"))
        .groupBy("message_str")
        .agg(
            F.sum(when(is_customer_group, col("taps"))).alias("n_taps"),
            count_if(is_customer_group).alias("n_customers"),
            F.sum(when(col("view_id").isNotNull(), col("taps")).otherwise(0)).alias(
                "n_followed"
            ),
            most_frequent("view_id", "taps").alias("top_view"),
        )
    )

"""Active customer, retention and app version reports.

Windows partitioned by customer in this module run over distinct dates or weeks, so partition size is bounded by
the date range regardless of how many events a customer has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from logwharf.functions.times import week_start
from logwharf.operators.activity import activity_date
from logwharf.operators.app_records import parse_app_records
from logwharf.operators.rollups import roll_up, with_null_row
from logwharf.schemas import APP_CRASH, SESSION_KEY

# 2^14 registers: a standard error of 0.8% in at most 16 KiB per day.
_SKETCH_BITS = 14


def count_active_customers(events: DataFrame) -> DataFrame:
    """Count events and exact distinct customers and sessions at the ``day_platform``, ``day`` and ``all`` levels."""
    return roll_up(
        events.groupBy("tarih", "dp_platform", *SESSION_KEY).count(),
        ("tarih", "dp_platform"),
        ("day_platform", "day", "all"),
        n_events=F.sum("count"),
        n_customers=count_distinct("customerid"),
        n_sessions=count_distinct(*SESSION_KEY),
    )


def count_rolling_customers(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count, per active date, new customers and exact active customers over rolling windows of ``spans`` days.

    Each active day contributes +1 on that date and -1 when the span ends or the customer is next active, whichever
    comes first. A running sum of these deltas avoids exploding each day into every window that contains it.
    """
    day = col("activity_date")
    customer_window = Window.partitionBy("customerid").orderBy("activity_date")
    active_days = events.select("customerid", activity_date()).distinct()
    gap_days = least(datediff(lead(day).over(customer_window), day), lit(max(spans)))
    gap_counts = (
        active_days.select(
            day,
            gap_days.alias("pause"),
            lag(day).over(customer_window).isNull().alias("is_new"),
        )
        .groupBy(day, "pause")
        .agg(count("*").alias("n"), count_if("is_new").alias("n_new"))
    )
    # Span 0 marks the start of an interval; every other value marks the end for that span.
    span = col("span")
    daily_deltas = (
        gap_counts.select("*", explode(lit([0, *spans])).alias("span"))
        .groupBy(date_add(day, least("pause", span)).alias("activity_date"))
        .agg(
            F.sum(when(span == 0, col("n_new"))).alias("n_new"),
            *[
                F.sum(when(span == 0, col("n")).when(span == days, -col("n"))).alias(
                    f"change_{days}"
                )
                for days in spans
            ],
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    running_totals = [
        F.sum(f"change_{days}").over(Window.orderBy(day)).alias(f"active_{days}d")
        for days in spans
    ]
    return daily_deltas.select(day, *running_totals, "n_new").filter(
        col("n_new").isNotNull()
    )


def count_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new customers, starting with the cohort's first week."""
    week = col("week")
    active_weeks = events.select(
        "customerid", week_start(activity_date()).alias("week")
    ).distinct()
    cohort_counts = (
        active_weeks.withColumn(
            "cohort_week", F.min(week).over(Window.partitionBy("customerid"))
        )
        .groupBy(
            "cohort_week",
            (datediff(week, "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("n_active"))
    )
    cohort_size = first("n_active").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    retention = (col("n_active") / cohort_size).alias("retention")
    return cohort_counts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "n_active",
        retention,
    )


def count_version_adoption(events: DataFrame) -> DataFrame:
    """Count customers per date and platform by the last app version they used on that date."""
    latest_version = F.max(struct("clientcreationdate", "dp_appversionname"))[
        "dp_appversionname"
    ]
    version_counts = (
        events.filter(
            col("dp_platform").isNotNull() & col("dp_appversionname").isNotNull()
        )
        .groupBy(activity_date(), "dp_platform", "customerid")
        .agg(latest_version.alias("dp_appversionname"))
        .groupBy("activity_date", "dp_platform", "dp_appversionname")
        .agg(count("*").alias("n_customers"))
    )
    total_customers = F.sum("n_customers").over(
        Window.partitionBy("activity_date", "dp_platform")
    )
    return version_counts.withColumn("share", col("n_customers") / total_customers)


def count_crashed_sessions(lines: DataFrame) -> DataFrame:
    """Compute the crash-free session share per platform and version. Crash events exist only in the raw lines."""
    release_cols = [
        col("dp_platform").alias("platform"),
        col("dp_appversionname").alias("app_version"),
    ]
    counts = (
        parse_app_records(
            lines,
            "dp_platform",
            "dp_appversionname",
            "cs_sessionid",
            "eventdisplayname",
        )
        .filter(col("cs_sessionid").isNotNull())
        .groupBy(*release_cols, "cs_sessionid")
        .agg(bool_or(col("eventdisplayname") == APP_CRASH).alias("has_crashed"))
        .groupBy("platform", "app_version")
        .agg(count("*").alias("n_sessions"), count_if("has_crashed").alias("n_crashed"))
    )
    return counts.withColumn(
        "crash_free_share", (col("n_sessions") - col("n_crashed")) / col("n_sessions")
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate each date to an event count and a HyperLogLog sketch of its customers."""
    # Hash first so that empty IDs are counted; the sketch skips empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customerid"), _SKETCH_BITS)
    return events.groupBy(activity_date()).agg(
        count("*").alias("n_events"), customer_sketch.alias("customers")
    )


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into event counts and estimated customers per ``day``, ``week`` and ``all``."""
    day = col("activity_date")
    periods = create_map(
        lit("day"), day, lit("week"), week_start(day), lit("all"), lit(None)
    )
    return (
        with_null_row(daily_sketches)
        .select(
            explode(periods).alias("period", "period_start"), "n_events", "customers"
        )
        .filter(col("period_start").isNotNull() | (col("period") == "all"))
        .groupBy("period", "period_start")
        .agg(
            coalesce(F.sum("n_events"), lit(0)).alias("n_events"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("est_customers"),
        )
    )

"""Forecast hourly event volume, for capacity planning and to detect missing deliveries.

An hour's forecast is its weekday's median volume, times the recent level, times the hour's share of daily volume.
Medians keep a single-day outlier, such as a campaign or an outage, from distorting the following weeks.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, median, weekday

from logwharf.functions.times import timestamp_literal, time_bucket_start, span
from logwharf.storage.files import materialize

HOUR = timedelta(hours=1)
RECENT_WINDOW = timedelta(days=14)


def backtest_volume(
    events: DataFrame, start: datetime, horizon_hours: int = 168
) -> DataFrame:
    """Return the hourly ``forecast`` and ``actual`` count from ``start`` on, training only on earlier events."""
    hour_start = col("hour_start")
    day = col("day")
    hour_bucket = time_bucket_start(col("clientcreationdate"), HOUR).alias("hour_start")
    # This aggregation leaves one row per calendar hour, regardless of the input size.
    hourly = materialize(events.groupBy(hour_bucket).agg(count("*").alias("actual")))
    history = hourly.filter(hour_start < timestamp_literal(start))

    daily = history.groupBy(hour_start.cast("date").alias("day")).agg(
        F.sum("actual").alias("volume")
    )
    daily = daily.withColumn("weekday", weekday(day))
    weekday_medians = daily.groupBy("weekday").agg(median("volume").alias("usual"))
    recent = daily.filter(day >= (start - RECENT_WINDOW).date()).join(
        weekday_medians, "weekday"
    )
    level = coalesce(
        recent.agg(median(col("volume") / col("usual"))).scalar(), lit(1.0)
    )
    baseline = coalesce("usual", daily.agg(median("volume")).scalar())

    hour_totals = history.groupBy(hour(hour_start).alias("hour")).agg(
        F.sum("actual").alias("in_hour")
    )
    hour_share = col("in_hour") / history.agg(F.sum("actual")).scalar()

    horizon = events.sparkSession.range(0, horizon_hours, numPartitions=1)
    return (
        horizon.select(
            (timestamp_literal(start) + col("id") * span(HOUR)).alias("hour_start")
        )
        .withColumns(
            {"weekday": weekday(hour_start.cast("date")), "hour": hour(hour_start)}
        )
        .join(weekday_medians, "weekday", "left")
        .join(hour_totals, "hour", "left")
        .join(hourly, "hour_start", "left")
        .select(hour_start, "actual", (baseline * level * hour_share).alias("forecast"))
        .fillna(0)
    )

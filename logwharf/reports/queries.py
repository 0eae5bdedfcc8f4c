"""Report queries that run on a directory of archived datasets.

Queries that take a ``year`` only use events whose device timestamp falls in that year. Other events have a missing
timestamp or come from a device with an incorrect clock.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwharf.functions.times import timestamp_literal
from logwharf.operators.activity import filter_by_year
from logwharf.reports import audience, customers, navigation, screens, sessions
from logwharf.sources.archive import YEAR, app_lines, screen_events
from logwharf.storage.warehouse import Warehouse


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, customers and sessions per day and platform, with daily subtotals and a grand total."""
    return audience.count_active_customers(screen_events(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count new customers and rolling 1-, 7- and 28-day active customers for each date."""
    return audience.count_rolling_customers(
        filter_by_year(screen_events(spark, data_dir), year)
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count the customers in each weekly cohort who return in later weeks."""
    return audience.count_retention(
        filter_by_year(screen_events(spark, data_dir), year)
    )


def app_version_adoption(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return the daily distribution of customers across app versions for each platform."""
    return audience.count_version_adoption(
        filter_by_year(screen_events(spark, data_dir), year)
    )


def crash_free_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crash-free session rate per platform and app version."""
    return audience.count_crashed_sessions(app_lines(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Write the ``daily_sketches`` table and use it to estimate daily, weekly and total active customers."""
    sketches = audience.build_daily_sketches(
        filter_by_year(screen_events(spark, data_dir), year)
    )
    return audience.estimate_active_customers(
        Warehouse.scratch(spark, "audience").save("daily_sketches", sketches)
    )


def screen_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, distinct viewers and dwell time per day and screen."""
    return screens.summarise_screen_days(screen_events(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of dwell time per screen."""
    return screens.estimate_dwell_quantiles(screen_events(spark, data_dir))


def hourly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each type and session starts by hour of day."""
    return screens.profile_hours(screen_events(spark, data_dir))


def top_buttons_per_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most clicked buttons on each screen."""
    return screens.rank_buttons(screen_events(spark, data_dir))


def inapp_message_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach, frequency and display duration of each in-app message."""
    return screens.measure_message_exposure(screen_events(spark, data_dir))


def push_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tap count and most common follow-up screen for each push notification."""
    return screens.follow_push_taps(screen_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ``sessions`` table, with one row per app session."""
    summary_df = sessions.summarise_sessions(screen_events(spark, data_dir))
    return Warehouse.scratch(spark, "sessions").save("sessions", summary_df)


def inactivity_sessions(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Sessionize each customer's events on inactivity gaps of over 30 minutes, regardless of app session IDs."""
    return sessions.cut_at_pauses(filter_by_year(screen_events(spark, data_dir), year))


def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return sessions.find_hourly_peaks(
        filter_by_year(screen_events(spark, data_dir), year)
    )


def clicks_within_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the screen open at the time, since many clicks have no screen ID."""
    return sessions.place_clicks(screen_events(spark, data_dir))


def repeated_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of rapid taps on the same button, which suggest that the app is unresponsive."""
    return sessions.find_tap_bursts(screen_events(spark, data_dir))


def screen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screen-to-screen transitions and app exits."""
    return navigation.count_transitions(screen_events(spark, data_dir))


def top_screen_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common four-screen navigation paths."""
    return navigation.rank_paths(screen_events(spark, data_dir))


def transfer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that pass through each step of the money transfer funnel."""
    return navigation.measure_funnel(screen_events(spark, data_dir))


def screen_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each screen in the navigation graph."""
    return navigation.rank_screens(screen_events(spark, data_dir))


def goal_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a customer on each screen goes on to complete a transfer."""
    return navigation.estimate_goal_chances(screen_events(spark, data_dir))


def customer_version_history(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Write and return the ``version_history`` table of app versions over time, per customer and platform."""
    history_df = customers.trace_versions(
        filter_by_year(screen_events(spark, data_dir), year)
    )
    return Warehouse.scratch(spark, "versions").save("version_history", history_df)


def upsert_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    new_from: datetime = datetime(2025, 2, 24)
) -> DataFrame:
    """Build the profile table from events before ``new_from``, upsert the remaining events and return the result."""
    events = filter_by_year(screen_events(spark, data_dir), year)
    is_new = col("clientcreationdate") >= timestamp_literal(new_from)
    profiles = customers.CustomerProfiles(Warehouse.scratch(spark, "profiles"))
    profiles.upsert(events.filter(~is_new))
    profiles.upsert(events.filter(is_new))
    return profiles.read()


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by shared devices."""
    return customers.link_by_device(app_lines(spark, data_dir))

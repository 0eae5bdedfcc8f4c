"""Registries of named queries on archived datasets, warehouse reports and export share audits."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logwharf.models import queries as models
from logwharf.models.unusual_sessions import score_sessions
from logwharf.plans import queries as plans
from logwharf.quality import deliveries, losses, shapes, sketches, stored_tables
from logwharf.quality import queries as quality
from logwharf.reports import audience, customers, navigation, screens, sessions
from logwharf.reports import queries as reports
from logwharf.streaming import queries as streaming

Analysis = Callable[[DataFrame], DataFrame]

# Each query takes a SparkSession and a directory of archived datasets.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, quality, reports, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _on_timestamped_events(report: Analysis) -> Analysis:
    return lambda events: report(events.filter("clientcreationdate IS NOT NULL"))


def _on_staged_lines(audit: Analysis) -> Analysis:
    return lambda lines: audit(lines.withColumnRenamed("line", "log_text"))


# Each report takes a DataFrame of rows from the structured table.
REPORTS: dict[str, Analysis] = {
    "daily_active_customers": audience.count_active_customers,
    "rolling_active_customers": _on_timestamped_events(
        audience.count_rolling_customers
    ),
    "retention_cohorts": _on_timestamped_events(audience.count_retention),
    "app_version_adoption": _on_timestamped_events(audience.count_version_adoption),
    "customer_version_history": _on_timestamped_events(customers.trace_versions),
    "screen_usage_daily": screens.summarise_screen_days,
    "approx_dwell_quantiles": screens.estimate_dwell_quantiles,
    "hourly_usage_profile": screens.profile_hours,
    "top_buttons_per_screen": screens.rank_buttons,
    "inapp_message_exposure": screens.measure_message_exposure,
    "push_follow_up": screens.follow_push_taps,
    "session_summary": sessions.summarise_sessions,
    "inactivity_sessions": _on_timestamped_events(sessions.cut_at_pauses),
    "peak_concurrent_sessions": _on_timestamped_events(sessions.find_hourly_peaks),
    "clicks_within_views": sessions.place_clicks,
    "repeated_taps": sessions.find_tap_bursts,
    "screen_transitions": navigation.count_transitions,
    "top_screen_paths": navigation.rank_paths,
    "transfer_funnel": navigation.measure_funnel,
    "screen_rank": navigation.rank_screens,
    "goal_reach_probability": navigation.estimate_goal_chances,
    "flag_unusual_sessions": score_sessions,
    "failing_events": stored_tables.find_failing_rows,
}

# Each audit takes a DataFrame of export lines.
AUDITS: dict[str, Analysis] = {
    "ingest_row_counts": deliveries.count_ingested_lines,
    "redelivered_files": deliveries.find_redelivered_files,
    "late_arrival_matrix": deliveries.tabulate_late_arrivals,
    "delivery_lag_percentiles": deliveries.measure_delivery_lag,
    "reconcile_line_fates": _on_staged_lines(losses.trace_line_fates),
    "covered_session_stops": _on_staged_lines(losses.find_covered_stops),
    "conversion_failures": _on_staged_lines(losses.count_conversion_failures),
    "event_name_census": _on_staged_lines(losses.list_event_names),
    "schema_drift_by_version": shapes.describe_drift,
    "approx_repeat_share": sketches.estimate_repeats,
    "approx_heavy_customers": sketches.estimate_heavy_customers,
    "crash_free_sessions": audience.count_crashed_sessions,
    "linked_customers": customers.link_by_device,
}

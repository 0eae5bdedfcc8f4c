"""Audits of data that step 4 drops or silently changes. ``staged`` holds export lines, with text in ``log_text``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    inline,
    lit,
    row_number,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from logwharf.functions.numbers import number
from logwharf.functions.times import epoch_millis, wall_time
from logwharf.operators import events
from logwharf.operators.app_records import APP_FIELDS, parse_app_records
from logwharf.operators.joins import join_summary
from logwharf.schemas import EVENT_KEY, LOADED_EVENT_NAMES, SESSION_STOP, VIEW_STOP
from logwharf.storage.files import materialize

# The conversion function that step 4 applies to each typed field.
CONVERSIONS = {
    "clientcreationdate": wall_time,
    "atr_entertime": wall_time,
    "atr_exittime": wall_time,
    "atr_duration": number,
    "cs_duration": number,
    "receivedat": epoch_millis,
    "cs_startdatetime": epoch_millis,
    "cs_stopdatetime": epoch_millis,
}

LINE_OUTCOMES = (
    "not_record",
    "no_customer",
    "other_name",
    "duplicate",
    "covered_stop",
    "loaded",
)


def trace_line_fates(staged: DataFrame) -> DataFrame:
    """Count, per delivery day, the lines loaded into the structured table and those dropped at each stage."""
    event_name = col("eventdisplayname")
    reject_reason = col("early_fate")
    parsed = events.with_event_keys(staged, "cs_sessionid", "atr_viewid").withColumn(
        "early_fate",
        when(~col("is_record"), "not_record")
        .when(col("customerid").isNull(), "no_customer")
        .when(
            event_name.isNull() | ~event_name.isin(*LOADED_EVENT_NAMES), "other_name"
        ),
    )
    # Pre-aggregate per delivery day: rejected lines to a count, the rest to each event's first received copy.
    # The windows below therefore see at most one row per day and kind, regardless of the number of duplicates.
    event_key = when(reject_reason.isNull(), struct(*EVENT_KEY)).alias("event")
    view_key = when(
        concat(*events.VIEW_MATCH_KEY).isNotNull(), struct(*events.VIEW_MATCH_KEY)
    ).alias("place")
    per_day = parsed.groupBy("folder_day", "early_fate", event_key).agg(
        F.count("*").alias("n_lines"),
        events.first_received_agg(event_name, view_key).alias("best"),
    )
    is_first = row_number().over(Window.partitionBy("event").orderBy("best")) == 1
    stop_type = when(
        col("best.eventdisplayname").isin(VIEW_STOP, SESSION_STOP),
        col("best.eventdisplayname"),
    )
    per_view_key = (
        per_day.withColumn("is_kept", reject_reason.isNull() & is_first)
        .withColumns(
            {"kind": stop_type, "place": when(stop_type.isNotNull(), col("best.place"))}
        )
        .groupBy("folder_day", "early_fate", "kind", "place")
        .agg(F.sum("n_lines").alias("n_lines"), count_if("is_kept").alias("n_kept"))
    )
    has_view = bool_or((col("kind") == VIEW_STOP) & (col("n_kept") > 0)).over(
        Window.partitionBy("place")
    )
    is_covered = (col("kind") == SESSION_STOP) & col("place").isNotNull() & has_view
    classified = per_view_key.withColumn(
        "n_covered", when(is_covered, col("n_kept")).otherwise(0)
    )
    outcome_counts = {
        **{
            outcome: when(reject_reason == outcome, col("n_lines")).otherwise(0)
            for outcome in LINE_OUTCOMES[:3]
        },
        "duplicate": when(
            reject_reason.isNull(), col("n_lines") - col("n_kept")
        ).otherwise(0),
        "covered_stop": col("n_covered"),
        "loaded": col("n_kept") - col("n_covered"),
    }
    totals = [F.sum(count).alias(outcome) for outcome, count in outcome_counts.items()]
    return classified.groupBy("folder_day").agg(
        F.sum("n_lines").alias("n_lines"), *totals
    )


def find_duplicate_events(staged: DataFrame) -> DataFrame:
    """Find duplicate event keys. One distinct text means exact duplicates; multiple event names mean a reused ID."""
    text_counts = (
        events.with_event_keys(staged)
        .filter(events.is_loaded_event())
        .groupBy(*EVENT_KEY, "eventdisplayname", "received_ms", "log_text")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("line_id"))
    )
    name_flags = [
        F.max((col("eventdisplayname") == name).cast("bigint"))
        for name in LOADED_EVENT_NAMES
    ]
    key_stats = text_counts.groupBy(*EVENT_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_texts"),
        sum(name_flags).alias("n_names"),
        F.min("received_ms").alias("first_received"),
        F.max("received_ms").alias("last_received"),
        events.first_received_agg()["line_id"].alias("kept_line_id"),
    )
    return key_stats.filter(col("n_lines") > 1)


def find_covered_stops(staged: DataFrame) -> DataFrame:
    """Find the session stops that step 4 drops, with the lost session duration and the number of matching views."""
    parsed = events.with_event_keys(
        staged.select("log_text"), "cs_sessionid", "atr_viewid", "cs_duration"
    )
    output_cols = [*EVENT_KEY, "atr_viewid", "cs_sessionid", "cs_duration"]
    deduplicated = materialize(
        events.first_received(parsed.filter(events.is_loaded_event()))
        .filter(col("eventdisplayname").isin(VIEW_STOP, SESSION_STOP))
        .select(*output_cols, "eventdisplayname")
    )
    duration = number(col("cs_duration"))
    stops = deduplicated.filter(col("eventdisplayname") == SESSION_STOP).withColumn(
        "cs_duration", duration
    )
    return join_summary(
        stops, events.count_views_by_key(deduplicated), events.VIEW_MATCH_KEY, "inner"
    ).select(*output_cols, "n_views")


def count_conversion_failures(staged: DataFrame) -> DataFrame:
    """Count missing values and conversion failures per event name and typed field."""
    records = parse_app_records(
        staged, "eventdisplayname", *CONVERSIONS, text="log_text"
    )
    failure_cols = {
        f"failed_{name}": when(convert(col(name)).isNull(), col(name))
        for name, convert in CONVERSIONS.items()
    }
    field_stats = [
        struct(
            lit(APP_FIELDS[name]).alias("path"),
            F.count("*").alias("n_records"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.count(failure_col).alias("n_failed"),
            F.min(failure_col).alias("example"),
        )
        for name, failure_col in zip(CONVERSIONS, failure_cols)
    ]
    return (
        records.filter(col("eventdisplayname").isin(*LOADED_EVENT_NAMES))
        .withColumns(failure_cols)
        .groupBy(col("eventdisplayname").alias("event_name"))
        .agg(array(*field_stats).alias("paths"))
        .select("event_name", inline("paths"))
    )


def list_event_names(staged: DataFrame) -> DataFrame:
    """List each event name with usage stats, load status and any loaded name differing only in case or padding."""
    event_name = col("event_name")
    is_loaded = coalesce(event_name.isin(*LOADED_EVENT_NAMES), lit(False))
    name_lookup = create_map(
        *[lit(text) for name in LOADED_EVENT_NAMES for text in (name.lower(), name)]
    )
    canonical_name = try_element_at(
        name_lookup, translate(trim(event_name), ascii_uppercase, ascii_lowercase)
    )
    return (
        parse_app_records(staged, "eventdisplayname", "customerid", text="log_text")
        .groupBy(col("eventdisplayname").alias("event_name"))
        .agg(
            F.count("*").alias("n_records"),
            count_distinct("customerid").alias("n_customers"),
            F.min("folder_day").alias("first_day"),
            F.max("folder_day").alias("last_day"),
        )
        .withColumns(
            {"is_loaded": is_loaded, "near_miss_of": when(~is_loaded, canonical_name)}
        )
    )

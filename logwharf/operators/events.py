"""Transform staged payloads into structured events: parse, deduplicate and drop session stops covered by a view."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    substring,
    when,
)

from logwharf.functions.json_text import build_field_projections
from logwharf.functions.numbers import number_sql
from logwharf.functions.sql_text import (
    Projections,
    apply_projections,
    build_projection_sql,
)
from logwharf.functions.times import (
    epoch_millis,
    epoch_millis_sql,
    epoch_text_sql,
    format_timestamp_millis,
    wall_time_sql,
)
from logwharf.operators.app_records import APP_FIELDS, event_day, with_app_fields
from logwharf.operators.joins import join_summary
from logwharf.operators.sequences import find_large_groups, with_row_numbers
from logwharf.schemas import (
    EVENT_KEY,
    INAPP_CLOSE,
    LOADED_EVENT_NAMES,
    PARSED_COLUMNS,
    PUSH_TAP,
    SESSION_STOP,
    STRUCTURED_COLUMNS,
    VIEW_STOP,
)

# Join key: a view covers a session stop if all of these columns match and none is null.
VIEW_MATCH_KEY = ("tarih", "customerid", "cs_sessionid", "atr_viewid")

SKEWED_GROUP_THRESHOLD = 20_000
_SKEW_SAMPLE_FRACTION = 0.005
_KEY_FIELDS = (
    "customerid",
    "eventid",
    "eventdisplayname",
    "clientcreationdate",
    "receivedat",
)
_EVENT_FIELDS = tuple(
    name for name in APP_FIELDS if name not in ("at_timestamp", "dp_deviceid")
)
_IS_LOADED = f"customerid IS NOT NULL AND eventdisplayname IN {LOADED_EVENT_NAMES}"


def select_staged_payloads(landed: DataFrame) -> DataFrame:
    """Select the non-empty payloads of landed rows as ``log_text``. Landing writes a missing payload as ``''``."""
    return landed.filter(col("parsed_message") != "").select(
        col("parsed_message").alias("log_text")
    )


def with_day(staged: DataFrame) -> DataFrame:
    """Add ``tarih``, the event day of each ``log_text``, or null if it is missing."""
    parsed = with_app_fields(staged, "clientcreationdate", text="log_text")
    return parsed.select(
        *staged.columns, event_day("clientcreationdate").alias("tarih")
    )


def count_texts(staged: DataFrame) -> DataFrame:
    """Return one row per distinct payload that has an event day, with its occurrence count in ``adet``."""
    # Aggregate first so that each distinct payload is parsed only once.
    payload_counts = staged.groupBy("log_text").agg(count("*").alias("adet"))
    return with_day(payload_counts).filter(col("tarih").isNotNull())


def with_event_keys(staged: DataFrame, *fields: str) -> DataFrame:
    """Add the deduplication key and ordering columns, ``eventdisplayname`` and any extra ``fields``."""
    parsed = with_app_fields(
        staged, *dict.fromkeys([*_KEY_FIELDS, *fields]), text="log_text"
    )
    keys = {
        "tarih": event_day("clientcreationdate"),
        "received_ms": epoch_millis(col("receivedat")),
    }
    return parsed.withColumns(keys)


def is_loaded_event() -> Column:
    """Return the structured table's filter: a non-null customer id and a name in ``LOADED_EVENT_NAMES``."""
    return expr(_IS_LOADED)


def _build_parse_projections() -> Projections:
    parsers = {
        **dict.fromkeys(("atr_duration", "cs_duration"), number_sql),
        **dict.fromkeys(
            ("clientcreationdate", "atr_entertime", "atr_exittime"), wall_time_sql
        ),
        **dict.fromkeys(
            ("cs_startdatetime", "cs_stopdatetime", "receivedat"), epoch_text_sql
        ),
    }
    return [
        *build_field_projections(
            "log_text", {name: APP_FIELDS[name] for name in _EVENT_FIELDS}
        ),
        [
            f"* EXCEPT (is_record, {', '.join(parsers)})",
            "substr(clientcreationdate, 1, 10) AS tarih",
            f"{epoch_millis_sql('receivedat')} AS received_ms",
            *(f"{parse(name)} AS {name}" for name, parse in parsers.items()),
        ],
        [
            "*",
            "coalesce(int(substr(cs_startdatetime, 12, 2)), hour(clientcreationdate)) AS cs_start_hour",
        ],
    ]


def parse_events(staged: DataFrame) -> DataFrame:
    """Parse payloads into typed columns and filter by ``is_loaded_event``, keeping duplicates and input columns."""
    return apply_projections(staged, _build_parse_projections()).filter(_IS_LOADED)


def rank_duplicates_sql(staging_table: str, block: int = SKEWED_GROUP_THRESHOLD) -> str:
    """Build a query for the ``PARSED_COLUMNS`` and ``rn`` of every event in a staging table, including duplicates.

    A SQL view cannot sample for skew, so it splits every event key. Identical payloads are counted before the shuffle
    and ranked as one row. Distinct ones are ranked within one-second buckets of receive time, offset by the row count
    of earlier buckets. The counts are then exploded back into rows, in chunks of ``block`` rebalanced across tasks.
    """
    key_cols = ", ".join(EVENT_KEY)
    output_cols = ", ".join(PARSED_COLUMNS)
    counts_sql = (
        f"(SELECT log_text, count(*) AS n FROM {staging_table} GROUP BY log_text)"
    )
    join_condition = " AND ".join(
        f"own.{name} <=> seconds.{name}" for name in (*EVENT_KEY, "second")
    )
    return f"""
        WITH texts AS (
            SELECT *, received_ms DIV 1000 AS second FROM {build_projection_sql(counts_sql, _build_parse_projections())} WHERE {_IS_LOADED}
        ), seconds AS (
            SELECT {key_cols}, second, sum(sum(n)) OVER (PARTITION BY {key_cols} ORDER BY second NULLS LAST) - sum(n) AS earlier
            FROM texts GROUP BY {key_cols}, second
        ), own AS (
            SELECT {output_cols}, n, second, sum(n) OVER (PARTITION BY {key_cols}, second ORDER BY received_ms, log_text) AS up_to
            FROM texts
        ), blocks AS (
            SELECT /*+ REBALANCE(customerid, eventid, first_rn) */ own.*, earlier + up_to AS last_rn,
                explode(sequence(earlier + up_to - n + 1, earlier + up_to, {block})) AS first_rn
            FROM own JOIN seconds ON {join_condition}
        )
        SELECT {output_cols}, explode(sequence(int(first_rn), int(least(first_rn + {block - 1}, last_rn)))) AS rn FROM blocks
    """


def rank_duplicates(events: DataFrame, skewed_groups: Sequence[int] = ()) -> DataFrame:
    """Add ``rn``, the row number per event key, ordered by receive time, payload and ``line_id`` if present."""
    tiebreakers = [
        col(name) for name in ("log_text", "line_id") if name in events.columns
    ]
    return with_row_numbers(
        events,
        "rn",
        EVENT_KEY,
        [asc_nulls_last("received_ms"), *tiebreakers],
        skewed_groups,
    )


def parse_and_rank_duplicates(
    staged: DataFrame, large_group: int = SKEWED_GROUP_THRESHOLD
) -> DataFrame:
    """Parse events and rank all duplicates, for callers that need more than the first received row.

    Heavily duplicated events, or many events without an id, would overload a single task. These skewed groups are
    detected from a small sample and ranked across tasks; every row is ranked either way.
    """
    sample = with_event_keys(staged.sample(_SKEW_SAMPLE_FRACTION, seed=0)).filter(
        is_loaded_event()
    )
    skewed_groups = find_large_groups(
        sample, EVENT_KEY, max(int(large_group * _SKEW_SAMPLE_FRACTION), 1)
    )
    return rank_duplicates(parse_events(staged), skewed_groups)


def keep_first_ranked(ranked: DataFrame) -> DataFrame:
    """Keep the rows with ``rn`` 1. Spark also applies this limit before the shuffle, so duplicates cause no skew."""
    return ranked.filter(col("rn") == 1).drop("rn")


def first_received(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the row that the server received first."""
    return keep_first_ranked(rank_duplicates(events))


def first_received_agg(*carried: Column | str) -> Column:
    """Build an aggregate that selects the same row as ``first_received``, as a struct with the ``carried`` columns."""
    missing_receive_time = col("received_ms").isNull().alias("never_received")
    return F.min(
        struct(missing_receive_time, "received_ms", "log_text", "line_id", *carried)
    )


def count_views_by_key(kept: DataFrame) -> DataFrame:
    """Count deduplicated views per ``VIEW_MATCH_KEY`` as ``n_views``, skipping keys that contain a null."""
    views = kept.filter(col("eventdisplayname") == VIEW_STOP).dropna(
        subset=list(VIEW_MATCH_KEY)
    )
    return views.groupBy(*VIEW_MATCH_KEY).agg(count("*").alias("n_views"))


def drop_covered_stops(kept: DataFrame) -> DataFrame:
    """Drop session stops whose time is already accounted for by a view of the same screen.

    Only the stops go through the anti join. ``kept`` is scanned three times, so cache it first.
    """
    is_stop = col("eventdisplayname") == SESSION_STOP
    unmatched_stops = join_summary(
        kept.filter(is_stop), count_views_by_key(kept), VIEW_MATCH_KEY, "left_anti"
    )
    return kept.filter(~is_stop).unionByName(unmatched_stops)


def to_structured(events: DataFrame, *kept: str) -> DataFrame:
    """Project events to the 29 columns of the structured table, plus any ``kept`` columns.

    Views use the screen's enter and exit times, in-app messages and push taps use a single timestamp for both, and
    clicks and session stops use the session's start and stop times.
    """
    event_name = col("eventdisplayname")
    event_time = coalesce(
        format_timestamp_millis(col("clientcreationdate")), col("receivedat")
    )

    def get_boundary_time(view_col: str, session_col: str) -> Column:
        return (
            when(event_name == VIEW_STOP, format_timestamp_millis(col(view_col)))
            .when(event_name.isin(INAPP_CLOSE, PUSH_TAP), event_time)
            .otherwise(col(session_col))
        )

    duration = when(event_name == SESSION_STOP, col("cs_duration")).otherwise(
        col("atr_duration")
    )
    derived = events.withColumns(
        {
            "message_str": when(event_name == PUSH_TAP, col("push_key")).when(
                event_name == INAPP_CLOSE, col("inapp_name")
            ),
            "enter_time": get_boundary_time("atr_entertime", "cs_startdatetime"),
            "exit_time": get_boundary_time("atr_exittime", "cs_stopdatetime"),
            "duration": coalesce(duration, lit(0.0)),
            "tarih_str": col("tarih"),
        }
    )
    with_hour = derived.withColumn(
        "enter_time_hour", substring("enter_time", 12, 2).cast("int")
    )
    return with_hour.select(*STRUCTURED_COLUMNS, *kept)


def to_deduplicated_structured(staged: DataFrame, *kept: str) -> DataFrame:
    """Apply ``to_structured`` to the first received row of each staged event. Covered stops are not dropped."""
    return to_structured(first_received(parse_events(staged.select("log_text"))), *kept)

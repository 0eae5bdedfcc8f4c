"""Timestamp parsing, formatting and arithmetic.

All timestamps are ``timestamp_ntz``. To stay independent of the session time zone, these helpers avoid
``date_format`` and ``date_trunc``: both convert through that zone and shift timestamps in a daylight saving gap.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    expr,
    floor,
    lit,
    substring,
    unix_millis,
    weekday,
    when,
)

from logwharf.functions.sql_text import sql_text

_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_LOCAL_DATE_TIME = _DATE_TIME + r"Z?\z"
_DIGITS = r"^\d+\z"

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def span(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal, converting timezone-aware values to UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return lit("1970-01-01").cast("timestamp_ntz") + millis * span(
        timedelta(milliseconds=1)
    )


def epoch_millis(text: Column) -> Column:
    """Parse a digits-only string as epoch milliseconds; return null for other input or values after year 9999."""
    millis = text.try_cast("bigint")
    return when(text.rlike(_DIGITS) & (millis <= _MAX_EPOCH_MILLIS), millis)


def parse_epoch_millis(text: Column) -> Column:
    """Parse an epoch or ISO timestamp (UTC by default) to epoch milliseconds; return null if unparseable."""
    zoned_text = when(text.rlike(_DATE_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), text).when(
        text.rlike(_DATE_TIME + r"\z"), concat(text, lit("Z"))
    )
    millis = unix_millis(zoned_text.try_cast("timestamp"))
    # A UTC offset can only push a timestamp out of range in years 0001 and 9999.
    in_range = ~substring(text, 1, 4).isin("0001", "9999") | millis.between(
        _MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS
    )
    return coalesce(when(in_range, millis), epoch_millis(text))


def instant(text: Column) -> Column:
    """Parse ``text`` to a UTC timestamp truncated to milliseconds; return null if unparseable."""
    return from_millis(parse_epoch_millis(text))


def wall_time(text: Column) -> Column:
    """Parse the first 23 characters of an ISO timestamp without time zone conversion; return null if unparseable."""
    local_text = substring(text, 1, 23)
    return when(
        local_text.rlike(_LOCAL_DATE_TIME), local_text.try_cast("timestamp_ntz")
    )


def real_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for other formats and invalid calendar dates."""
    return when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, 19)


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format a millisecond-precision timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    # The added microsecond keeps the cast from dropping trailing zeros.
    return substring(
        (timestamp + span(timedelta(microseconds=1))).cast("string"), 1, 23
    )


def epoch_millis_sql(text: str) -> str:
    """Build the SQL equivalent of ``epoch_millis``."""
    millis = f"try_cast({text} AS bigint)"
    return f"if({text} RLIKE {sql_text(_DIGITS)} AND {millis} <= {_MAX_EPOCH_MILLIS}, {millis}, NULL)"


def epoch_text_sql(text: str) -> str:
    """Build SQL that parses epoch milliseconds and formats them like ``format_timestamp_millis``."""
    timestamp = f"TIMESTAMP_NTZ '1970-01-01 00:00:00.000001' + {epoch_millis_sql(text)} * INTERVAL '0.001' SECOND"
    return f"substr(string({timestamp}), 1, 23)"


def wall_time_sql(text: str) -> str:
    """Build the SQL equivalent of ``wall_time``."""
    local_text = f"substr({text}, 1, 23)"
    return f"if({local_text} RLIKE {sql_text(_LOCAL_DATE_TIME)}, try_cast({local_text} AS timestamp_ntz), NULL)"


def _since_year_one(timestamp: Column) -> Column:
    return timestamp - lit("0001-01-01").cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return (_since_year_one(timestamp).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the clock-aligned bucket of ``duration`` (whole seconds) containing ``timestamp``."""
    return floor(_since_year_one(timestamp).cast("bigint") / duration.total_seconds())


def time_bucket_start(timestamp: Column, duration: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``duration``."""
    return lit("0001-01-01").cast("timestamp_ntz") + time_bucket_index(
        timestamp, duration
    ) * span(duration)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))

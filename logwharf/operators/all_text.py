"""Flatten schemaless records into a wide table of strings, with one column per top-level key found in the data.

Because every column is a string, batch schemas are always compatible, whatever types the apps send.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    substring,
    when,
)

from logwharf.functions.times import format_timestamp_millis, format_timestamp_seconds

# Columns added during ingestion or by Spark. Keys that collide with these names are escaped.
ADDED_COLUMNS = frozenset(
    {
        "source_id",
        "source_position",
        "app_id",
        "line_id",
        "landed_file",
        "load_id",
        "date",
        "hour",
        "minute",
        "timestamp",
        "timestamp_str",
        "at_timestamp_str",
        "parsed_message",
        "record_outline",
        "_metadata",
    }
)

_ESCAPE_PREFIX = "key__"
_PLAIN_KEY = re.compile(r"[A-Za-z0-9_@-]+")


def _escape_key(key: str) -> str:
    """Encode a key as a column name that is unique even under case-insensitive comparison."""
    return _ESCAPE_PREFIX + re.sub(
        r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key
    )


def _unescape_key(column: str) -> str:
    if not column.startswith(_ESCAPE_PREFIX):
        return column
    return re.sub(
        r"_([0-9a-f]+)_",
        lambda match: chr(int(match[1], 16)),
        column.removeprefix(_ESCAPE_PREFIX),
    )


def map_keys_to_columns(
    keys: Sequence[str], known: Collection[str] = ()
) -> dict[str, str]:
    """Map each key to a column name, given the ``known`` columns from earlier batches.

    Keys are used as is where possible. Spark column names are case-insensitive while JSON keys are not, so a
    case variant of an existing name is escaped, as are keys with special characters or reserved names.
    """
    canonical_names = {name.lower(): name for name in known}
    columns = {}
    for key in keys:
        lower = key.lower()
        is_plain = (
            _PLAIN_KEY.fullmatch(key)
            and lower not in ADDED_COLUMNS
            and not lower.startswith(_ESCAPE_PREFIX)
        )
        columns[key] = (
            key
            if is_plain and canonical_names.setdefault(lower, key) == key
            else _escape_key(key)
        )
    return columns


def key_columns(wide_df: DataFrame, *keys: str) -> list[Column]:
    """Return the columns for the given top-level keys, aliased in lowercase; ``''`` if no record had the key."""
    key_name_pairs = map_keys_to_columns(keys, wide_df.columns).items()
    return [
        (col(f"`{name}`") if name in wide_df.columns else lit("")).alias(key.lower())
        for key, name in key_name_pairs
    ]


def non_empty_keys(wide_df: DataFrame) -> Column:
    """Return an array column of the keys that have a non-empty value in each row."""
    key_exprs = [
        when(col(f"`{name}`") != "", _unescape_key(name))
        for name in wide_df.columns
        if name not in ADDED_COLUMNS
    ]
    return array_compact(array(*key_exprs)).cast("array<string>")


def discover_columns(
    records: DataFrame,
    known: Collection[str] = (),
    key_counts: Mapping[str, int] | None = None,
) -> dict[str, str]:
    """Map each key in ``members`` to a column name. A new key's most frequent case variant gets the unescaped name."""
    if key_counts is None:
        key_sets = records.groupBy(map_keys("members").alias("keys")).count()
        key_counts = dict(
            key_sets.select(explode("keys").alias("key"), "count")
            .groupBy("key")
            .sum("count")
            .collect()
        )
    return map_keys_to_columns(
        sorted(key_counts, key=lambda key: (-key_counts[key], key)), known
    )


def expand_to_columns(
    records: DataFrame,
    extra_cols: Sequence[Column | str],
    known: Collection[str] = (),
    key_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Select ``extra_cols`` and one string column per key in ``members``. Missing keys and nulls become ``''``.

    Unless ``key_counts`` provides the key frequencies, this needs an extra scan of ``records``, so cache it first.
    """
    members = col("members")
    columns = discover_columns(records, known, key_counts)
    return records.select(
        *extra_cols,
        *[coalesce(members[key], lit("")).alias(name) for key, name in columns.items()],
    )


def timestamp_string_columns() -> list[Column]:
    """Build the ``timestamp_str`` and ``at_timestamp_str`` columns for arrivals."""
    return [
        format_timestamp_seconds(col("event_time")).alias("timestamp_str"),
        coalesce(format_timestamp_seconds(col("at_time")), lit("")).alias(
            "at_timestamp_str"
        ),
    ]


def minute_partition_columns(timestamp_str: Column) -> list[Column]:
    """Extract ``date``, ``hour`` and ``minute`` from a timestamp string, zero-padded to match landing partitions."""
    return [
        substring(timestamp_str, 1, 10).alias("date"),
        substring(timestamp_str, 12, 2).alias("hour"),
        substring(timestamp_str, 15, 2).alias("minute"),
    ]


def to_landing_rows(
    arrivals: DataFrame,
    known: Collection[str] = (),
    key_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Convert accepted arrivals to string columns: lineage, minute partition, timestamps, payload and one per key."""
    lineage_cols = [
        name
        for name in ("source_id", "source_position", "app_id", "load_id")
        if name in arrivals.columns
    ]
    extra_cols = [
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*lineage_cols, "parsed_message")
        ],
        *minute_partition_columns(format_timestamp_seconds(col("event_time"))),
        format_timestamp_millis(col("event_time")).alias("timestamp"),
        *timestamp_string_columns(),
    ]
    return expand_to_columns(arrivals, extra_cols, known, key_counts)

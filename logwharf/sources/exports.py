"""Readers for daily app exports on the file share, partitioned as ``appId=<app>/year=yyyy/month=MM/day=dd/*.gz``."""

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    unix_millis,
    when,
)

from logwharf.functions.times import from_millis, real_date
from logwharf.sources.folders import read_files, watch_files
from logwharf.sources.gzip_lines import decompress_intact_files
from logwharf.storage.files import Location

_EXPORT_PATH_PATTERN = r"appId=([^/]*)/year=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]*\z"

# Estimated size of a record in a gzip export. File streams are limited by bytes, as record counts are unknown up front.
COMPRESSED_BYTES_PER_RECORD = 100


def resolve_ingest_day(date_argument: str | None, now: datetime) -> date:
    """Return the date to ingest: the given ``yyyy-MM-dd`` argument, or yesterday by default."""
    if not date_argument:
        return now.date() - timedelta(days=1)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", date_argument, re.ASCII):
        raise ValueError(f"{date_argument!r} is not a date of the form yyyy-MM-dd")
    return date.fromisoformat(date_argument)


def ingest_day_column(date_argument: Column, started_at: Column) -> Column:
    """Return the column equivalent of ``resolve_ingest_day`` for logged runs; null if the argument is invalid."""
    is_default = date_argument.isNull() | (date_argument == "")
    return when(is_default, date_sub(started_at.cast("date"), 1)).otherwise(
        real_date(date_argument)
    )


def days_between(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last day {last} lies before the first day {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def day_folder(app_id: Column, day: Column) -> Column:
    """Build the export partition path for an app and day; null if the day is null."""
    date_path = regexp_replace(
        day.cast("string"), r"(\d+)-(\d\d)-(\d\d)", "/year=$1/month=$2/day=$3"
    )
    return concat(lit("appId="), app_id, date_path)


def extract_app_id(file_path: Column) -> Column:
    """Extract the app ID from an export file path."""
    return regexp_extract(file_path, _EXPORT_PATH_PATTERN, 1)


def extract_delivery_day(file_path: Column) -> Column:
    """Extract the partition date from an export file path; null if the file is not in a day partition."""
    return real_date(
        concat_ws(
            "-",
            *[
                regexp_extract(file_path, _EXPORT_PATH_PATTERN, group)
                for group in (2, 3, 4)
            ],
        )
    )


def filter_completed_exports(
    files: DataFrame, days: Sequence[date] | None = None, app_id: str | None = None
) -> DataFrame:
    """Keep ``*.gz`` files, excluding marker files and in-progress uploads. Optionally filter by day and app."""
    path = col("file_path")
    exports = files.filter(path.endswith(".gz"))
    if days is not None:
        exports = exports.filter(
            extract_delivery_day(path)
            .cast("string")
            .isin([day.isoformat() for day in days])
        )
    return exports if app_id is None else exports.filter(extract_app_id(path) == app_id)


def _as_exports(binary_files: DataFrame) -> DataFrame:
    file_path = regexp_extract("path", _EXPORT_PATH_PATTERN, 0).alias("file_path")
    modified_at = from_millis(unix_millis("modificationTime")).alias("modified_at")
    return binary_files.select(
        file_path, modified_at, "length", "content", "uri"
    ).filter(col("file_path") != "")


def _escape_glob(name: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def read_exports(share: Location, paths: Sequence[str]) -> DataFrame:
    """Read the current content of the export files at ``paths``, relative to ``share``."""
    return _as_exports(
        read_files(
            share.spark, [_escape_glob(f"{share}/{path}") for path in paths], "*.gz"
        )
    )


def read_share(
    share: Location, days: Sequence[date] | None = None, app_id: str | None = None
) -> DataFrame:
    """Read export files for ``days`` with the schema ``gzip_lines`` expects. Only matching partitions are listed."""
    app_glob = "*" if app_id is None else _escape_glob(app_id)
    date_globs = (
        ["year=*/month=*/day=*"]
        if days is None
        else [f"{day:year=%Y/month=%m/day=%d}" for day in days]
    )
    folders = [
        folder
        for date_glob in date_globs
        for folder in share.matches(f"appId={app_glob}/{date_glob}")
    ]
    return _as_exports(read_files(share.spark, folders, "*.gz"))


def export_lines(files: DataFrame) -> DataFrame:
    """Decompress export files into lines with the schema of the archived ``app_log_lines`` dataset.

    ``line_id`` is the line number within the file. A corrupt file produces a single row with a null ``line``.
    """
    path = col("file_path")
    return (
        decompress_intact_files(filter_completed_exports(files))
        .filter(col("line_no").isNotNull() | col("is_damaged"))
        .select(
            col("line_no").alias("line_id"),
            extract_app_id(path).alias("app_id"),
            extract_delivery_day(path).alias("folder_day"),
            substring_index(path, "/", -1).alias("file_name"),
            "line",
        )
    )


def stream_share(share: Location, records_per_batch: int) -> DataFrame:
    """Stream ``export_lines`` from files arriving on a share. ``records_per_batch=0`` disables the batch size limit.

    Each path is read only once, so uploads must not be given their ``.gz`` name until they are complete.
    """
    rate_limit = (
        {"maxBytesPerTrigger": records_per_batch * COMPRESSED_BYTES_PER_RECORD}
        if records_per_batch
        else {}
    )
    return export_lines(_as_exports(watch_files(share, "*.gz", **rate_limit)))


def with_origin(lines: DataFrame) -> DataFrame:
    """Add the lineage columns ``source_id`` (the file path) and ``source_position`` to ``app_log_lines`` rows."""
    path = concat(
        day_folder(col("app_id"), col("folder_day")), lit("/"), col("file_name")
    )
    return lines.withColumns({"source_id": path, "source_position": col("line_id")})

"""Volume and latency audits for app exports. ``lines`` follows the archived ``app_log_lines`` schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, when

from logwharf.functions.evaluation import with_pushdown_barrier
from logwharf.functions.times import epoch_millis, parse_epoch_millis, wall_time
from logwharf.operators.admission import validate_app_lines
from logwharf.operators.app_records import parse_app_records
from logwharf.operators.fingerprints import find_duplicate_groups
from logwharf.operators.rollups import roll_up
from logwharf.operators.sequences import with_value_ranks
from logwharf.sources.exports import day_folder, ingest_day_column

_FILE_KEY = ("app_id", "folder_day", "file_name")
# About 17 minutes of lag, which caps each bucket at roughly a million distinct values.
_LAG_BUCKET_MS = 1 << 20


def count_ingested_lines(lines: DataFrame) -> DataFrame:
    """Count lines read, accepted and rejected at the ``file``, ``folder``, ``app`` and ``all`` levels."""
    validated = validate_app_lines(
        lines.withColumn("ingest_ts", lit(None).cast("timestamp_ntz")),
        for_landing=False,
    )
    file_counts = validated.groupBy(*_FILE_KEY).agg(
        count("*").alias("read"), count("reason").alias("rejected")
    )
    return roll_up(
        file_counts,
        _FILE_KEY,
        ("file", "folder", "app", "all"),
        n_files=count("read"),
        n_lines=F.sum("read"),
        n_accepted=F.sum("read") - F.sum("rejected"),
        n_rejected=F.sum("rejected"),
    )


def locate_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve the day folder of each logged daily ingest run, with its file count, line count and status."""
    folder_counts = lines.groupBy("app_id", col("folder_day").alias("run_day")).agg(
        count_distinct("file_name").alias("n_files"), count("*").alias("n_lines")
    )
    run_day = col("run_day")
    status = (
        when(run_day.isNull(), "bad_date")
        .when(col("n_lines") == 0, "no_files")
        .otherwise("ready")
    )
    return (
        runs.withColumn(
            "run_day", ingest_day_column(col("date_arg"), col("started_at"))
        )
        .join(folder_counts, ["app_id", "run_day"], "left")
        .fillna({"n_files": 0, "n_lines": 0})
        .withColumns({"folder": day_folder(col("app_id"), run_day), "status": status})
        .select("run_id", "run_day", "folder", "n_files", "n_lines", "status")
    )


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file of the same app, ignoring line order, and identify the original."""
    duplicates = find_duplicate_groups(
        lines, ("folder_day", "file_name"), col("line"), within=["app_id"]
    )
    original_cols = [
        "original.folder_day AS original_day",
        "original.file_name AS original_name",
    ]
    return duplicates.selectExpr(*_FILE_KEY, *original_cols, "n_rows AS n_lines")


def tabulate_late_arrivals(lines: DataFrame) -> DataFrame:
    """Count records per event day and delivery day, with the cumulative share delivered for each event day."""
    event_day = wall_time(col("clientcreationdate")).cast("date").alias("event_day")
    records = parse_app_records(lines, "clientcreationdate")
    counts = records.groupBy(event_day, "folder_day").agg(count("*").alias("n_records"))
    day_window = Window.partitionBy("event_day")
    share = F.sum("n_records").over(day_window.orderBy("folder_day")) / F.sum(
        "n_records"
    ).over(day_window)
    days_late = datediff("folder_day", "event_day").alias("days_late")
    return counts.select(
        "event_day",
        "folder_day",
        days_late,
        "n_records",
        share.alias("share_delivered"),
    )


def measure_delivery_lag(
    lines: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of device-to-server lag in milliseconds, per platform and app version.

    Spark's built-in exact percentile holds a group's values in one task's memory, so this uses cumulative counts.
    """
    column_mapping = {"dp_platform": "platform", "dp_appversionname": "app_version"}
    keys = list(column_mapping.values())
    lag = col("lag")
    lag_ms = epoch_millis(col("receivedat")) - parse_epoch_millis(
        col("clientcreationdate")
    )
    counts = (
        parse_app_records(lines, *column_mapping, "receivedat", "clientcreationdate")
        .withColumnsRenamed(column_mapping)
        .select(*keys, with_pushdown_barrier(lag_ms).alias("lag"))
        .filter(lag.isNotNull())
        .groupBy(*keys, "lag")
        .agg(count("*").alias("n"))
    )
    percentiles = [
        F.min(when(col("n_up_to") * 100 >= col("n_total") * percent, lag)).alias(
            f"p{percent}_ms"
        )
        for percent in percents
    ]
    n_negative = F.sum(when(lag < 0, col("n")).otherwise(0))
    ranked = with_value_ranks(counts, keys, "lag", _LAG_BUCKET_MS)
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_records"), n_negative.alias("n_negative"), *percentiles
    )

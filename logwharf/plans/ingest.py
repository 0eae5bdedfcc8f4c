"""Load gzip export files into the landing table, each file exactly once."""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    lit,
    raise_error,
    try_element_at,
    when,
)

from logwharf.functions.times import timestamp_literal, utc_now
from logwharf.operators.admission import (
    filter_accepted,
    validate_app_lines,
    rejected,
    prune_columns,
)
from logwharf.operators.all_text import to_landing_rows
from logwharf.operators.joins import count_by
from logwharf.sources.exports import (
    extract_app_id,
    resolve_ingest_day,
    days_between,
    extract_delivery_day,
    filter_completed_exports,
    read_share,
    with_origin,
)
from logwharf.sources.gzip_lines import decompress_intact_files
from logwharf.storage.files import (
    Location,
    cached,
    parked,
    scratch_folder,
    unsorted_writes,
)
from logwharf.storage.landing import LandingFolder
from logwharf.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINE_COUNT_COLUMNS = ("n_lines", "n_rejected", "n_landed")
# A load is the set of files that one run ingests from one day folder. Its ID is <day>_<number>_<app>.
_EXPORT_LOAD_PATTERN = re.compile(r"(?P<day>\d{4}-\d\d-\d\d)_\d+_(?P<app>.*)")
# Each batch from the file share watcher is also a load. Its ID is this prefix followed by a number.
UPLOAD_LOAD_PREFIX = "uploads_"


def land_records(
    warehouse: Warehouse, validated_df: DataFrame, *, via_minute_files: bool = False
) -> None:
    """Write rejected records to quarantine and the rest to the landing table, partitioned by ``load_id``.

    ``validated_df`` is read more than once, so it should be cached. With ``via_minute_files``, rows are first written
    to a scratch folder partitioned by ``date=/hour=/minute=``. Those files are deleted only after a successful load.
    """
    warehouse.quarantine.replace_partitions(rejected(validated_df))
    landing_df = to_landing_rows(
        filter_accepted(validated_df), warehouse.landing.columns
    )
    if not via_minute_files:
        warehouse.landing.load(landing_df)
        return
    folder = LandingFolder(
        scratch_folder(warehouse.spark, "minute-files"), codec=warehouse.codec
    )
    folder.write(landing_df)
    warehouse.landing.load(folder.read(landing_df.columns))
    folder.location.discard()


def land_export_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: str, ingest_time: datetime
) -> None:
    """Ingest decompressed lines as a single load. Expects the schema of the archived ``app_log_lines``."""
    labelled_df = with_origin(lines).withColumns(
        {"ingest_ts": timestamp_literal(ingest_time), "load_id": lit(load_id)}
    )
    validated_df = prune_columns(validate_app_lines(labelled_df), "app_id", "load_id")
    # Partition by reason so rejected lines are read without a full scan. With few reasons and one load, skip the sort.
    with unsorted_writes(warehouse.spark), parked(
        validated_df, by="reason"
    ) as materialized_df:
        land_records(warehouse, materialized_df)


def unfinished_loads(warehouse: Warehouse) -> set[str]:
    """Return the IDs of loads interrupted before they were committed to the ledger. A rerun will overwrite them."""
    load_ids = warehouse.landing.partitions() | warehouse.quarantine.partitions()
    started = {
        load_id
        for load_id in load_ids
        if _EXPORT_LOAD_PATTERN.match(load_id) or load_id.startswith(UPLOAD_LOAD_PREFIX)
    }
    return (
        started
        and started
        - warehouse.export_ledger.partitions()
        - warehouse.export_states.partitions()
    )


def _finished_loads(
    warehouse: Warehouse, days: Sequence[date], app_id: str | None
) -> dict[str, tuple[str, str]]:
    """Map each committed load ID to its ``(day, app)``, filtered by ``days`` and optionally by ``app_id``."""
    target_days = {day.isoformat() for day in days}
    folders = {
        load_id: _EXPORT_LOAD_PATTERN.match(load_id).group("day", "app")
        for load_id in warehouse.export_ledger.partitions()
    }
    return {
        load_id: (day, app)
        for load_id, (day, app) in folders.items()
        if day in target_days and app_id in (None, app)
    }


def _next_load_id(
    file_path: Column, finished_loads: dict[str, tuple[str, str]]
) -> Column:
    """Build the next load ID for a file's day folder.

    Only loads committed to the ledger advance the sequence number. A retry after an uncommitted load reuses its ID
    and overwrites the partial output. Runs for other folders never collide with that ID.
    """
    day = extract_delivery_day(file_path).cast("string")
    app = extract_app_id(file_path)
    load_counts = Counter("_".join(folder) for folder in finished_loads.values())
    count_map = create_map(
        *[lit(item) for entry in load_counts.items() for item in entry]
    ).cast("map<string,int>")
    sequence_number = coalesce(
        try_element_at(count_map, concat_ws("_", day, app)), lit(0)
    )
    return concat_ws("_", day, sequence_number, app)


def _ledger_entries(validated_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Compute line counts per file. Evaluation fails unless rejected plus landed lines equal the lines read."""
    is_line = col("source_position").isNotNull()
    source_counts = validated_df.groupBy("source_id", "length", "load_id").agg(
        when(bool_or("is_damaged"), "damaged").otherwise("ok").alias("status"),
        count_if(is_line).alias("n_lines"),
        count_if(is_line & col("reason").isNotNull()).alias("n_rejected"),
    )
    counts = source_counts.join(
        count_by(landed, "source_id", "n_landed"), "source_id", "left"
    ).fillna({"n_landed": 0})
    counts_match = col("n_lines") == col("n_rejected") + col("n_landed")
    mismatch_error = raise_error(
        concat(
            lit("the landed and rejected lines do not add up for "), col("source_id")
        )
    )
    return counts.withColumn(
        "file_path", when(counts_match, col("source_id")).otherwise(mismatch_error)
    )


def _filter_pending_files(files: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return files with no ledger entry, plus previously damaged files whose size has changed."""
    seen_df = ledger_df.selectExpr(
        "file_path AS seen_path", "length AS seen_length", "status"
    )
    return files.join(
        seen_df,
        expr("file_path = seen_path AND (status = 'ok' OR length = seen_length)"),
        "left_anti",
    )


def _latest_entries(ledger_df: DataFrame) -> DataFrame:
    """Return the latest entry per file. ``max`` works because damaged versions have zero counts and ``ok`` is final."""
    return ledger_df.groupBy("file_path").agg(
        *[F.max(name).alias(name) for name in ("status", *_LINE_COUNT_COLUMNS)]
    )


def ingest_exports(
    warehouse: Warehouse,
    files: DataFrame,
    days: Sequence[date],
    app_id: str | None = None,
    *,
    ingest_time: datetime | None = None,
    lenient: bool = False,
    via_minute_files: bool = False,
) -> DataFrame:
    """Ingest the export ``files`` for the given days that are not yet in the ledger.

    Damaged files are skipped without affecting the others, and a day with no files only logs a warning. Returns the
    ledger entry for every file on these days: ``file_path``, ``status``, ``n_lines``, ``n_rejected``, ``n_landed``.
    """
    ledger = warehouse.export_ledger
    finished_loads = _finished_loads(warehouse, days, app_id)
    new_files = filter_completed_exports(files, days, app_id)
    if finished_loads:
        new_files = _filter_pending_files(new_files, ledger.read(finished_loads))
    metadata = {
        "app_id": extract_app_id(col("file_path")),
        "load_id": _next_load_id(col("file_path"), finished_loads),
    }
    new_files = new_files.withColumns(metadata)
    # One load per day folder with new files. Collecting the IDs reads no file content, so a no-op rerun is cheap.
    if load_ids := [
        row["load_id"] for row in new_files.select("load_id").distinct().collect()
    ]:
        lines = (
            decompress_intact_files(new_files, carried=["length", *metadata])
            .withColumnsRenamed(
                {"file_path": "source_id", "line_no": "source_position"}
            )
            .withColumn("ingest_ts", timestamp_literal(ingest_time or utc_now()))
        )
        with cached(
            prune_columns(
                validate_app_lines(lines, lenient=lenient),
                "length",
                "is_damaged",
                *metadata,
            )
        ) as validated_df:
            lines_and_damaged_files = validated_df.filter(
                col("source_position").isNotNull() | col("is_damaged")
            )
            land_records(
                warehouse, lines_and_damaged_files, via_minute_files=via_minute_files
            )
            ledger.replace_partitions(
                _ledger_entries(validated_df, warehouse.landing.read(load_ids))
            )

    finished_loads = _finished_loads(warehouse, days, app_id)
    for day in sorted(
        {day.isoformat() for day in days} - {day for day, _ in finished_loads.values()}
    ):
        log.warning("no export files of %s for %s", app_id or "any app", day)
    return _latest_entries(ledger.read(finished_loads))


def log_totals(report: DataFrame) -> DataFrame:
    """Log the totals of a per-file report and return the report unchanged."""
    sums = [coalesce(F.sum(name), lit(0)) for name in _LINE_COUNT_COLUMNS]
    totals = report.agg(count("*"), count_if(col("status") == "damaged"), *sums).first()
    log.info("%d files (%d damaged) with %d lines: %d rejected, %d landed", *totals)
    return report


def ingest_day(
    warehouse: Warehouse,
    share: Location,
    app_id: str | None = None,
    date_argument: str | None = None,
    *,
    ingest_time: datetime | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Ingest one day of exports (yesterday by default) for one app or all apps. Returns the per-file report."""
    now = ingest_time or utc_now()
    days = [resolve_ingest_day(date_argument, now)]
    files = read_share(share, days, app_id)
    return log_totals(
        ingest_exports(
            warehouse,
            files,
            days,
            app_id,
            ingest_time=now,
            lenient=lenient,
            via_minute_files=True,
        )
    )


def backfill(
    warehouse: Warehouse,
    share: Location,
    first: date,
    last: date,
    app_id: str | None = None,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Ingest a date range of exports for one app or all apps in a single pass. Returns the per-file report."""
    days = days_between(first, last)
    return log_totals(
        ingest_exports(
            warehouse, read_share(share, days, app_id), days, app_id, lenient=lenient
        )
    )

"""Incrementally ingest new and modified export files without losing or duplicating lines.

A *state* is a snapshot of a file's full contents. An upload may be truncated and completed later, appended to, or
re-uploaded with some different lines. For each path, a distinct line is ingested as many times as its maximum count in
any intact state. Only occurrences beyond those of earlier states are new, so states can be processed in any order.
"""

import logging
import time
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lit,
    row_number,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from logwharf.functions.times import timestamp_literal, utc_now
from logwharf.operators.admission import (
    filter_accepted,
    validate_app_lines,
    rejected,
    prune_columns,
)
from logwharf.operators.all_text import to_landing_rows
from logwharf.operators.joins import join_summary, prefilter_by_batch_keys
from logwharf.plans.ingest import UPLOAD_LOAD_PREFIX
from logwharf.sources.exports import (
    COMPRESSED_BYTES_PER_RECORD,
    extract_app_id,
    filter_completed_exports,
    read_exports,
    read_share,
)
from logwharf.sources.gzip_lines import decompress_intact_files
from logwharf.storage.files import Location, cached, scratch_folder
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming.batches import (
    CATCH_UP,
    Pace,
    Trigger,
    batch_columns,
    start_batches,
    with_load_ids,
)

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 30
_FILE_VERSION_KEY = ("file_path", "modified_at", "length")
_STATE_COLUMNS = (*_FILE_VERSION_KEY, "content_hash", "load_id")


def _count_ingested_lines(
    warehouse: Warehouse, states: DataFrame, excluded_load_ids: Collection[str]
) -> DataFrame:
    """Count landed and quarantined occurrences of each ``line`` per path, ignoring ``excluded_load_ids``.

    Only loads containing the paths in ``states`` are read.
    """
    paths_df = states.select("file_path")
    ingested_states_df = prefilter_by_batch_keys(
        warehouse.export_states.read().filter("n_landed + n_rejected > 0"),
        paths_df,
        ["file_path"],
    )
    load_ids = [
        load_id
        for (load_id,) in ingested_states_df.select("load_id").distinct().collect()
        if load_id not in excluded_load_ids
    ]
    landed_df = warehouse.landing.read(load_ids).select("source_id", "parsed_message")
    ingested_df = landed_df.union(
        warehouse.quarantine.read(load_ids).select("source_id", "raw")
    ).toDF("file_path", "line")
    return (
        prefilter_by_batch_keys(ingested_df, paths_df, ["file_path"])
        .groupBy("file_path", "line")
        .count()
    )


def _new_lines(lines_df: DataFrame, ingested_counts_df: DataFrame) -> DataFrame:
    """Return the line occurrences not yet ingested for each path, taking each from the first state that contains it."""
    occurrence = dense_rank().over(
        Window.partitionBy(*_STATE_COLUMNS, "line").orderBy("line_no")
    )
    state_rank = row_number().over(
        Window.partitionBy("file_path", "line", "occurrence").orderBy(*_STATE_COLUMNS)
    )
    ranked_df = (
        lines_df.repartition("file_path", "line")
        .withColumn("occurrence", occurrence)
        .withColumn("place", state_rank)
    )
    deduplicated_df = join_summary(
        ranked_df.filter("place = 1"), ingested_counts_df, ["file_path", "line"]
    )
    return deduplicated_df.filter(col("occurrence") > zeroifnull("count"))


def land_states(
    warehouse: Warehouse,
    states: DataFrame,
    name: str | None = None,
    *,
    ingest_time: datetime | None = None,
    lenient: bool = False,
) -> None:
    """Write the new lines of ``states`` to landing or quarantine, and record each state in ``export_states``.

    A state has ``file_path``, ``modified_at``, ``length``, ``content`` and a ``content_hash`` that distinguishes states
    with the same path, time and length. The state records are written last and commit the load: if a run fails before
    that, the next call reuses the load ID and overwrites the partial output.

    States spanning multiple batches produce one load per batch and require their trigger's ``name``. Retrying with the
    same name reprocesses all of those loads, even if only some were committed before a failure.
    """
    load_id = (
        f"{UPLOAD_LOAD_PREFIX}{len(warehouse.export_states.partitions()):09d}"
        if name is None
        else UPLOAD_LOAD_PREFIX + name
    )
    state_table, states, load_ids = (
        warehouse.export_states,
        with_load_ids(filter_completed_exports(states), load_id),
        [load_id],
    )
    if batch_columns(states):
        load_ids = [
            batch_load_id
            for (batch_load_id,) in states.select("load_id").distinct().collect()
        ]
    metadata_columns = {
        "source_id": col("file_path"),
        "source_position": col("line_no"),
        "app_id": extract_app_id(col("file_path")),
        "ingest_ts": timestamp_literal(ingest_time or utc_now()),
    }
    with cached(
        decompress_intact_files(states, carried=_STATE_COLUMNS[1:])
    ) as lines_df:
        new_lines_df = _new_lines(
            lines_df.filter(col("line_no").isNotNull()),
            _count_ingested_lines(warehouse, states, load_ids),
        )
        # Stage the new lines on disk instead of caching: they depend on tables that are about to change.
        staging_dir = scratch_folder(warehouse.spark, "uploads")
        validated_df = validate_app_lines(
            new_lines_df.withColumns(metadata_columns), lenient=lenient
        )
        prune_columns(validated_df, "app_id", *_STATE_COLUMNS).write.parquet(
            staging_dir.uri
        )
        staged_df = warehouse.spark.read.parquet(staging_dir.uri)
        warehouse.quarantine.replace_partitions(rejected(staged_df), load_ids)
        warehouse.landing.load(
            to_landing_rows(filter_accepted(staged_df), warehouse.landing.columns),
            load_ids,
        )
        read_stats_df = lines_df.groupBy(*_STATE_COLUMNS).agg(
            expr("if(any(is_damaged), 'damaged', 'ok') AS status"),
            F.max("line_no").alias("n_lines"),
        )
        ingest_stats_df = staged_df.groupBy(*_STATE_COLUMNS).agg(
            count("reason").alias("n_rejected"),
            expr("count_if(reason IS NULL) AS n_landed"),
        )
        state_table.replace_partitions(
            join_summary(read_stats_df, ingest_stats_df, _STATE_COLUMNS).fillna(0)
        )
    staging_dir.discard()
    load_totals_df = (
        state_table.read(load_ids)
        .groupBy("load_id")
        .agg(count("*"), F.sum("n_landed"), F.sum("n_rejected"))
    )
    for totals in sorted(load_totals_df.collect()) or [(load_id, 0, 0, 0)]:
        log.info("%s: %d file states, %d lines landed, %d rejected", *totals)


def report_uploads(warehouse: Warehouse) -> DataFrame:
    """Summarize each ``file_path``: lines landed and rejected, and whether a state was corrupt and a later one intact."""
    last_damaged_at, last_intact_at = (
        expr(f"max(if(status = '{status}', modified_at, NULL))")
        for status in ("damaged", "ok")
    )
    return (
        warehouse.export_states.read()
        .groupBy("file_path")
        .agg(
            F.sum("n_landed").alias("n_landed"),
            F.sum("n_rejected").alias("n_rejected"),
            last_damaged_at.isNotNull().alias("was_damaged"),
            coalesce(last_intact_at >= last_damaged_at, lit(False)).alias("is_mended"),
        )
    )


def _batch_by_size(
    files: Iterable[Row], target_bytes: int
) -> Iterator[tuple[list[str], bool]]:
    """Yield ``(paths, is_full)`` batches, where a batch is full once it reaches ``target_bytes`` (0 for no limit)."""
    paths, batch_bytes = [], 0
    for file in files:
        paths.append(file["file_path"])
        if 0 < target_bytes <= (batch_bytes := batch_bytes + file["length"]):
            yield paths, True
            paths, batch_bytes = [], 0
    if paths:
        yield paths, False


def watch_share(
    warehouse: Warehouse,
    share: Location,
    trigger: Trigger = CATCH_UP,
    *,
    pace: Pace = Pace(),
    lenient: bool = False,
) -> StreamingQuery:
    """Ingest files on a share with a new modification time or length, once a batch fills or ``pace.seconds`` elapse.

    Spark's file source processes each path only once, so this stream acts only as a timer, and the share is polled at
    most every ``POLL_INTERVAL_SECONDS``.
    """
    next_poll_at, flush_deadline = 0.0, time.monotonic() + pace.seconds

    def poll_share(*_) -> None:
        nonlocal next_poll_at, flush_deadline
        now = time.monotonic()
        should_flush = trigger == CATCH_UP or not pace.records or now >= flush_deadline
        if now < next_poll_at and not should_flush:
            return
        next_poll_at, flush_deadline = now + POLL_INTERVAL_SECONDS, (
            now + pace.seconds if should_flush else flush_deadline
        )
        changed_df = (
            read_share(share)
            .select(*_FILE_VERSION_KEY)
            .join(warehouse.export_states.read(), list(_FILE_VERSION_KEY), "left_anti")
        )
        pending_files = changed_df.orderBy("modified_at").toLocalIterator()
        for paths, is_full in _batch_by_size(
            pending_files, pace.records * COMPRESSED_BYTES_PER_RECORD
        ):
            if is_full or should_flush:
                land_states(
                    warehouse,
                    read_exports(share, paths).withColumn("content_hash", lit(0)),
                    lenient=lenient,
                )

    timer_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_batches(timer_df, poll_share, warehouse.checkpoint("share"), trigger)

"""Exactly-once streaming ingestion of app exports and ATM messages.

Late data is never dropped: each record is stored under its own event time, regardless of when it arrives.
"""

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    map_keys,
    posexplode_outer,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logwharf.functions.times import from_millis, timestamp_literal
from logwharf.operators.admission import (
    filter_accepted,
    validate_app_lines,
    validate_atm_messages,
    rejected,
    prune_columns,
)
from logwharf.operators.all_text import to_landing_rows
from logwharf.sources.exports import with_origin
from logwharf.storage.files import cached
from logwharf.storage.landing import LandingFolder
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming.batches import (
    CATCH_UP,
    Trigger,
    batch_columns,
    start_batches,
    with_load_ids,
)
from logwharf.streaming.loader import load_files

log = logging.getLogger(__name__)

# Called with a trigger's accepted records, their key counts, the trigger name, and the ``load_id`` of each batch.
_BatchWriter = Callable[[DataFrame, Counter[str], str, list[str]], None]


def _with_ingest_time(stream: DataFrame, ingest_time: datetime | None) -> DataFrame:
    # In a stream, current_timestamp() is the batch timestamp, which Spark checkpoints and reuses on replay.
    batch_time = from_millis(unix_millis(current_timestamp()))
    return stream.withColumn(
        "ingest_ts",
        batch_time if ingest_time is None else timestamp_literal(ingest_time),
    )


def _collect_batch_stats(
    df: DataFrame,
) -> tuple[Counter[str], Counter[str], Counter[str]]:
    """Count rows read and rejected per load, and key occurrences in accepted rows, in a single pass."""
    is_rejected = col("reason").isNotNull()
    keys = posexplode_outer(when(~is_rejected, map_keys("members"))).alias(
        "place", "key"
    )
    # Keep load_id only on the first exploded key, so that each record is counted once.
    first_key_load_id = expr("if(place > 0, NULL, load_id)")
    counts_df = (
        df.select("load_id", "reason", keys)
        .groupBy(first_key_load_id, is_rejected, "key")
        .count()
    )
    n_read = Counter()
    n_rejected = Counter()
    key_counts = Counter()
    for load_id, is_rejected_group, key, count in counts_df.collect():
        if load_id is not None:
            n_read[load_id] += count
            n_rejected[load_id] += count if is_rejected_group else 0
        if key is not None:
            key_counts[key] += count
    return n_read, n_rejected, key_counts


def _start_landing(
    warehouse: Warehouse,
    stream: DataFrame,
    write_batch: _BatchWriter,
    name: str,
    trigger: Trigger,
) -> StreamingQuery:
    quarantine = warehouse.quarantine

    def process_batch(batch_df: DataFrame, trigger_name: str) -> None:
        with cached(
            with_load_ids(batch_df, trigger_name)
        ) as tagged_df, ThreadPoolExecutor(1) as pool:
            n_read, n_rejected, key_counts = _collect_batch_stats(tagged_df)
            # Writing the few rejected rows leaves most cores idle, so run it concurrently with the main write.
            quarantine_writes = pool.map(
                quarantine.replace_partitions,
                [rejected(tagged_df)] if n_rejected.total() else [],
            )
            if n_landed := n_read - n_rejected:
                write_batch(
                    filter_accepted(tagged_df),
                    key_counts,
                    trigger_name,
                    sorted(n_landed),
                )
            list(quarantine_writes)
        for load_id in sorted(n_read) or [trigger_name]:
            log.info(
                "%s: %d read, %d landed, %d rejected",
                load_id,
                n_read[load_id],
                n_landed[load_id],
                n_rejected[load_id],
            )

    return start_batches(stream, process_batch, warehouse.checkpoint(name), trigger)


def land_app_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    trigger: Trigger = CATCH_UP,
    *,
    ingest_time: datetime | None = None,
    lenient: bool = False,
) -> StreamingQuery:
    """Append each micro-batch of export lines to the landing table, and quarantine rejected lines."""

    def write_batch(accepted_df: DataFrame, key_counts: Counter[str], *_) -> None:
        warehouse.landing.load(
            to_landing_rows(accepted_df, warehouse.landing.columns, key_counts)
        )

    validated_df = validate_app_lines(
        _with_ingest_time(with_origin(lines), ingest_time), lenient=lenient
    )
    return _start_landing(
        warehouse,
        prune_columns(validated_df, "app_id", *batch_columns(lines)),
        write_batch,
        "app_exports",
        trigger,
    )


def land_atm_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    folder: LandingFolder,
    trigger: Trigger = CATCH_UP,
    *,
    ingest_time: datetime | None = None,
    lenient: bool = False,
    load: bool = False,
) -> StreamingQuery:
    """Write each batch of the ATM topic to ``folder`` as all-string Parquet, and quarantine rejected messages.

    ``source_id`` and ``source_position`` hold a row's topic partition and offset. If ``load`` is set, a batch's files
    are also appended to the landing table before the next trigger starts, and are retained afterwards.
    """

    def write_batch(
        accepted_df: DataFrame, key_counts: Counter[str], name: str, load_ids: list[str]
    ) -> None:
        # These files will be loaded into the landing table, so match its existing column names too.
        landing_df = to_landing_rows(
            accepted_df, [*warehouse.landing.columns, *folder.columns()], key_counts
        )
        files = folder.write_batch(name, landing_df, load_ids)
        if load:
            load_files(warehouse, folder.location, files, name, landing_df.columns)

    validated_df = validate_atm_messages(
        _with_ingest_time(messages, ingest_time), lenient=lenient
    )
    return _start_landing(
        warehouse,
        prune_columns(validated_df, *batch_columns(messages)),
        write_batch,
        "atm_topic",
        trigger,
    )

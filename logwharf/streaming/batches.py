"""Micro-batch sizing, triggers and lifecycle helpers for streaming queries."""

import threading
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from logwharf.functions.times import utc_now
from logwharf.schemas import BATCH_KEY
from logwharf.storage.files import Journal, Location
from logwharf.storage.live_tables import LiveTable

# Keyword arguments for Spark's ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
CATCH_UP: Trigger = MappingProxyType({"availableNow": True})

_POLL_SECONDS = 1
# Stopping a query does not wait for its Python handler, so the next query on the same checkpoint must wait for it.
_BATCH_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class Pace:
    """Emit a batch at about ``records`` pending records (0 for no limit) or after ``seconds``, whichever comes first.

    The source determines batch boundaries, so it must be opened with the same policy. Spark's file source
    cannot wait for a batch to fill, and emits whatever is available on each poll.

    Planning and committing a trigger costs more than processing one batch. A replay with a large backlog therefore
    emits up to ``at_once`` pending batches per trigger, which are written in parallel and become visible together.
    """

    records: int = 10_000
    seconds: int = 1020
    at_once: int = 100

    @property
    def trigger(self) -> Trigger:
        """Poll frequently when batch size is capped, since one batch per interval would fall behind under load."""
        return {
            "processingTime": f"{_POLL_SECONDS if self.records else self.seconds} seconds"
        }


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    checkpoint: Location,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``handle`` with each micro-batch and its name. A restart may replay the last batch under the same name.

    Names sort in batch order. They include the checkpoint's creation time, so a stream with a new
    checkpoint, whose batch IDs restart at 0, can never overwrite the output of an earlier stream.
    """
    journal = Journal(checkpoint)
    entry = journal.read("stream") or journal.write(
        "stream", begun=f"{utc_now():%Y%m%d%H%M%S%f}"
    )
    name_prefix = f"{checkpoint.name}_{entry['begun']}"

    def handle_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with _BATCH_LOCKS[checkpoint.uri]:
            handle(batch_df, f"{name_prefix}_{batch_id:09d}")

    writer = stream.writeStream.foreachBatch(handle_with_lock).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.trigger(**trigger).start()


def with_load_ids(df: DataFrame, prefix: str) -> DataFrame:
    """Add a ``load_id`` column: ``prefix``, followed by the row's batch key if the source provides one."""
    return df.withColumn("load_id", concat_ws("_", lit(prefix), *batch_columns(df)))


def batch_columns(df: DataFrame) -> list[str]:
    """Return the column that identifies batches within a trigger, if the source provides one."""
    return [BATCH_KEY] if BATCH_KEY in df.columns else []


def keep_current(
    table: LiveTable, stream: DataFrame, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Upsert each batch of ``stream`` into ``table``, which must have been populated only by this stream."""
    checkpoint = table.warehouse.checkpoint(table.name)
    if not checkpoint.exists() and table.last_delivery:
        raise ValueError(
            f"{table.name} has rows from elsewhere, which a new stream would count again"
        )
    return start_batches(stream, table.apply, checkpoint, trigger)


def run_until(
    stop_event: threading.Event,
    start_query: Callable[[Trigger], StreamingQuery],
    pace: Pace = Pace(),
) -> None:
    """Run a streaming query until it fails or ``stop_event`` is set. On a requested stop, drain pending records."""
    if not stop_event.is_set():
        query = start_query(pace.trigger)
        while query.isActive and not stop_event.is_set():
            query.awaitTermination(_POLL_SECONDS)
        query.stop()
        query.awaitTermination()
    start_query(CATCH_UP).awaitTermination()

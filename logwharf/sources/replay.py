"""Replay archived datasets in their original source format.

A replay lets the batch and streaming jobs run on historical data, either to rebuild a warehouse or to test a change
before it sees live traffic. Rows are replayed unchanged. Any files that a replay needs are written to a scratch
folder, which is deleted afterwards.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, sha2, split, xxhash64

from logwharf.schemas import BATCH_KEY
from logwharf.sources.exports import COMPRESSED_BYTES_PER_RECORD
from logwharf.storage.files import Location, scratch_folder

# Splitting a batch into smaller files is not worth the task overhead.
_MIN_RECORDS_PER_FILE = 1000
# Spread a large backlog over at least this many triggers, so that readers see incremental progress.
_BACKLOG_STEPS = 8
# Each batch in a multi-batch trigger runs as one task, so fewer batches would leave cores idle.
_MIN_BATCHES_PER_TRIGGER = 8


@contextmanager
def _temporary_folder(rows: DataFrame) -> Iterator[Location]:
    folder = scratch_folder(rows.sparkSession, "replay")
    try:
        yield folder
    finally:
        folder.discard()


def _batches_per_trigger(n_pending: int, max_batches: int) -> int:
    if max_batches <= 1 or n_pending < 2 * _MIN_BATCHES_PER_TRIGGER:
        return 1
    return min(max(n_pending // _BACKLOG_STEPS, _MIN_BATCHES_PER_TRIGGER), max_batches)


def _with_file_batch_key(stream: DataFrame) -> DataFrame:
    return stream.withColumn(BATCH_KEY, F.hex(xxhash64("_metadata.file_name")))


class ReplaySource:
    """A source whose ``stream`` emits the rows sent to it, in batches of at most ``records`` rows (0 for no limit).

    Each trigger reads up to ``at_once`` batches. If that is more than one, ``BATCH_KEY`` identifies each row's batch.
    """

    def __init__(
        self, folder: Location, template_df: DataFrame, records: int, at_once: int = 1
    ):
        tasks_per_batch = (
            folder.spark.sparkContext.defaultParallelism if at_once == 1 else 1
        )
        n_files = min(math.ceil(records / _MIN_RECORDS_PER_FILE), tasks_per_batch)
        self._folder = folder
        self._records_per_file = records and records // n_files
        rate_limit = {"maxFilesPerTrigger": n_files * at_once} if records else {}
        reader = folder.spark.readStream.schema(template_df.schema).options(
            recursiveFileLookup="true", **rate_limit
        )
        stream = reader.parquet(folder.create().uri)
        self.stream = stream if at_once == 1 else _with_file_batch_key(stream)

    def send(self, rows: DataFrame) -> None:
        """Publish ``rows`` to the stream atomically."""
        staging_dir = self._folder.new_child("_draft")
        rows.write.option("maxRecordsPerFile", self._records_per_file).parquet(
            staging_dir.uri
        )
        staging_dir.move_to(self._folder.new_child("sent"))


@contextmanager
def replay_as_feed(
    rows: DataFrame, records: int, at_once: int = 1
) -> Iterator[ReplaySource]:
    """Yield a source preloaded with ``rows``. With a large backlog, each trigger reads up to ``at_once`` batches."""
    n_pending = math.ceil(rows.count() / records) if records and at_once > 1 else 1
    with _temporary_folder(rows) as folder:
        source = ReplaySource(
            folder, rows, records, _batches_per_trigger(n_pending, at_once)
        )
        source.send(rows)
        yield source


@contextmanager
def replay_as_uploads(
    states: DataFrame, records: int, at_once: int = 1
) -> Iterator[DataFrame]:
    """Stream file states in ``modified_at`` order, in batches of about ``records`` lines.

    With a large backlog, each trigger reads up to ``at_once`` batches; ``BATCH_KEY`` then identifies each row's batch.
    """
    mean_length = states.agg(avg("length")).first()[0] or 1
    states_per_batch = math.ceil(records * COMPRESSED_BYTES_PER_RECORD / mean_length)
    with _temporary_folder(states) as folder:
        n_partitions = math.ceil(states.count() / states_per_batch) if records else 0
        partitioned_df = (
            states.repartitionByRange(n_partitions, "modified_at")
            if n_partitions
            else states
        )
        partitioned_df.write.parquet(folder.uri)
        # The file source orders files by modification time, so set the times in order of part number (part-NNNNN).
        for position, name in enumerate(
            sorted(folder.names(), key=lambda name: int(name.split("-")[1])), start=1
        ):
            (folder / name).set_modified(1000 * position)
        reader = states.sparkSession.readStream.schema(states.schema)
        n_files = _batches_per_trigger(n_partitions, at_once)
        stream = (
            reader.option("maxFilesPerTrigger", n_files) if records else reader
        ).parquet(folder.uri)
        yield stream if n_files == 1 else _with_file_batch_key(stream)


def _sanitize_file_name(file_name: str) -> str:
    """Return ``file_name``, escaped if ingestion would skip it or a file system would reject it."""
    name = quote(file_name, safe=" +=,()")
    return (
        name
        if name.endswith(".gz") and not name.startswith(("_", "."))
        else f"%{name}.gz"
    )


@contextmanager
def replay_as_share(lines: DataFrame) -> Iterator[Location]:
    """Recreate the original gzip files of ``app_log_lines`` in the daily folders of an export share."""
    date_parts = split(col("folder_day").cast("string"), "-")
    file_key = concat(lit("x"), F.hex("file_name"))
    partition_cols = {
        "appId": col("app_id"),
        "year": date_parts[0],
        "month": date_parts[1],
        "day": date_parts[2],
        "file": file_key,
    }
    with _temporary_folder(lines) as scratch_dir:
        parts_dir = scratch_dir / "parts"
        share_dir = scratch_dir / "share"
        partitioned_df = (
            lines.withColumns(partition_cols)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_id")
        )
        # Use CRLF as the line separator so that a line ending in CR round-trips unchanged.
        writer = (
            partitioned_df.select("line", *partition_cols)
            .write.partitionBy(*partition_cols)
            .option("maxRecordsPerFile", 0)
        )
        writer.text(parts_dir.uri, compression="gzip", lineSep="\r\n")

        def restore_file_name(part_path: str) -> None:
            day_folder, _, rest = part_path.rpartition("/file=x")
            file_name = bytes.fromhex(rest.partition("/")[0]).decode()
            (parts_dir / part_path).move_to(
                share_dir / day_folder / _sanitize_file_name(file_name)
            )

        with ThreadPoolExecutor() as pool:
            list(pool.map(restore_file_name, parts_dir.files(".gz")))
        yield share_dir


@contextmanager
def replay_as_landed_files(rows: DataFrame) -> Iterator[Location]:
    """Write ``landing_rows`` as one small Parquet file per ``landed_file``, splitting any that are oversized."""
    keyed_df = rows.withColumn("file", sha2("landed_file", 256))
    with _temporary_folder(rows) as folder:
        keyed_df.hint("rebalance", "file").write.partitionBy("file").parquet(folder.uri)
        yield folder

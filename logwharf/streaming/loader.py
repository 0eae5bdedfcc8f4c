"""A streaming job that loads each landed Parquet file into the landing table exactly once."""

import hashlib
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from logwharf.functions.times import utc_now
from logwharf.operators.all_text import minute_partition_columns
from logwharf.schemas import QUARANTINE_SCHEMA
from logwharf.sources.folders import watch_files
from logwharf.storage.files import VersionedState, Location
from logwharf.storage.landing import MINUTE_FOLDERS, AfterLoad, read_landed_files
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming.batches import CATCH_UP, Trigger, start_batches

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
# Spark's error condition for an unreadable file, as opposed to a cluster failure.
_FILE_ERROR = "FAILED_READ_FILE"


def load_files(
    warehouse: Warehouse,
    folder: Location,
    files: Sequence[str],
    load_id: str,
    columns: Sequence[str] = (),
) -> None:
    """Load ``files``, given as paths relative to ``folder``, into the landing table under one ``load_id``.

    ``columns`` are inferred from the files if not provided.
    """
    df = (
        read_landed_files(folder, files, columns)
        .drop(*MINUTE_FOLDERS)
        .withColumn("load_id", lit(load_id))
    )
    event_time = col("timestamp_str") if "timestamp_str" in df.columns else lit("")
    warehouse.landing.load(df.select("*", *minute_partition_columns(event_time)))


def _find_unreadable_files(folder: Location, files: Sequence[str]) -> list[str]:
    """Bisect ``files`` to find those that cannot be read in full."""
    try:
        read_landed_files(folder, files).write.format("noop").mode("overwrite").save()
    except Py4JJavaError as error:
        if _FILE_ERROR not in str(error):
            raise
        mid = len(files) // 2
        return (
            _find_unreadable_files(folder, files[:mid])
            + _find_unreadable_files(folder, files[mid:])
            if mid
            else list(files)
        )
    return []


def _load_readable_files(
    warehouse: Warehouse, folder: Location, files: Sequence[str], load_id: str
) -> list[str]:
    """Load the readable files. Record unreadable ones in the quarantine table and return their paths."""
    try:
        load_files(warehouse, folder, files, load_id)
        return []
    except Py4JJavaError as error:
        if _FILE_ERROR not in str(error):
            raise
    unreadable_files = _find_unreadable_files(folder, files)
    if readable_files := sorted(set(files) - set(unreadable_files)):
        load_files(warehouse, folder, readable_files, load_id)
    quarantine_rows = [
        (path, None, "unreadable_file", None, utc_now(), load_id)
        for path in unreadable_files
    ]
    warehouse.quarantine.replace_partitions(
        warehouse.spark.createDataFrame(quarantine_rows, QUARANTINE_SCHEMA)
    )
    return unreadable_files


def load_folder(
    warehouse: Warehouse,
    folder: Location,
    after: AfterLoad = AfterLoad(),
    trigger: Trigger = CATCH_UP,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Watch ``folder`` recursively and append each new file to the landing table.

    The stream contains only file paths, at most ``files_per_batch`` per batch, because a streaming schema is fixed
    while files may add new columns. A file is cleaned up only after its load is committed. An unreadable file is
    left in place without blocking the others, and is retried in the next batch once its size has changed.
    """
    after.check(folder)
    checkpoint = warehouse.checkpoint(
        f"files_{hashlib.sha256(folder.uri.encode()).hexdigest()[:8]}"
    )
    history = VersionedState(
        checkpoint / "loads", load_id=None, loaded=[], bad_lengths={}
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if history.state["load_id"] != load_id:
            quarantined = {
                path: size
                for path, size in history.state["bad_lengths"].items()
                if (folder / path).exists()
            }
            unchanged = {
                path: size
                for path, size in quarantined.items()
                if (folder / path).size() == size
            }
            files = [
                *(folder.relative(row["path"]) for row in batch_df.collect()),
                *quarantined.keys() - unchanged.keys(),
            ]
            unreadable_files = (
                _load_readable_files(warehouse, folder, files, load_id) if files else []
            )
            unreadable_sizes = unchanged | {
                path: (folder / path).size() for path in unreadable_files
            }
            history.update(
                load_id=load_id,
                loaded=sorted(set(files) - set(unreadable_files)),
                bad_lengths=unreadable_sizes,
            )
            log.info(
                "%s: %d files loaded, %d unreadable",
                load_id,
                len(files) - len(unreadable_files),
                len(unreadable_files),
            )
        after.apply(folder, history.state["loaded"])

    paths_df = watch_files(
        folder.create(), "*.parquet", maxFilesPerTrigger=files_per_batch
    ).select("path")
    return start_batches(paths_df, process_batch, checkpoint, trigger)

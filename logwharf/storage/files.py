"""Path utilities and JSON journals for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

RUN_ID = uuid.uuid4()

# Hadoop and Spark format the same URI differently: file:/a and file:///a.
_SCHEME_PATTERN = r"^[\w+.-]+:/+"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Location:
    """A file or folder. It can be deleted only if it is within a folder that this run created with ``new_child``."""

    def __init__(self, spark: SparkSession, uri: str | PathLike):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString().removesuffix("/")
        self._made_by_this_run = False

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a path within a folder")
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    @property
    def _path(self) -> Any:
        return self._new_path(self.uri)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def is_scratch(self) -> bool:
        return self._made_by_this_run

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def new_child(self, prefix: str, unique_id: uuid.UUID | None = None) -> Location:
        """Return a uniquely named child location owned by this run."""
        child = self / f"{prefix}-{(unique_id or uuid.uuid4()).hex}"
        child._made_by_this_run = True
        return child

    def _entries(self) -> Iterator[str]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        """List this folder's entries, excluding the marker and checksum files that Spark also skips."""
        return sorted(self._entries())

    def any_entry(self) -> Location | None:
        """Return an arbitrary entry from ``names``, if there is one, without iterating over all of them."""
        return next((self / name for name in self._entries()), None)

    def matches(self, pattern: str) -> list[str]:
        """Return the URIs under this folder that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]

    def files(self, suffix: str) -> Iterator[str]:
        """Lazily and recursively list the relative paths of all files whose names end with ``suffix``."""
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from (f"{name}/{path}" for path in (self / name).files(suffix))
            elif name.endswith(suffix):
                yield name

    def relative(self, uri: str) -> str:
        """Return the path of a descendant ``uri`` relative to this folder."""
        return re.sub(_SCHEME_PATTERN, "", uri)[
            len(re.sub(_SCHEME_PATTERN, "", self.uri)) + 1 :
        ]

    def path_within(self, encoded_uri: Column) -> Column:
        """``relative`` for the percent-encoded URI that Spark gives as a row's ``_metadata.file_path``."""
        path = regexp_replace(
            url_decode(replace(encoded_uri, lit("+"), lit("%2B"))), _SCHEME_PATTERN, ""
        )
        return substr(path, lit(len(re.sub(_SCHEME_PATTERN, "", self.uri)) + 2))

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: Location) -> None:
        """Rename this location to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def discard(self) -> None:
        """Recursively delete this location, which must be owned by this run."""
        if not self._made_by_this_run:
            raise PermissionError(
                f"{self} was not made by this run and will not be removed"
            )
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class Journal:
    """Named JSON entries that record a job's progress. Each entry is written once, atomically."""

    def __init__(self, folder: Location):
        self.folder = folder

    def names(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self.folder.names()
            if name.endswith(".json")
        ]

    def read(self, name: str) -> dict[str, Any] | None:
        entry_file = self.folder / f"{name}.json"
        return json.loads(entry_file.read_text()) if entry_file.exists() else None

    def write(self, name: str, **content: Any) -> dict[str, Any]:
        temp_file = self.folder / f"_{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(content))
        temp_file.move_to(self.folder / f"{name}.json")
        return content


class VersionedState:
    """State stored as numbered journal entries. The latest is current, and is found without a directory listing."""

    def __init__(self, folder: Location, **initial: Any):
        self._notes = Journal(folder)
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        self._n_notes = bisect_left(range(upper_bound), True, key=self._lacks)
        self.state = (
            self._notes.read(f"{self._n_notes - 1:09d}") if self._n_notes else initial
        )

    def _lacks(self, version: int) -> bool:
        return not (self._notes.folder / f"{version:09d}.json").exists()

    def update(self, **changes: Any) -> None:
        """Update the state atomically. Fails if another writer has committed a newer version."""
        self.state = self._notes.write(f"{self._n_notes:09d}", **self.state | changes)
        self._n_notes += 1


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may lack one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwharf-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def run_folder(spark: SparkSession) -> Location:
    """Return the root folder reserved for this run's scratch files, inside the shared folder."""
    return shared_folder(spark).new_child("run", RUN_ID)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new scratch location under the shared folder. This run owns it and may delete it."""
    return run_folder(spark).new_child(prefix)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that they survive the loss of inputs or executors.

    Unlike a checkpoint, Parquet allows column pruning and gives Spark size statistics for join planning.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.uri, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for reuse across writes. Spark recomputes any lost blocks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def parked(rows: DataFrame, by: str | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the shared folder for reuse across writes, and delete them on exit.

    Intended for the parsed text of a whole dataset, which compresses poorly in Spark's cache: a cached partition would
    be ten to twenty times the size of its input. The files are partitioned by the column ``by``, so that filters on it
    benefit from partition pruning.
    """
    folder = scratch_folder(rows.sparkSession, "parked")
    try:
        rows.write.parquet(folder.uri, partitionBy=by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
    finally:
        folder.discard()


@contextmanager
def unsorted_writes(spark: SparkSession, most_open: int = 8) -> Iterator[None]:
    """Enable concurrent output writers, so that a task keeps one file open per partition instead of sorting its rows.

    Intended for writes to only a few partitions. The setting applies to the whole session while the block runs, so jobs
    on other threads need their own session. A limit already set by the cluster or the caller is left unchanged.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF, most_open)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF)

"""Immutable sorted runs of index entries, stored in one Parquet table bucketed and sorted by ``digest``.

Spark is aware of the bucketing, so a sort-merge join or aggregation on the digest does not shuffle the runs; only the
other side of a join is shuffled. A run becomes visible once it is committed to the versioned state, so orphaned runs
from interrupted jobs are never read.
"""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logwharf.functions.sql_text import sql_text
from logwharf.storage.files import VersionedState, Location

ENTRIES_PER_BUCKET = 4_000_000


def compute_bucket_count(entries: DataFrame) -> int:
    """Return a bucket count that uses all cores and keeps each bucket small enough for one task to sort."""
    return max(
        entries.sparkSession.sparkContext.defaultParallelism,
        entries.count() // ENTRIES_PER_BUCKET + 1,
    )


class SortedRuns:
    """Single-writer store of the runs in ``folder``, registered in the catalog for the duration of a ``with`` block.

    Entries have a binary ``digest`` plus ``columns``. ``n_buckets`` and ``settings`` are fixed when the folder is
    first used; reopening it with different values raises ``ValueError``.
    """

    def __init__(self, folder: Location, columns: str, n_buckets: int, **settings: int):
        self._spark = folder.spark
        self._files = folder / "runs"
        self._columns = columns
        self._n_buckets = n_buckets
        self._table = f"sorted_runs_{uuid.uuid4().hex}"
        self._written: dict[str, Location] = {}
        layout = {"n_buckets": n_buckets, **settings}
        self._history = VersionedState(
            folder / "notes", layout=layout, batches=[], levels=[[]]
        )
        if (stored_layout := self._history.state["layout"]) != layout:
            raise ValueError(f"{folder} was made with {stored_layout}, not {layout}")

    def __enter__(self) -> Self:
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest binary, {self._columns}, run string) USING parquet "
            f"PARTITIONED BY (run) CLUSTERED BY (digest) SORTED BY (digest) INTO {self._n_buckets} BUCKETS "
            f"LOCATION {sql_text(self._files.create().uri)}"
        )
        for run in self.runs:
            self._spark.sql(f"ALTER TABLE {self._table} ADD PARTITION (run = '{run}')")
        return self

    def __exit__(self, *_) -> None:
        # The table is external, so dropping it does not delete its files.
        self._spark.sql(f"DROP TABLE {self._table}")

    @property
    def batches(self) -> list[str]:
        """The names of the batches ingested so far, oldest first."""
        return list(self._history.state["batches"])

    @property
    def levels(self) -> list[list[str]]:
        """The names of the live runs on each level, oldest first."""
        return [list(level) for level in self._history.state["levels"]]

    @property
    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def entries(self, runs: Sequence[str] | None = None) -> DataFrame:
        """Return the entries in ``runs``, or in all live runs by default."""
        run_filter = col("run").isin(self.runs if runs is None else list(runs))
        return self._spark.table(self._table).filter(run_filter).drop("run")

    def _bucketed(self, entries: DataFrame) -> DataFrame:
        """Repartition ``entries`` to match the table's bucketing, so joins and writes need no further shuffle."""
        return entries.repartition(self._n_buckets, "digest")

    def _write_run(self, entries: DataFrame) -> str:
        run_location = self._files.new_child("run=r")
        run = run_location.name.removeprefix("run=")
        entries.withColumn("run", lit(run)).write.insertInto(self._table)
        self._written[run] = run_location
        return run

    def _commit(self, levels: list[list[str]], *new_batches: str) -> None:
        """Atomically commit ``levels`` as the live runs, then delete obsolete runs written by this instance."""
        self._history.update(batches=[*self.batches, *new_batches], levels=levels)
        for run in self._written.keys() - set(self.runs):
            self._spark.sql(
                f"ALTER TABLE {self._table} DROP IF EXISTS PARTITION (run = '{run}')"
            )
            self._written.pop(run).discard()

"""Merge-on-read tables that are current after every batch, including late-arriving rows, without a full rewrite."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from logwharf.storage.files import VersionedState, Location, cached
from logwharf.storage.tables import Partition, Table, isin_null_safe
from logwharf.storage.warehouse import Warehouse

FAN_IN = 8
# Above this row count, a batch produces large enough files without a second shuffle by partition.
MOST_ROWS_GATHERED = 100_000

_FIRST_RUN = "0-1"
# Staging run for the rows of a large batch that are awaiting compaction. It is not visible to readers.
_PENDING_RUN = "waiting"


def _live_runs(n_batches: int) -> Iterator[str]:
    """Yield the live runs, newest first. Each base-``FAN_IN`` digit of ``n_batches`` is the run count of one level."""
    for level in takewhile(lambda level: FAN_IN**level <= n_batches, count()):
        yield from (
            f"{level}-{slot}"
            for slot in range(n_batches // FAN_IN**level % FAN_IN, 0, -1)
        )


def is_large(delivery: DataFrame) -> bool:
    """Return whether a batch has more than ``MOST_ROWS_GATHERED`` rows. Unlike a count, this stops reading early."""
    return bool(delivery.select().offset(MOST_ROWS_GATHERED).take(1))


class _RunsTable(Table):
    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Only the live table knows whether a run is small enough to be worth rebalancing.
        return rows


class LiveTable(ABC):
    """A merge-on-read table: the view ``name`` over the LSM-style *runs* in the table ``<name>_runs``.

    Each batch (``delivery``) is reduced to one row per key and written as a new run in every affected partition. Every
    ``FAN_IN``-th run is compacted with the preceding ones, and likewise at each higher level. Write amplification and
    the number of runs per read are therefore logarithmic, and writing a batch requires no lookups. No watermark or
    in-memory state is needed.

    A new run reuses the folder of an already compacted run and becomes visible only once it is committed to the
    journal. A batch that is retried after a failure at any point is therefore applied exactly once.
    """

    name: str
    # The schema of a run, and its optional partition column.
    stored: str
    partition: str | None = None
    # The query that computes the table's rows from all ``runs``.
    view: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        partition_cols = [self.partition, "run"] if self.partition else ["run"]
        self.runs = warehouse.table(
            f"{self.name}_runs",
            f"{self.stored}, run string",
            partition_cols,
            _RunsTable,
        )
        self._earlier = warehouse.journal(f"{self.name}/deliveries")
        self._history = VersionedState(
            warehouse.journal(f"{self.name}/states").folder,
            last=None,
            counts=[],
            unpublished=[],
        )
        self._point_view_at_runs()

    @abstractmethod
    def condense(self, delivery: DataFrame) -> DataFrame:
        """Reduce a batch to the rows to persist, in the ``stored`` schema."""

    @abstractmethod
    def merge(self, runs: DataFrame) -> DataFrame:
        """Merge multiple runs into a single equivalent run."""

    @property
    def last_delivery(self) -> str | None:
        return self._history.state["last"]

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.warehouse.spark.table(f"{self.warehouse.database}.{self.name}")

    def read_runs(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the unmerged rows of the given partitions, or of all partitions by default."""
        return self._rows_of(
            [
                run_key
                for run_key in self._live_folders()
                if partitions is None or run_key[0] in partitions
            ]
        )

    def with_several_runs(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the ``partitions`` that have multiple runs and must be merged on read."""
        n_runs = Counter(partition for partition, _ in self._live_folders())
        return {partition for partition in partitions if n_runs[partition] > 1}

    def read_merged(self, partitions: Collection[Partition]) -> DataFrame:
        """Read one stored row per key from ``partitions``. Partitions with a single run need no shuffle."""
        multi_run_partitions = self.with_several_runs(partitions)
        rows = self.read_runs(set(partitions) - multi_run_partitions)
        return (
            rows.unionByName(self.merge(self.read_runs(multi_run_partitions)))
            if multi_run_partitions
            else rows
        )

    def apply(
        self, delivery: DataFrame, delivery_id: str, *, large: bool | None = None
    ) -> None:
        """Upsert a batch unless its ID was already applied. Pass ``large``, if known, to skip the ``is_large`` check."""
        last_id = self.last_delivery
        if delivery_id != last_id and self._earlier.read(delivery_id) is None:
            if last_id and self._earlier.read(last_id) is None:
                self._earlier.write(last_id)
            affected_partitions = self._write(delivery, large)
            state = self._history.state
            batch_counts = Counter(dict(state["counts"])) + Counter(affected_partitions)
            unpublished = list(affected_partitions.union(state["unpublished"]))
            self._history.update(
                last=delivery_id,
                counts=list(batch_counts.items()),
                unpublished=unpublished,
            )
        self._point_view_at_runs()

    def _write(self, delivery: DataFrame, large: bool | None) -> set[Partition]:
        """Write the next run of each partition affected by a batch, and return those partitions."""
        rows = self.condense(delivery)
        if not self.partition:
            # With a single output partition, rebalancing would only shuffle all rows to one task.
            self._write_next_runs(rows, {None})
            return {None}
        if large is None:
            large = is_large(delivery)
        if large:
            return self._write_directly(rows)
        with cached(rows):
            affected_partitions = {
                partition
                for (partition,) in rows.select(self.partition).distinct().collect()
            }
            self._write_next_runs(rows, affected_partitions, gather=True)
        return affected_partitions

    def _write_directly(self, rows: DataFrame) -> set[Partition]:
        """Write a batch too large to cache in a single pass, inferring the affected partitions from the new files."""
        batch_counts = dict(self._history.state["counts"])
        run_by_partition = {
            partition: next(_live_runs(n + 1)) if (n + 1) % FAN_IN else _PENDING_RUN
            for partition, n in batch_counts.items()
        }

        def list_target_folders() -> dict[Partition, Location]:
            return {
                partition: folder
                for (partition, run), folder in self.runs.folders().items()
                if run == run_by_partition.get(partition, _FIRST_RUN)
            }

        old_files = {
            partition: folder.any_entry()
            for partition, folder in list_target_folders().items()
        }
        self.runs.replace_partitions(
            rows.withColumn("run", self._run_of_row(run_by_partition))
        )
        unchanged_partitions = {
            partition
            for partition, old_file in old_files.items()
            if old_file and old_file.exists()
        }
        affected_partitions = {
            partition
            for partition, folder in list_target_folders().items()
            if partition not in unchanged_partitions and folder.any_entry()
        }
        if partitions_to_compact := {
            partition
            for partition in affected_partitions
            if run_by_partition.get(partition) == _PENDING_RUN
        }:
            self._write_next_runs(
                self._rows_of(
                    [(partition, _PENDING_RUN) for partition in partitions_to_compact]
                ),
                partitions_to_compact,
            )
        return affected_partitions

    def _write_next_runs(
        self,
        rows: DataFrame,
        affected_partitions: set[Partition],
        *,
        gather: bool = False,
    ) -> None:
        batch_counts = dict(self._history.state["counts"])
        run_by_partition = {}
        runs_to_compact = []
        for partition in affected_partitions:
            n_batches = batch_counts.get(partition, 0)
            run_by_partition[partition], *retained_runs = _live_runs(n_batches + 1)
            runs_to_compact += [
                (partition, run)
                for run in _live_runs(n_batches)
                if run not in retained_runs
            ]
        if runs_to_compact:
            rows = self.merge(rows.unionByName(self._rows_of(runs_to_compact)))
        rows = rows.withColumn("run", self._run_of_row(run_by_partition))
        runs_to_replace = () if self.partition else [run_by_partition[None]]
        self.runs.replace_partitions(
            rows.hint("rebalance", *self.runs.partitioned_by) if gather else rows,
            runs_to_replace,
        )

    def _run_of_row(self, run_by_partition: Mapping[Partition, str]) -> Column:
        """Build a column that maps each row's partition to its run, defaulting to the first run."""
        if not self.partition:
            return lit(run_by_partition[None])
        partitions_by_run = {
            run: [
                partition
                for partition in run_by_partition
                if run_by_partition[partition] == run
            ]
            for run in set(run_by_partition.values())
        }
        when_exprs = [
            when(isin_null_safe(self.partition, partitions), run)
            for run, partitions in partitions_by_run.items()
        ]
        return coalesce(*when_exprs, lit(_FIRST_RUN))

    def _live_folders(self) -> list[tuple[Partition, str]]:
        return [
            (partition, run)
            for partition, n in self._history.state["counts"]
            for run in _live_runs(n)
        ]

    def _select(self, run_keys: list[tuple[Partition, str]]) -> str:
        return self.runs.select_sql(
            run_keys if self.partition else [run_key[1:] for run_key in run_keys]
        )

    def _rows_of(self, run_keys: list[tuple[Partition, str]]) -> DataFrame:
        return self.warehouse.spark.sql(self._select(run_keys)).drop("run")

    def _point_view_at_runs(self) -> None:
        runs_sql = f"SELECT * EXCEPT (run) FROM ({self._select(self._live_folders())})"
        view_name = f"{self.warehouse.database}.{self.name}"
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS WITH runs AS ({runs_sql}) ({self.view})"
        )

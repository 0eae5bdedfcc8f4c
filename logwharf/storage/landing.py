"""The landing table and the folders of string-only Parquet files that feed it."""

from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit

from logwharf.functions.sql_text import sql_name
from logwharf.schemas import column_names
from logwharf.storage.compression import DEFAULT_CODEC, validate_codec
from logwharf.storage.files import Journal, Location
from logwharf.storage.tables import ROWS_PER_FILE, Partition, Table

MINUTE_FOLDERS = ("date", "hour", "minute")
AFTER_LOAD_ACTIONS = ("keep", "archive", "delete")
_FILE_THREADS = 16


class _ColumnRegistry(Journal):
    """Tracks the columns added to a set of files, so that the schema is known without opening every file."""

    def columns(self) -> list[str]:
        entry_names = self.names()
        return self.read(entry_names[-1])["columns"] if entry_names else []

    def add(self, names: Sequence[str]) -> None:
        existing = self.columns()
        if new_columns := _find_new_columns(existing, names):
            self.write(f"{len(existing):06d}", columns=existing + new_columns)


def _find_new_columns(existing: Iterable[str], names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``existing``. The comparison is case-insensitive, as in Spark."""
    existing_lower = {name.lower() for name in existing}
    return [name for name in names if name.lower() not in existing_lower]


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{sql_name(name)} string" for name in dict.fromkeys(names))


class SchemaEvolvingTable(Table):
    """A table of string columns whose schema evolves as records arrive with new keys."""

    @property
    def _gained(self) -> _ColumnRegistry:
        return _ColumnRegistry(Location(self.spark, f"{self.location}.columns"))

    def add_columns(self, names: Sequence[str]) -> None:
        """Add any columns in ``names`` that are missing from the table. Existing files are not rewritten."""
        if new_columns := _find_new_columns(self.columns, names):
            self._gained.add(new_columns)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_string_columns_ddl(new_columns)})"
            )

    def columns_missing_from(self, rows: DataFrame) -> list[str]:
        """Return the table columns that are missing from ``rows``."""
        return _find_new_columns(rows.columns, self.columns)

    def _stored_schema(self, declared_schema: str) -> str:
        return _string_columns_ddl(
            [*column_names(declared_schema), *self._gained.columns()]
        )


class LandingTable(SchemaEvolvingTable):
    """Stores accepted records as strings. Each load overwrites its own partition, so loads are idempotent."""

    def load(self, rows: DataFrame, load_ids: Collection[Partition] = ()) -> None:
        """Overwrite the ``load_id`` partitions present in ``rows``, and clear any others listed in ``load_ids``."""
        self.add_columns(rows.columns)
        cast_exprs = [
            f"coalesce(string({name}), '') AS {name}"
            for name in map(sql_name, rows.columns)
        ]
        default_exprs = [
            f"'' AS {sql_name(name)}" for name in self.columns_missing_from(rows)
        ]
        self.replace_partitions(rows.selectExpr(*cast_exprs, *default_exprs), load_ids)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the landed rows. Columns added after a load are filled with ``''`` for that load."""
        return super().read(partitions).fillna("")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Each task holds rows from only a few loads, so a shuffle would barely reduce the file count.
        return rows


def read_landed_files(
    folder: Location, files: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Read landed files, given as paths relative to ``folder``, into one DataFrame with their merged schema.

    ``landed_file`` is set to each row's source file, unless the row already has a value from an earlier file.
    Pass ``columns`` to avoid reading the schema of every file.
    """
    reader = (
        folder.spark.read.schema(_string_columns_ddl(columns))
        if columns
        else folder.spark.read.option("mergeSchema", "true")
    )
    rows = reader.parquet(*[f"{folder}/{path}" for path in files])
    source_path = folder.path_within(col("_metadata.file_path"))
    has_landed_file = "landed_file" in rows.columns
    return rows.withColumn(
        "landed_file",
        coalesce("landed_file", source_path) if has_landed_file else source_path,
    )


class LandingFolder:
    """A folder of string-only Parquet files, either partitioned by ``date=/hour=/minute=`` or unpartitioned."""

    def __init__(
        self, location: Location, *, by_minute: bool = True, codec: str = DEFAULT_CODEC
    ):
        self.location = location
        self.spark = location.spark
        self.codec = validate_codec(self.spark, codec)
        self._folders = MINUTE_FOLDERS if by_minute else ()
        metadata_dir = Location(self.spark, f"{location}.notes")
        self._batches = Journal(metadata_dir / "batches")
        self._gained = _ColumnRegistry(metadata_dir / "columns")

    def write(self, rows: DataFrame) -> None:
        """Append ``rows`` as uniquely named files. The date, hour and minute columns are not stored in the files."""
        self._write(rows, self.location)

    def _write(
        self, rows: DataFrame, target: Location, *, as_dealt: bool = False
    ) -> None:
        output_df = rows if self._folders else rows.drop(*MINUTE_FOLDERS)
        if self._folders and not as_dealt:
            output_df = output_df.hint("rebalance", *self._folders)
        writer = output_df.write.options(
            compression=self.codec, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.partitionBy(*self._folders).mode("append").parquet(target.uri)

    def columns(self) -> list[str]:
        """Return the columns of all batches so far. New batches must use the same spelling and case."""
        return self._gained.columns()

    def write_batch(
        self, batch_name: str, rows: DataFrame, load_ids: Sequence[str] = ()
    ) -> list[str]:
        """Append a micro-batch exactly once, even if it is replayed, and return its file paths.

        Spark's built-in file sink does not support schema evolution. Instead, files are committed to a staging folder,
        recorded in the journal, and then moved into place in parallel. A replay moves only the remaining files, and the
        landing folder is never listed.

        For batches that arrive together, pass the rows' ``load_id`` values as ``load_ids``. Each load is written by a
        separate task and so gets its own files, without that column.
        """
        if entry := self._batches.read(batch_name):
            self._move_in(self._batches.folder / entry["draft"], entry["files"])
            return entry["files"]
        if len(load_ids) > 1:
            rows = rows.repartitionById(
                len(load_ids),
                array_position(lit(list(load_ids)), col("load_id")).cast("int"),
            )
        rows = rows.drop("load_id") if load_ids else rows
        self._gained.add(rows.columns)
        staging_dir = self._batches.folder.new_child("draft")
        self._write(rows, staging_dir, as_dealt=len(load_ids) > 1)
        files = self._batches.write(
            batch_name,
            draft=staging_dir.name,
            files=list(staging_dir.files(".parquet")),
        )["files"]
        self._move_in(staging_dir, files)
        staging_dir.discard()
        return files

    def _move_in(self, staging_dir: Location, files: Sequence[str]) -> None:
        """Move staged files into place. A new minute partition is moved as a whole folder."""
        partition_by_file = {path: path.rpartition("/")[0] for path in files}
        new_partitions = {
            partition
            for partition in set(partition_by_file.values())
            if partition and not (self.location / partition).exists()
        }
        _move_files(
            staging_dir,
            self.location,
            [
                *new_partitions,
                *(
                    path
                    for path in files
                    if partition_by_file[path] not in new_partitions
                ),
            ],
        )

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all files into one DataFrame of strings, filling missing columns with ``''``.

        Without ``columns``, the file schemas are merged, which requires opening every file.
        """
        uri = self.location.create().uri
        columns = (
            columns
            or self.spark.read.option("mergeSchema", "true").parquet(uri).columns
        )
        # An explicit schema also stops Spark from inferring zero-padded partition values as numbers.
        return (
            self.spark.read.schema(_string_columns_ddl([*columns, *self._folders]))
            .parquet(uri)
            .fillna("")
        )


def _run_in_parallel(func: Callable[[str], None], files: Iterable[str]) -> None:
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        list(pool.map(func, files))


def _move_files(source: Location, target: Location, files: Iterable[str]) -> None:
    """Move files to the same relative paths under ``target``, skipping any that no longer exist."""

    def move(path: str) -> None:
        if (source / path).exists():
            (source / path).move_to(target / path)

    _run_in_parallel(move, files)


@dataclass(frozen=True)
class AfterLoad:
    """Cleanup policy for landed files once their rows have been loaded: ``keep``, ``archive`` or ``delete``.

    Only files in a scratch folder owned by this run can be deleted. All other files must be kept or archived.
    """

    action: str = "keep"
    archive: Location | None = None

    def check(self, folder: Location) -> None:
        """Raise if this policy cannot be applied to the files in ``folder``."""
        if self.action not in AFTER_LOAD_ACTIONS:
            raise ValueError(
                f"unknown action {self.action!r}: use one of {', '.join(AFTER_LOAD_ACTIONS)}"
            )
        if self.action == "archive" and (
            self.archive is None or folder.holds(self.archive)
        ):
            raise ValueError(
                "archiving needs an archive folder outside the landing folder"
            )
        if self.action == "delete" and not folder.is_scratch:
            raise ValueError(
                f"{folder} was not made by this run: archive its files instead of deleting them"
            )

    def apply(self, folder: Location, files: Iterable[str]) -> None:
        """Apply the policy to loaded files, given as paths relative to ``folder``. Missing files are skipped."""
        if self.action == "delete":
            _run_in_parallel(lambda path: (folder / path).discard(), files)
        elif self.action == "archive":
            _move_files(folder, self.archive, files)

"""Parquet tables in the Spark catalog, with idempotent writes."""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from logwharf.functions.sql_text import sql_name, sql_text
from logwharf.storage.compression import DEFAULT_CODEC
from logwharf.storage.files import Journal, Location

# Maximum number of rows per Parquet file.
ROWS_PER_FILE = 6_500_000

# Day values are unvalidated device input, but a partition directory name cannot be empty or contain NUL.
# These placeholders are longer than a ten-character day value, so they never collide with one.
_EMPTY_PLACEHOLDER = "__EMPTY_TEXT__"
_NUL_PLACEHOLDER = "__NUL_CHARACTER__"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = str | None


def _encode_partition_value(value: Partition) -> Partition:
    return (
        value
        if value is None
        else value.replace("\0", _NUL_PLACEHOLDER) or _EMPTY_PLACEHOLDER
    )


def _decode_partition_values(partition_path: str) -> list[Partition]:
    values = [
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    ]
    return [
        {_NULL_PARTITION: None, _EMPTY_PLACEHOLDER: ""}.get(
            value, value.replace(_NUL_PLACEHOLDER, "\0")
        )
        for value in values
    ]


def _decode_partition_sql(column: str) -> str:
    """Return a SQL expression that decodes the placeholders in a partition column."""
    return f"if({column} = '{_EMPTY_PLACEHOLDER}', '', replace({column}, '{_NUL_PLACEHOLDER}', char(0)))"


def _partition_clause(spec: Mapping[str, Partition]) -> str:
    terms = [
        f"{name} = {'NULL' if value is None else sql_text(_encode_partition_value(value))}"
        for name, value in spec.items()
    ]
    return f"PARTITION ({', '.join(terms)})" if terms else ""


def isin_null_safe(column: str, values: Collection[Partition]) -> Column:
    """Like ``isin``, but null matches null."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


class Table:
    """An external Parquet table, created if it does not exist. Partition columns are strings.

    A ``partitions`` argument always holds values of the first partition column.
    """

    # Whether to set maxRecordsPerFile. Disabled for tables that manage their own file sizes.
    cuts_long_files = True

    def __init__(
        self,
        name: str,
        location: Location,
        schema: str,
        partitioned_by: Sequence[str] = (),
        codec: str = DEFAULT_CODEC,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = location.spark
        self.name = name
        self.location = location
        self.partitioned_by = tuple(partitioned_by)
        self.rows_per_file = rows_per_file
        self._rewrites = Journal(Location(self.spark, f"{location}.rewrites"))
        if self.spark.catalog.tableExists(name):
            self._check_is_ours()
            self.spark.catalog.refreshTable(name)
        else:
            self._register(schema, codec)
        self._finish_rewrite()

    def _register(self, schema: str, codec: str) -> None:
        has_files = self.location.create().any_entry() is not None
        max_records = self.rows_per_file if self.cuts_long_files else 0
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(self.partitioned_by)})"
            if self.partitioned_by
            else ""
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema(schema)})
            USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic', compression '{codec}', maxRecordsPerFile {max_records})
            {partition_ddl}
            LOCATION {sql_text(self.location.uri)}
            TBLPROPERTIES ('logwharf.folder' = {sql_text(self.location.uri)})
            """)
        if has_files and self.partitioned_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _stored_schema(self, declared_schema: str) -> str:
        """Return the schema to register, which must cover files written by earlier sessions."""
        return declared_schema

    def _check_is_ours(self) -> None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get("logwharf.folder") != self.location.uri:
            raise ValueError(
                f"the catalog already has a table {self.name} that is not the one at {self.location}"
            )

    @property
    def columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    def _folders(self, **spec: Partition) -> list[str]:
        if not self.partitioned_by:
            return []
        return [
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.name} {_partition_clause(spec)}"
            ).collect()
        ]

    def folders(self) -> dict[tuple[Partition, ...], Location]:
        """Return the partition directories in the catalog, keyed by the values of all partition columns."""
        return {
            tuple(_decode_partition_values(path)): self.location / path
            for path in self._folders()
        }

    def partitions(self) -> set[Partition]:
        """Return the values of the first partition column that are registered in the catalog."""
        return {_decode_partition_values(path)[0] for path in self._folders()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``. Partition pruning avoids listing any other files."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(
                isin_null_safe(
                    self.partitioned_by[0],
                    [_encode_partition_value(value) for value in partitions],
                )
            )
        return df.withColumns(
            {name: expr(_decode_partition_sql(name)) for name in self.partitioned_by}
        )

    def select_sql(self, partition_values: Collection[Sequence[Partition]]) -> str:
        """Build a query for the given partitions, each identified by the values of all partition columns."""
        columns = (
            (
                f"{_decode_partition_sql(name)} AS {name}"
                if name in self.partitioned_by
                else name
            )
            for name in self.columns
        )
        path_expr = " || '/' || ".join(
            f"coalesce({name}, '{_NULL_PARTITION}')" for name in self.partitioned_by
        )
        paths = (
            "/".join(
                _encode_partition_value(value) or _NULL_PARTITION for value in values
            )
            for values in partition_values
        )
        predicate = (
            f"{path_expr} IN ({', '.join(map(sql_text, paths))})"
            if partition_values
            else "false"
        )
        return f"SELECT {', '.join(columns)} FROM {self.name} WHERE {predicate}"

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A partitioned table keeps its old rows until the new ones are written."""
        self.replace_partitions(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite each partition present in ``df``, and clear any of ``partitions`` that are absent from it."""
        spec = (
            dict(zip(self.partitioned_by, partitions))
            if len(partitions) == 1 and all(partitions)
            else {}
        )
        paths = self._folders(**spec) if partitions else []
        old_files = {
            path: (self.location / path).any_entry()
            for path in paths
            if _decode_partition_values(path)[0] in partitions
        }
        self._insert(df, overwrite=True)
        # Every write generates new file names, so a partition that still has an old file received no rows.
        if stale_paths := [
            path
            for path, old_file in old_files.items()
            if old_file is not None and old_file.exists()
        ]:
            self._empty(stale_paths)

    def rewrite(self, df: DataFrame) -> None:
        """Like ``replace_partitions``, but crash-safe, for rows derived from this table that exist nowhere else."""
        self.publish(self.draft(df))

    def draft(self, df: DataFrame) -> Location:
        """Write ``df`` to a draft directory next to the table, to be validated and then published."""
        draft_dir = self._rewrites.folder.new_child("draft")
        df.write.parquet(draft_dir.uri)
        return draft_dir

    def publish(
        self, draft_dir: Location, partitions: Collection[Partition] | None = None
    ) -> None:
        """Overwrite the partitions present in a draft, optionally restricted to ``partitions``.

        Spark replaces a partition with a non-atomic delete and rename, so a crash in between would lose it. The
        draft is therefore journaled first, and an interrupted publish is completed when the table is next opened.
        """
        sequence_number = len(self._rewrites.names())
        selected_partitions = None if partitions is None else list(partitions)
        self._rewrites.write(
            f"{sequence_number:09d}-begun",
            draft=draft_dir.name,
            partitions=selected_partitions,
        )
        self._finish_rewrite()
        draft_dir.discard()

    def _finish_rewrite(self) -> None:
        entry_names = self._rewrites.names()
        if not entry_names or entry_names[-1].endswith("-finished"):
            return
        entry = self._rewrites.read(entry_names[-1])
        df = self.spark.read.parquet((self._rewrites.folder / entry["draft"]).uri)
        if entry["partitions"] is not None:
            df = df.filter(isin_null_safe(self.partitioned_by[0], entry["partitions"]))
        self._insert(df, overwrite=True)
        self._rewrites.write(f"{len(entry_names):09d}-finished")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files; AQE splits large partitions across tasks."""
        return df.hint("rebalance", *self.partitioned_by) if self.partitioned_by else df

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        encoded_columns = {
            name: when(col(name) == "", _EMPTY_PLACEHOLDER).otherwise(
                F.replace(name, lit("\0"), lit(_NUL_PLACEHOLDER))
            )
            for name in self.partitioned_by
        }
        aligned_df = (
            self._arranged(df)
            .withColumns(encoded_columns)
            .selectExpr(*map(sql_name, self.columns))
        )
        aligned_df.write.insertInto(self.name, overwrite=overwrite)
        # A stream writes through its own session, which would leave this session's cached metadata stale.
        self.spark.catalog.refreshTable(self.name)

    def _empty(self, partition_paths: Sequence[str]) -> None:
        clauses = [
            _partition_clause(
                dict(zip(self.partitioned_by, _decode_partition_values(path)))
            )
            for path in partition_paths
        ]
        null_columns = ", ".join(
            ["NULL"] * (len(self.columns) - len(self.partitioned_by))
        )
        for clause in clauses:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {null_columns} WHERE false"
            )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")

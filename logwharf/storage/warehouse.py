"""The warehouse that holds all tables of a deployment."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logwharf import schemas
from logwharf.functions.sql_text import sql_name, sql_text
from logwharf.storage.compression import DEFAULT_CODEC, validate_codec
from logwharf.storage.files import RUN_ID, Journal, Location, run_folder, scratch_folder
from logwharf.storage.landing import LandingTable
from logwharf.storage.tables import ROWS_PER_FILE, Table

_SCRATCH_DATABASE_PREFIX = f"logwharf_{RUN_ID.hex}_"


def columns_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string with all columns nullable."""
    return ", ".join(f"{sql_name(name)} {dtype}" for name, dtype in df.dtypes)


def remove_scratch(spark: SparkSession) -> None:
    """Delete the scratch warehouses and files created by this run, including any results stored in them."""
    for (database,) in spark.sql(
        f"SHOW DATABASES LIKE '{_SCRATCH_DATABASE_PREFIX}*'"
    ).collect():
        spark.sql(f"DROP DATABASE {database} CASCADE")
    run_folder(spark).discard()


class Warehouse:
    """A root directory with one subdirectory per table, and the catalog database that exposes them to SQL.

    Tables are created on first use. Existing tables missing from a session's catalog are recovered from their files.
    """

    def __init__(
        self,
        root: Location,
        database: str | None = None,
        *,
        codec: str = DEFAULT_CODEC,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = root.spark
        self.root = root
        self.codec = validate_codec(self.spark, codec)
        self.rows_per_file = rows_per_file
        self.database = (
            database or f"logwharf_{hashlib.sha256(root.uri.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a valid database name")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(root.uri)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """An empty warehouse in a new folder inside ``spark.checkpoint.dir``."""
        return cls(
            scratch_folder(spark, label), _SCRATCH_DATABASE_PREFIX + uuid.uuid4().hex
        )

    def table(
        self,
        name: str,
        schema: str,
        partitioned_by: Sequence[str] = (),
        table_cls: type[Table] = Table,
    ) -> Table:
        """Open a table, creating it if it does not exist."""
        return table_cls(
            f"{self.database}.{name}",
            self.root / name,
            schema,
            partitioned_by,
            self.codec,
            self.rows_per_file,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and read it back."""
        table = self.table(name, columns_ddl(df))
        table.replace(df)
        return table.read()

    def create_workflow_tables(self) -> list[Table]:
        """Ensure the four workflow tables exist so that they can be queried with SQL."""
        return [self.landing, self.staging, self.text_counts, self.structured]

    def journal(self, job_name: str) -> Journal:
        return Journal(self.root / f"journals/{job_name}")

    def checkpoint(self, stream_name: str) -> Location:
        return self.root / f"checkpoints/{stream_name}"

    @cached_property
    def landing(self) -> LandingTable:
        """All accepted records, with every column stored as a string."""
        return self.table("landing", schemas.LANDING_SCHEMA, ["load_id"], LandingTable)

    @cached_property
    def quarantine(self) -> Table:
        """All rejected inputs, with their source and rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE_SCHEMA, ["load_id"])

    @cached_property
    def export_ledger(self) -> Table:
        """One row per ingested export file, with its line counts."""
        return self.table("export_ledger", schemas.EXPORT_LEDGER_SCHEMA, ["load_id"])

    @cached_property
    def export_states(self) -> Table:
        """One row per export file state read by the file share watcher."""
        return self.table("export_states", schemas.EXPORT_STATES_SCHEMA, ["load_id"])

    @cached_property
    def staging(self) -> Table:
        """The payload strings read by steps 3 and 4."""
        return self.table("staging", schemas.STAGING_SCHEMA)

    @cached_property
    def text_counts(self) -> Table:
        """Distinct records with their occurrence counts, partitioned by day."""
        return self.table("text_counts", schemas.TEXT_COUNTS_SCHEMA, ["tarih"])

    @cached_property
    def structured(self) -> Table:
        """One typed row per app event, partitioned by day."""
        return self.table(
            "structured_events", schemas.STRUCTURED_EVENTS_SCHEMA, ["tarih"]
        )

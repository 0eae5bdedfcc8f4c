"""Compact small landed files into an hourly partitioned table with fewer, well-sized files."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    substring,
    when,
)

from logwharf.operators.joins import join_summary
from logwharf.sources.folders import list_files
from logwharf.storage.files import Location, scratch_folder
from logwharf.storage.landing import AfterLoad, SchemaEvolvingTable, read_landed_files
from logwharf.storage.warehouse import Warehouse

UNKNOWN = "unknown"
FILES_PER_PASS = 10_000
_HOUR_COLUMNS = ["date", "hour"]
_ORIGIN_COLUMNS = [*_HOUR_COLUMNS, "landed_file"]
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


class HourlyTable(SchemaEvolvingTable):
    """Landed rows partitioned by date and hour. A partition of n rows has n // ``rows_per_file`` + 1 similar-sized files."""

    cuts_long_files = False

    def _arranged(self, df: DataFrame) -> DataFrame:
        # One row per output partition. The "#" prefix keeps temporary columns from colliding with data columns.
        file_counts = (
            df.groupBy(*_HOUR_COLUMNS)
            .agg((floor(count("*") / self.rows_per_file) + 1).alias("#files"))
            .toArrow()
        )
        *file_offsets, total_files = accumulate(
            file_counts["#files"].to_pylist(), initial=0
        )
        layout_df = df.sparkSession.createDataFrame(
            file_counts.append_column("#first", pa.array(file_offsets, pa.int64()))
        )
        # Salting by source row index spreads even duplicate rows evenly and is deterministic across task retries.
        salt = F.hash("_metadata.file_name") + col("_metadata.row_index")
        file_index = col("#first") + pmod("#turn", "#files")
        salted_df = df.withColumn("#turn", salt).join(layout_df, _HOUR_COLUMNS)
        return salted_df.repartitionById(max(total_files, 1), file_index.cast("int"))


def _with_hour(df: DataFrame) -> DataFrame:
    timestamp = when(
        col("timestamp_str").rlike(_TIMESTAMP_PATTERN), col("timestamp_str")
    )
    partition_columns = {
        "date": substring(timestamp, 1, 10),
        "hour": substring(timestamp, 12, 2),
    }
    return df.withColumns(
        {
            name: coalesce(value, lit(UNKNOWN))
            for name, value in partition_columns.items()
        }
    )


def compacted_table(warehouse: Warehouse) -> HourlyTable:
    schema = "landed_file string, timestamp_str string, date string, hour string"
    return warehouse.table("landing_by_hour", schema, _HOUR_COLUMNS, HourlyTable)


def _merge_and_verify(table: HourlyTable, source_df: DataFrame) -> None:
    """Merge rows into their hourly partitions, and raise if any source file's stored row count does not match."""
    table.add_columns(source_df.columns)
    hours = [
        hour
        for (hour,) in source_df.select(concat_ws(" ", *_HOUR_COLUMNS))
        .distinct()
        .collect()
    ]

    def read_affected_hours() -> DataFrame:
        return table.read().filter(concat_ws(" ", *_HOUR_COLUMNS).isin(hours))

    if (existing_df := read_affected_hours()).isEmpty():
        missing_columns = {
            name: lit(None).cast("string")
            for name in table.columns_missing_from(source_df)
        }
        table.replace_partitions(source_df.withColumns(missing_columns))
    else:
        new_df = join_summary(
            source_df,
            existing_df.select(*_ORIGIN_COLUMNS).distinct(),
            _ORIGIN_COLUMNS,
            "left_anti",
        )
        retained_df = existing_df.join(
            new_df.select(*_HOUR_COLUMNS).distinct(), _HOUR_COLUMNS, "left_semi"
        )
        table.rewrite(retained_df.unionByName(new_df, allowMissingColumns=True))
    mismatches = (
        source_df.groupBy("landed_file")
        .count()
        .exceptAll(read_affected_hours().groupBy("landed_file").count())
    )
    if mismatch := mismatches.first():
        raise RuntimeError(
            f"the compacted table does not hold exactly the rows of {mismatch['landed_file']}"
        )


def compact(
    warehouse: Warehouse,
    folder: Location,
    after_load: AfterLoad = AfterLoad(),
    files_per_pass: int = FILES_PER_PASS,
) -> HourlyTable:
    """Compact all small files in ``folder`` into the hourly table, leaving their rows unchanged.

    Files are read in batches of ``files_per_pass``, but each hourly partition is written only once.

    Rows keep their source file name, and files already present in a partition are skipped. Rerunning after an
    interruption, or with more files, therefore neither loses nor duplicates rows. Source files are cleaned up
    only after their row counts have been verified.
    """
    after_load.check(folder)
    table = compacted_table(warehouse)
    if files := list_files(folder.create(), "*.parquet"):
        # Opening small files dominates the cost, so read them once and stage them as a few large files.
        staging_folder = scratch_folder(warehouse.spark, "small-files")
        for start in range(0, len(files), files_per_pass):
            batch_df = read_landed_files(folder, files[start : start + files_per_pass])
            _with_hour(batch_df).write.mode("append").parquet(staging_folder.uri)
        _merge_and_verify(
            table,
            warehouse.spark.read.option("mergeSchema", "true").parquet(
                staging_folder.uri
            ),
        )
        staging_folder.discard()
        after_load.apply(folder, files)
    return table


def files_per_hour(table: HourlyTable) -> DataFrame:
    """Return the row count and the file counts before and after compaction for each date and hour."""
    return (
        table.read()
        .groupBy(*_HOUR_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("landed_file").alias("files_before"),
            count_distinct("_metadata.file_path").alias("files_after"),
        )
    )

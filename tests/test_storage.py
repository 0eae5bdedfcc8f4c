"""Test tables, landing folders and safeguards against deleting files the run does not own."""

from unittest.mock import Mock

import pytest

from logwharf.storage.compression import validate_codec
from logwharf.storage.files import (
    VersionedState,
    Journal,
    Location,
    scratch_folder,
    shared_folder,
)
from logwharf.storage.landing import AfterLoad, LandingFolder
from logwharf.storage.tables import Table
from logwharf.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    local_path,
    collect_rows,
    stopped_at,
)

SCHEMA = "n int, tarih string"
EDGE_CASE_PARTITION_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "a/b=c",
    "..",
    "100%",
    "it's\\",
    "\0",
    "çö",
    "A",
    "a",
    "01",
    "1",
]


def test_edge_case_partition_values_round_trip_and_can_be_overwritten(spark, warehouse):
    table = warehouse.table("days", SCHEMA, ["tarih"])
    rows = list(enumerate(EDGE_CASE_PARTITION_VALUES))
    table.replace(spark.createDataFrame(rows, SCHEMA))
    assert table.partitions() == set(EDGE_CASE_PARTITION_VALUES)
    assert_same_rows(collect_rows(table.read()), rows)
    assert_same_rows(collect_rows(table.read(EDGE_CASE_PARTITION_VALUES[:2])), rows[:2])

    table.replace(spark.createDataFrame([(99, "a")], SCHEMA))
    assert collect_rows(table.read()) == [(99, "a")]
    assert collect_rows(
        Warehouse(warehouse.root, "days_reopened")
        .table("days", SCHEMA, ["tarih"])
        .read()
    ) == [(99, "a")]


def test_write_minimises_file_count_within_row_limit(spark, folder):
    table = Warehouse(folder, rows_per_file=40).table("days", SCHEMA, ["tarih"])
    table.replace(
        spark.range(0, 110, numPartitions=8).selectExpr(
            "int(id) n", "if(id < 100, 'long', 'short') tarih"
        )
    )
    rows_per_file_df = table.read().groupBy("tarih", "_metadata.file_path").count()
    assert_same_rows(
        collect_rows(rows_per_file_df, "tarih", "count"),
        [("long", 40), ("long", 40), ("long", 20), ("short", 10)],
    )


def test_landing_table_keeps_evolved_schema_when_reopened_in_another_database(
    spark, warehouse
):
    warehouse.landing.load(
        spark.createDataFrame([("first", 1)], "load_id string, retryCount int")
    )
    warehouse.landing.load(
        spark.createDataFrame([("second", "x")], "load_id string, `@new` string")
    )
    expected = [("first", "1", ""), ("second", "", "x")]
    for instance in (warehouse, Warehouse(warehouse.root, "landing_reopened")):
        assert_same_rows(
            collect_rows(instance.landing.read(), "load_id", "retryCount", "@new"),
            expected,
        )


def test_rejects_table_name_registered_at_another_location(folder):
    Warehouse(folder / "one", "shared_name").table("days", SCHEMA)
    with pytest.raises(ValueError, match="already has a table"):
        Warehouse(folder / "other", "shared_name").table("days", SCHEMA)


def test_opening_table_recovers_interrupted_rewrite(spark, warehouse):
    table = warehouse.table("days", SCHEMA, ["tarih"])
    table.append(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], SCHEMA))
    with stopped_at(Table, "_insert"):
        table.rewrite(table.read(["a"]).distinct())
    # Simulate the worst-case crash: the partition's old files are deleted but the new ones are not yet in place.
    for file in (local_path(table.location) / "tarih=a").glob("*.parquet"):
        file.unlink()
    assert_same_rows(
        collect_rows(warehouse.table("days", SCHEMA, ["tarih"]).read()),
        [(1, "a"), (2, "b")],
    )


def test_write_batch_is_idempotent_after_interrupted_file_move(spark, folder):
    landing = LandingFolder(folder / "data")
    rows = [
        (day, "00", "07", "x") for day in ("2025-03-01", "2025-03-02", "2025-03-03")
    ]
    batch_df = spark.createDataFrame(
        rows, "date string, hour string, minute string, text string"
    )
    landing.write_batch("first", batch_df)
    with stopped_at(Location, "move_to", call=3):
        landing.write_batch("second", batch_df)
    assert 3 < len(list_parquet_files(landing.location)) < 6
    for _ in range(2):
        landing.write_batch("second", batch_df)
    assert_same_rows(collect_rows(landing.read(), *batch_df.columns), rows * 2)


def test_only_paths_created_by_current_run_can_be_deleted(spark, folder):
    with pytest.raises(PermissionError):
        folder.discard()
    with pytest.raises(PermissionError):
        shared_folder(spark).discard()
    with pytest.raises(ValueError, match="not made by this run"):
        AfterLoad("delete").check(folder)

    scratch = scratch_folder(spark, "test").create()
    assert Location(spark, spark.conf.get("spark.checkpoint.dir")).holds(scratch)
    with pytest.raises(ValueError, match="not a path within"):
        (scratch / "..").discard()
    scratch.discard()
    assert not scratch.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_journal_entry_cannot_be_overwritten(folder):
    journal = Journal(folder / "notes")
    journal.write("step", rows=3)
    with pytest.raises(OSError):
        journal.write("step", rows=4)
    assert (journal.names(), journal.read("step"), journal.read("other")) == (
        ["step"],
        {"rows": 3},
        None,
    )


def test_versioned_state_loads_latest_version_and_rejects_stale_writer(folder):
    for number in range(6):
        versioned_state = VersionedState(folder, number=0)
        assert versioned_state.state == {"number": number}
        versioned_state.update(number=number + 1)
    VersionedState(folder).update(number=-1)
    with pytest.raises(OSError):
        versioned_state.update(number=7)


def test_rejects_unknown_codecs(spark):
    assert validate_codec(spark, "ZSTD") == "zstd"
    with pytest.raises(ValueError, match="unknown codec"):
        validate_codec(spark, "zip")

"""Test export ingestion and data recovery. The malformed lines and corrupt files are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from logwharf.plans import compaction, incremental, ingest, recovery
from logwharf.sources.archive import DATASETS
from logwharf.sources.exports import resolve_ingest_day
from logwharf.sources.folders import read_dumps
from logwharf.sources.replay import replay_as_share
from logwharf.storage.files import run_folder
from logwharf.storage.landing import AfterLoad, LandingTable
from logwharf.storage.tables import Table
from logwharf.storage.warehouse import Warehouse
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    list_parquet_files,
    write_export_file,
    write_landing_file,
    local_path,
    compress_lines,
    make_app_record,
    collect_rows,
    stopped_at,
)


def test_ingest_day_defaults_to_yesterday():
    assert resolve_ingest_day(None, NOW) == resolve_ingest_day("", NOW) == DAY
    assert resolve_ingest_day("2024-02-29", NOW) == date(2024, 2, 29)
    for invalid_day in ("2025-02-29", "20250310", "2025-3-10"):
        with pytest.raises(ValueError):
            resolve_ingest_day(invalid_day, NOW)


def test_day_without_files_only_logs_warning(folder, warehouse, caplog):
    assert (
        collect_rows(
            ingest.ingest_day(warehouse, folder / "share", "APP", ingest_time=NOW)
        )
        == []
    )
    assert "no export files of APP for 2025-03-10" in caplog.text


def test_daily_ingest_deletes_minute_files_only_after_successful_load(
    spark, folder, warehouse
):
    def list_minute_files():
        return set(local_path(run_folder(spark)).glob("minute-files-*/**/*.parquet"))

    share = folder / "share"
    existing_files = list_minute_files()
    path = write_export_file(
        share,
        "a.gz",
        compress_lines(
            make_app_record(retryCount=2), "{cut", make_app_record(created="soon")
        ),
    )
    write_export_file(
        share, "a.gz.tmp", compress_lines(make_app_record("unfinished upload"))
    )
    write_export_file(
        share, "a.gz", compress_lines(make_app_record("other app")), app_id="APP2"
    )
    write_export_file(
        share, "a.gz", compress_lines(make_app_record("other day")), day=NOW.date()
    )
    with stopped_at(LandingTable, "load"):
        ingest.ingest_day(warehouse, share, "APP", ingest_time=NOW)
    [leftover_path] = list_minute_files() - existing_files
    parquet_file = pq.ParquetFile(leftover_path)
    assert leftover_path.parts[-4:-1] == ("date=2025-03-10", "hour=08", "minute=15")
    assert (
        set(map(str, parquet_file.schema_arrow.types)) == {"string"}
        and "hour" not in parquet_file.schema_arrow.names
    )
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"

    assert collect_rows(
        ingest.ingest_day(warehouse, share, "APP", ingest_time=NOW)
    ) == [(path, "ok", 3, 2, 1)]
    assert list_minute_files() - existing_files == {leftover_path}
    assert collect_rows(
        warehouse.landing.read(), "source_id", "hour", "eventId", "retryCount"
    ) == [(path, "08", "e1", "2")]
    quarantined = collect_rows(
        warehouse.quarantine.read(), "source_id", "source_position", "reason"
    )
    assert_same_rows(quarantined, [(path, 2, "malformed"), (path, 3, "bad_time")])


def test_backfill_loads_each_file_exactly_once_across_failures_and_reruns(
    folder, warehouse
):
    def run_backfill():
        return ingest.backfill(
            warehouse, share, DAY - timedelta(days=1), DAY, lenient=True
        )

    share = folder / "share"
    first_path = write_export_file(
        share,
        "a.gz",
        compress_lines(
            make_app_record("a"),
            make_app_record("a"),
            make_app_record("timeless", created="soon"),
        ),
    )
    corrupt_path = write_export_file(
        share, "b.gz", compress_lines(make_app_record("b"))[:-4]
    )
    with stopped_at(ingest, "_ledger_entries"):
        run_backfill()
    assert warehouse.landing.partitions() and not incremental.take_in_new_loads(
        warehouse
    )
    run_backfill()
    assert not ingest.unfinished_loads(warehouse)
    late_path = write_export_file(share, "c.gz", compress_lines(make_app_record("c")))
    expected = [
        (first_path, "ok", 3, 0, 3),
        (corrupt_path, "damaged", 0, 0, 0),
        (late_path, "ok", 1, 0, 1),
    ]
    assert_same_rows(collect_rows(run_backfill()), expected)
    files = list_parquet_files(warehouse.root)
    assert_same_rows(collect_rows(run_backfill()), expected)
    assert list_parquet_files(warehouse.root) == files
    assert sorted(collect_rows(warehouse.landing.read(), "eventId")) == [
        ("a",),
        ("a",),
        ("c",),
        ("timeless",),
    ]
    assert collect_rows(warehouse.quarantine.read(), "source_id", "reason") == [
        (corrupt_path, "damaged_file")
    ]

    write_export_file(share, "b.gz", compress_lines(make_app_record("b")))
    assert_same_rows(
        collect_rows(run_backfill()),
        [expected[0], (corrupt_path, "ok", 1, 0, 1), expected[2]],
    )


def create_export_lines_df(spark, *rows):
    """Create an ``app_log_lines`` DataFrame for one app and day from (file name, line) pairs."""
    return spark.createDataFrame(
        [(line_id, "APP", DAY, *row) for line_id, row in enumerate(rows)],
        DATASETS["app_log_lines"],
    )


def test_replay_preserves_file_names_in_ledger_and_quarantine(spark, warehouse):
    lines_df = create_export_lines_df(
        spark,
        ("a b.gz", make_app_record()),
        ("c.json.gz", make_app_record()),
        ("a b.gz", "{cut"),
        ("_odd/name", "{}"),
    )
    with replay_as_share(lines_df) as share:
        report = collect_rows(
            ingest.ingest_day(warehouse, share, "APP", ingest_time=NOW),
            "file_path",
            "n_landed",
        )
    prefix = "appId=APP/year=2025/month=03/day=10"
    assert_same_rows(
        report,
        [
            (f"{prefix}/a b.gz", 1),
            (f"{prefix}/c.json.gz", 1),
            (f"{prefix}/%_odd%2Fname.gz", 1),
        ],
    )
    assert collect_rows(
        warehouse.quarantine.read(), "source_id", "source_position"
    ) == [(f"{prefix}/a b.gz", 2)]


def test_schema_evolution_adds_new_keys_regardless_of_column_count(spark, warehouse):
    extra_fields = {f"junk{i}": i for i in range(1200)}
    ingest.land_export_lines(
        warehouse,
        create_export_lines_df(
            spark, ("a.gz", make_app_record(**extra_fields))
        ).coalesce(1),
        "first",
        NOW,
    )
    second_df = create_export_lines_df(
        spark, ("a.gz", make_app_record(network="wifi", timestamp="own"))
    )
    ingest.land_export_lines(warehouse, second_df.coalesce(1), "second", NOW)
    assert extra_fields.keys() < set(warehouse.landing.columns)
    landing_df = warehouse.landing.read()
    timestamp = "2025-03-10 08:15:30.250"
    expected = [("1199", "", "", timestamp), ("", "wifi", "own", timestamp)]
    assert_same_rows(
        collect_rows(landing_df, "junk1199", "network", "key__timestamp", "timestamp"),
        expected,
    )


def test_reading_rejected_lines_uses_partition_pruning(
    spark, warehouse, monkeypatch, capsys
):
    original_rejected = ingest.rejected
    monkeypatch.setattr(
        ingest,
        "rejected",
        lambda df: original_rejected(df).explain() or original_rejected(df),
    )
    ingest.land_export_lines(
        warehouse,
        create_export_lines_df(spark, ("a.gz", make_app_record()), ("a.gz", "{cut")),
        "first",
        NOW,
    )
    assert "PartitionFilters: [isnotnull(reason" in capsys.readouterr().out


@pytest.mark.parametrize("fine", [[], [make_app_record(None, customerId=None), "{}"]])
@pytest.mark.parametrize(
    "refused",
    [
        {},
        {
            None: "damaged_file",
            "": "blank",
            "[]": "not_object",
            "{cut": "malformed",
            make_app_record(created="x"): "bad_time",
        },
    ],
)
def test_every_line_is_loaded_or_quarantined_including_duplicates(
    spark, warehouse, fine, refused
):
    rows = [(7, "APP", DAY, "a.gz", line) for line in [*fine, *refused] * 2]
    lines_df = spark.createDataFrame(rows, DATASETS["app_log_lines"]).coalesce(1)
    ingest.land_export_lines(warehouse, lines_df, "first", NOW)
    assert_same_rows(
        collect_rows(warehouse.landing.read(), "parsed_message"),
        [(line,) for line in fine] * 2,
    )
    assert_same_rows(
        collect_rows(warehouse.quarantine.read(), "raw", "reason"),
        [*refused.items()] * 2,
    )


def test_quarantine_reprocessing_loads_each_line_exactly_once_across_failures(
    spark, warehouse
):
    lines_df = create_export_lines_df(
        spark,
        *[
            ("a.gz", line)
            for line in (
                make_app_record("fine"),
                "{cut",
                *[make_app_record(created="soon")] * 2,
            )
        ],
    )
    ingest.land_export_lines(warehouse, lines_df, "first", NOW)
    for target, attr_name in [(Table, "rewrite"), (recovery, "take_in_new_loads")]:
        with stopped_at(target, attr_name):
            recovery.readmit_lines(warehouse, NOW)
    recovery.readmit_lines(warehouse, NOW)
    landing_rows = collect_rows(
        warehouse.landing.read(), "eventId", "app_id", "timestamp_str"
    )
    assert_same_rows(
        landing_rows,
        [
            ("fine", "APP", "2025-03-10 08:15:30"),
            *[("e1", "APP", "2025-03-11 03:00:00")] * 2,
        ],
    )
    assert sorted(collect_rows(warehouse.quarantine.read(), "reason")) == [
        ("malformed",),
        ("readmitted",),
        ("readmitted",),
    ]
    assert_same_rows(
        collect_rows(warehouse.text_counts.read(), "tarih", "adet"),
        [("2025-03-10", 1), ("soon", 2)],
    )
    assert_same_rows(
        collect_rows(warehouse.structured.read(), "tarih", "eventid"),
        [("2025-03-10", "fine"), ("soon", "e1")],
    )


def test_dump_replay_compares_and_loads_values_verbatim(spark, warehouse):
    warehouse.landing.load(
        spark.createDataFrame(
            [("old", "1.50", "1e3")], ["load_id", "customerId", "eventId"]
        )
    )
    existing_record, missing_record = (
        f'{{"timestamp": 0, "customerId": 1.50, "eventId": {event_id}}}'
        for event_id in ("1e3", "1000.00")
    )
    dumps_df = spark.createDataFrame(
        [("a.json", f"[{existing_record},{missing_record}]")], DATASETS["buffer_dumps"]
    )
    recovered_df = recovery.replay_dumps(warehouse, dumps_df, NOW)
    assert collect_rows(recovered_df, "customerId", "eventId", "parsed_message") == [
        ("1.50", "1000.00", missing_record)
    ]


def test_dump_replay_is_idempotent(spark, folder, warehouse):
    warehouse.landing.load(
        spark.createDataFrame(
            [("old", "c1", "landed")], ["load_id", "customerId", "eventId"]
        )
    )
    elements = [
        make_app_record(event_id, timestamp=0) for event_id in ("landed", "lost", None)
    ] + [make_app_record("timeless"), "7"]
    dumps_dir = (folder / "dumps").create()
    (dumps_dir / "whole.json").write_text(f"[{','.join(elements)}]")
    (dumps_dir / "cut.json").write_text("[{")
    for _ in range(2):
        recovery.replay_dumps(warehouse, read_dumps(dumps_dir), NOW)
    assert sorted(collect_rows(warehouse.landing.read(), "eventId")) == [
        ("",),
        ("landed",),
        ("lost",),
    ]
    reasons = sorted(collect_rows(warehouse.quarantine.read(), "reason"))
    assert reasons == [("bad_time",), ("not_object",), ("unreadable_dump",)]


def test_quarantine_is_idempotent(spark, warehouse):
    rows = [
        (line_id, "APP", DAY, "a.gz", line)
        for line_id, line in enumerate(["", "", "{}"])
    ]
    for _ in range(2):
        recovery.quarantine_lines(
            warehouse,
            spark.createDataFrame(rows, DATASETS["app_log_lines"]),
            "exports",
            NOW,
        )
    assert sorted(
        collect_rows(warehouse.quarantine.read(), "source_position", "reason")
    ) == [(0, "blank"), (1, "blank")]


def test_compaction_recovers_from_failure_and_includes_new_files(folder):
    warehouse = Warehouse(folder / "warehouse", rows_per_file=4)
    source_dir = folder / "small"
    archive_policy = AfterLoad("archive", folder / "archive")
    write_landing_file(
        source_dir,
        "minute=01/a.parquet",
        timestamp_str=["2025-03-20 22:01:00"] * 3 + [None],
    )
    with stopped_at(AfterLoad, "apply"):
        compaction.compact(warehouse, source_dir, archive_policy)
    write_landing_file(
        source_dir,
        "minute=02/b.parquet",
        timestamp_str=["2025-03-20 22:02:00"] * 5,
        turn=["left"] * 5,
    )
    table = compaction.compact(warehouse, source_dir, archive_policy, files_per_pass=1)
    expected = [("2025-03-20", "22", 8, 2, 3), ("unknown", "unknown", 1, 1, 1)]
    assert_same_rows(collect_rows(compaction.files_per_hour(table)), expected)
    assert table.read().filter("turn = 'left'").count() == 5
    assert (
        list_parquet_files(source_dir),
        len(list_parquet_files(archive_policy.archive)),
    ) == (set(), 2)

"""Tests for stream replays with a backlog of many batches. All records and malformed messages are synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from logwharf.catalogue import QUERIES
from logwharf.sources.archive import DATASETS
from logwharf.sources.replay import ReplaySource, replay_as_feed
from logwharf.statements import duckdb_statements
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming import ingest, uploads
from logwharf.streaming.batches import CATCH_UP, Pace, start_batches
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    connect_duckdb,
    make_atm_message,
    compress_lines,
    make_app_record,
    collect_rows,
    stopped_at,
)

PACE = Pace(records=2)
LINES = [
    (
        n,
        "APP",
        DAY,
        "a.gz",
        (
            make_app_record(f"e{n % 9}", receivedAt=n % 4, customerId=f"c{n % 2}")
            if n % 11
            else "{cut"
        ),
    )
    for n in range(48)
]
PATHS = [f"appId=APP/year=2025/month=03/day=10/{n % 2}.gz" for n in range(24)]
UPLOADED_RECORDS = [line[-1] for line in LINES[:6]] * 4
MESSAGES = [
    (
        0,
        n,
        NOW,
        make_atm_message(
            f"t{n % 9}",
            "failed" if n % 2 else "requested",
            f"2025-03-21T20:0{n % 2 * 5}:00Z",
        ),
    )
    for n in range(48)
]


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Write an archive with 24 batches per stream and return its path."""
    snapshots = [
        (path, NOW + timedelta(minutes=n), compress_lines(*UPLOADED_RECORDS[: n + 1]))
        for n, path in enumerate(PATHS)
    ]
    folder = tmp_path_factory.mktemp("backlog")
    rows_by_dataset = {
        "app_log_lines": LINES,
        "atm_messages": MESSAGES,
        "app_log_uploads": snapshots,
    }
    for name, schema in DATASETS.items():
        pq.write_table(
            spark.createDataFrame(rows_by_dataset.get(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def triggers_of(spark, backlog, warehouse, monkeypatch):
    """Return a function that runs a query in ``warehouse``, checks it against DuckDB and counts a stream's triggers."""
    monkeypatch.setattr(Warehouse, "scratch", lambda *_: warehouse)

    def run_and_count_triggers(name, stream="*"):
        rows = collect_rows(QUERIES[name](spark, backlog, pace=PACE))
        assert rows
        assert_same_rows(
            rows, connect_duckdb(backlog).sql(duckdb_statements()[name]).fetchall()
        )
        return len(warehouse.root.matches(f"checkpoints/{stream}/commits/[0-9]*"))

    return run_and_count_triggers


def test_batches_in_one_trigger_have_separate_loads_and_counts(
    triggers_of, warehouse, caplog
):
    caplog.set_level("INFO", ingest.log.name)
    assert triggers_of("ingest_app_stream") == 3
    load_stats = [
        record.args for record in caplog.records if record.name == ingest.log.name
    ]
    assert [n_read for _, n_read, _, _ in load_stats] == [2] * 24
    assert_same_rows(
        collect_rows(warehouse.landing.read().groupBy("load_id").count()),
        [stats[::2] for stats in load_stats],
    )


def test_trigger_respects_batch_limit(spark, folder):
    row_counts = []
    with replay_as_feed(
        spark.range(48, numPartitions=1), records=2, at_once=2
    ) as source:
        start_batches(
            source.stream,
            lambda batch_df, _: row_counts.append(batch_df.count()),
            folder,
            CATCH_UP,
        ).awaitTermination()
    assert row_counts == [4] * 12


def test_batches_in_one_trigger_are_ingested_exactly_once_after_restart(
    spark, folder, warehouse
):
    lines_df = spark.createDataFrame(LINES[:6], DATASETS["app_log_lines"]).coalesce(1)
    source = ReplaySource(folder / "feed", lines_df, records=2, at_once=3)
    source.send(lines_df)
    with stopped_at(ingest.log, "info"):
        ingest.land_app_lines(warehouse, source.stream).awaitTermination()
    ingest.land_app_lines(warehouse, source.stream).awaitTermination()
    assert_same_rows(
        collect_rows(warehouse.landing.read(), "source_position"),
        [(str(n),) for n in range(1, 6)],
    )
    assert collect_rows(warehouse.quarantine.read(), "source_position") == [(0,)]


LIVE_TABLES = [
    "stream_day_text_counts",
    "stream_first_received",
    "stream_structured_events",
    "stream_session_totals",
    "stream_minute_volumes",
    "stream_atm_latest_status",
    "stream_atm_failure_rates",
    "stream_atm_unanswered",
]


def test_upload_backlog_creates_one_load_per_batch(
    spark, backlog, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda *_: warehouse)
    ingested_df = QUERIES["stream_gzip_exports"](spark, backlog, pace=Pace(records=1))
    expected = [
        (PATHS[n], text)
        for n in (22, 23)
        for text in UPLOADED_RECORDS[: n + 1]
        if text != "{cut"
    ]
    assert_same_rows(collect_rows(ingested_df, "file_path", "parsed_message"), expected)
    assert len(warehouse.checkpoint("uploads").matches("commits/[0-9]*")) == 3
    assert len(warehouse.export_states.partitions()) == 24


def test_retrying_trigger_with_multiple_uploads_is_idempotent(spark, warehouse):
    path = "appId=APP/year=2025/month=03/day=10/a.gz"
    rows = [
        (
            path,
            NOW + timedelta(minutes=n),
            compress_lines(*[make_app_record()] * n, "{cut"),
        )
        for n in (1, 3)
    ]
    snapshots_df = spark.createDataFrame(rows, DATASETS["app_log_uploads"]).selectExpr(
        "*",
        "bigint(length(content)) length",
        "xxhash64(content) content_hash",
        "string(minute(modified_at)) batch_key",
    )
    for _ in range(2):
        uploads.land_states(warehouse, snapshots_df, "first")
        load_counts = collect_rows(warehouse.landing.read().groupBy("load_id").count())
        assert_same_rows(load_counts, [("uploads_first_1", 1), ("uploads_first_3", 2)])
        assert collect_rows(warehouse.quarantine.read(), "load_id") == [
            ("uploads_first_1",)
        ]


def count_batches_per_file(warehouse):
    atm_df = warehouse.spark.read.parquet((warehouse.root / "atm_files").uri)
    assert not {"load_id", "batch_key"} & set(atm_df.columns)
    batch_counts_df = atm_df.groupBy("_metadata.file_path").agg(
        expr("count(DISTINCT int(source_position) DIV 2) AS n")
    )
    return [n for (n,) in collect_rows(batch_counts_df, "n")]


def test_batches_in_one_trigger_write_separate_minute_files(triggers_of, warehouse):
    assert triggers_of("ingest_atm_stream") == 3
    assert count_batches_per_file(warehouse) == [1] * 48


def test_backlog_writes_one_file_per_batch_to_unpartitioned_folder(
    triggers_of, warehouse
):
    assert triggers_of("ingest_atm_to_table", "atm_topic") == 3
    assert count_batches_per_file(warehouse) == [1] * 24

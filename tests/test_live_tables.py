"""Test write behavior and failure recovery of streaming tables against hand-written expected rows."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from logwharf.plans.incremental import StructuredEvents, TextCounts
from logwharf.sources.replay import ReplaySource
from logwharf.storage import live_tables
from logwharf.storage.files import VersionedState, Location
from logwharf.storage.warehouse import Warehouse
from logwharf.streaming.app_tables import (
    FirstReceivedEvents,
    MinuteVolumes,
    SessionTotals,
)
from logwharf.streaming.atm_tables import FailureRates, LatestStatus, UnansweredRequests
from logwharf.streaming.batches import keep_current
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_atm_message,
    local_path,
    make_app_record,
    collect_rows,
    create_staged_df,
    stopped_at,
)

DAY = "2025-03-10"
CREATED = datetime(2025, 3, 10, 8, 15, 30, 250_000)
VIEW = make_app_record("e1", receivedAt=20)
STOP = make_app_record("e2", "clientSessionStop")
EARLIER_CLICK = make_app_record("e1", "buttonClick", receivedAt=10)
APP_BATCHES = (
    "line_id long, app_id string, folder_day date, log_text string",
    [(0, "APP", date(2025, 3, 10), VIEW), (1, "APP", date(2025, 3, 10), STOP)],
    [(2, "APP", date(2025, 3, 11), EARLIER_CLICK), (3, "APP", date(2025, 3, 11), STOP)],
)
DECLINED = (0, 2, make_atm_message("t1", "declined", "2025-03-21T20:01:00Z"))
ATM_BATCHES = (
    "partition_no long, offset_no long, msg_value string",
    [(0, 0, make_atm_message("t2")), DECLINED],
    [
        DECLINED,
        (0, 3, make_atm_message("t1")),
        (0, 4, make_atm_message("t2", "approved", "2025-03-21T20:03:00Z")),
    ],
)


def make_timestamp(hour, minute):
    return datetime(2025, 3, 21, hour, minute)


CASES = {
    TextCounts: (
        APP_BATCHES,
        (),
        [(VIEW, 1, DAY), (STOP, 2, DAY), (EARLIER_CLICK, 1, DAY)],
    ),
    StructuredEvents: (
        APP_BATCHES,
        ["eventdisplayname"],
        [("buttonClick",), ("clientSessionStop",)],
    ),
    FirstReceivedEvents: (
        APP_BATCHES,
        ["line_id", "received_at", "n_copies"],
        [(2, 10, 2), (1, None, 2)],
    ),
    SessionTotals: (APP_BATCHES, (), [("c1", "s1", 2, 1, CREATED, CREATED, True)]),
    MinuteVolumes: (APP_BATCHES, (), [("APP", datetime(2025, 3, 10, 8, 15), 4, 2)]),
    LatestStatus: (
        ATM_BATCHES,
        ["status", "n_messages"],
        [("declined", 2), ("approved", 2)],
    ),
    UnansweredRequests: (
        ATM_BATCHES,
        (),
        [("t2", make_timestamp(20, 0), make_timestamp(20, 3))],
    ),
    FailureRates: (
        ATM_BATCHES,
        (),
        [
            (make_timestamp(*start), None, 2, 1, 0.5)
            for start in ((19, 50), (19, 55), (20, 0))
        ],
    ),
}


@pytest.mark.parametrize("kind", CASES, ids=lambda table_cls: table_cls.name)
def test_restart_during_merge_counts_each_row_exactly_once(
    spark, folder, warehouse, monkeypatch, kind
):
    monkeypatch.setattr(live_tables, "FAN_IN", 2)
    (schema, *batches), columns, expected = CASES[kind]
    first_df, second_df = (
        spark.createDataFrame(rows, schema).coalesce(1) for rows in batches
    )
    source = ReplaySource(folder / "feed", first_df, records=2)
    source.send(first_df)
    source.send(second_df)
    with stopped_at(VersionedState, "update", call=2):
        keep_current(kind(warehouse), source.stream).awaitTermination()
    restarted_table = kind(Warehouse(warehouse.root, f"restarted_{kind.name}"))
    keep_current(restarted_table, source.stream).awaitTermination()
    assert_same_rows(collect_rows(restarted_table.read(), *columns), expected)


def test_write_amplification_is_bounded_for_equal_sized_batches_of_one_day(
    spark, warehouse
):
    table, rows_by_file = TextCounts(warehouse), {}
    text_expr = (
        f"""format_string('{{"clientCreationDate":"{DAY}","n":%d}}', id) AS log_text"""
    )
    for batch_id in range(20):
        table.apply(
            spark.range(
                100 * batch_id, 100 * batch_id + 100, numPartitions=1
            ).selectExpr(text_expr),
            str(batch_id),
        )
        for file in list_parquet_files(warehouse.root) - rows_by_file.keys():
            rows_by_file[file] = pq.read_metadata(
                local_path(warehouse.root) / file
            ).num_rows
    table.apply(spark.range(100).selectExpr(text_expr), "0")
    assert sum(rows_by_file.values()) == 18 * 100 + 2 * 800
    assert (
        len(table.read_runs().selectExpr("input_file_name()").distinct().collect())
        == 2 + 4
    )
    assert collect_rows(table.read().groupBy("adet").count()) == [(1, 2000)]


def test_view_drops_covered_stop_events_and_accepts_arbitrary_partition_values(
    spark, warehouse
):
    days = [None, "", "a/b=c", "it's\\", "\0", "${x}"]
    table = StructuredEvents(warehouse)
    table.apply(
        create_staged_df(spark, STOP, *(make_app_record(created=day) for day in days)),
        "first",
    )
    table.apply(create_staged_df(spark, VIEW), "second")
    assert_same_rows(
        collect_rows(table.read(), "tarih", "eventid"),
        [(day, "e1") for day in (DAY, *days)],
    )
    assert table.publish() == {DAY, *days}
    assert_same_rows(
        collect_rows(warehouse.structured.read()), collect_rows(table.read())
    )


def test_large_batches_skip_caching_and_are_counted_once_across_merges_and_failures(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(live_tables, "FAN_IN", 2)
    monkeypatch.setattr(live_tables, "MOST_ROWS_GATHERED", 0)
    monkeypatch.setattr(
        type(spark.range(1)),
        "persist",
        lambda _: pytest.fail("a large delivery was cached"),
    )
    table = FirstReceivedEvents(warehouse)
    # The third batch omits days whose next output directory still contains a stale, already merged run.
    for batch_id, days in enumerate(
        [(DAY, None, "a/b=c"), (DAY, None, ""), ("", "a/b=c"), (DAY,)]
    ):
        batch_df = create_staged_df(
            spark,
            *(make_app_record(created=day, receivedAt=9 - batch_id) for day in days),
        )
        batch_df = batch_df.selectExpr("*", f"bigint({batch_id}) AS line_id")
        with stopped_at(VersionedState, "update"):
            table.apply(batch_df, str(batch_id))
        table.apply(batch_df, str(batch_id))
    expected = [(DAY, 3, 3), (None, 1, 2), ("", 2, 2), ("a/b=c", 2, 2)]
    assert_same_rows(
        collect_rows(table.read(), "tarih", "line_id", "n_copies"), expected
    )
    assert table.read_runs().count() == 5


UNPARTITIONED_TABLES = [
    SessionTotals,
    MinuteVolumes,
    LatestStatus,
    FailureRates,
    UnansweredRequests,
]


@pytest.mark.parametrize(
    "kind", UNPARTITIONED_TABLES, ids=lambda table_cls: table_cls.name
)
def test_new_and_merged_runs_are_written_by_multiple_tasks(
    spark, folder, monkeypatch, kind
):
    monkeypatch.setattr(live_tables, "FAN_IN", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamps = [f"{DAY}T08:{minute:02d}:00Z" for minute in range(40)]
    rows = [
        (make_app_record(ts, created=ts), make_atm_message(ts, "failed", ts), offset)
        for offset, ts in enumerate(timestamps)
    ]
    batch_df = session.createDataFrame(
        rows, "log_text string, msg_value string, offset_no long"
    ).selectExpr(
        "*", "0L AS partition_no", "'APP' AS app_id", f"date('{DAY}') AS folder_day"
    )
    table = kind(Warehouse(Location(session, folder.uri)))
    for run_id in ("0-1", "1-1"):
        table.apply(batch_df, run_id)
        assert len(list_parquet_files(table.runs.location / f"run={run_id}")) > 1
        assert table.read_runs().count() == 40

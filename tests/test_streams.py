"""Test streaming across micro-batches, shutdowns and restarts. The malformed messages are synthetic."""

import threading
import time
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from logwharf.plans.incremental import TextCounts
from logwharf.sources import topic
from logwharf.sources.exports import stream_share
from logwharf.sources.replay import replay_as_feed
from logwharf.storage.files import Location
from logwharf.storage.landing import AfterLoad, LandingFolder, LandingTable
from logwharf.storage.tables import Table
from logwharf.streaming import ingest, queries, uploads
from logwharf.streaming.atm_tables import LatestStatus, UnansweredRequests
from logwharf.streaming.batches import (
    CATCH_UP,
    Pace,
    keep_current,
    run_until,
    start_batches,
)
from logwharf.streaming.loader import load_folder
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    write_export_file,
    make_atm_message,
    write_landing_file,
    local_path,
    compress_lines,
    make_app_record,
    collect_rows,
    create_staged_df,
    stopped_at,
)


class FileTopic:
    """File-backed fake of the ATM topic. Each ``send`` call produces one micro-batch."""

    def __init__(self, folder):
        self.folder = (folder / "topic").create()
        self.offset = 0
        reader = folder.spark.readStream.schema(
            "partition_no bigint, offset_no bigint, msg_value string"
        )
        self.stream = reader.option("maxFilesPerTrigger", 1).parquet(self.folder.uri)

    def send(self, *values):
        rows = [
            {"partition_no": 0, "offset_no": offset, "msg_value": text}
            for offset, text in enumerate(values, self.offset)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows),
            local_path(self.folder) / f"{self.offset}.parquet",
        )
        self.offset += len(values)


def test_exports_are_ingested_exactly_once_across_crash_and_graceful_shutdown(
    folder, warehouse
):
    share = folder / "share"
    write_export_file(share, "a.gz", compress_lines(make_app_record("a"), "{cut"))
    start_query = partial(
        ingest.land_app_lines, warehouse, stream_share(share, records_per_batch=0)
    )
    # The batch is written by the time its counts are logged, but Spark has not yet committed it to the checkpoint.
    with stopped_at(ingest.log, "info"):
        start_query().awaitTermination()

    write_export_file(
        share, "b.gz", compress_lines(make_app_record("b", newKey=1)), app_id="APP2"
    )
    write_export_file(share, "c.gz", b"no gzip")
    stop_event = threading.Event()
    stop_event.set()
    run_until(stop_event, start_query, Pace(records=0, seconds=3600))
    landed_rows = collect_rows(warehouse.landing.read(), "app_id", "eventId", "newKey")
    assert_same_rows(landed_rows, [("APP", "a", ""), ("APP2", "b", "1")])
    assert sorted(collect_rows(warehouse.quarantine.read(), "reason")) == [
        ("damaged_file",),
        ("malformed",),
    ]


def test_backlog_is_processed_in_bounded_batches_without_waiting_for_trigger_interval(
    folder,
):
    file_topic = FileTopic(folder)
    batch_sizes = []
    stop_event = threading.Event()
    for _ in range(3):
        file_topic.send(make_atm_message(), make_atm_message())

    def process_batch(batch_df, _):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 3:
            stop_event.set()

    start_time = time.monotonic()
    run_until(
        stop_event,
        partial(start_batches, file_topic.stream, process_batch, folder / "checkpoint"),
        Pace(2, seconds=120),
    )
    assert batch_sizes == [2, 2, 2]
    assert time.monotonic() - start_time < 120


def test_watcher_ingests_new_lines_from_modified_files_exactly_once(folder, warehouse):
    def run_watcher():
        uploads.watch_share(warehouse, share, pace=Pace(records=0)).awaitTermination()

    share = folder / "share"
    initial_content = compress_lines(make_app_record("a"), "{cut")
    appended_file = write_export_file(share, "a[1].gz", initial_content)
    completed_file = write_export_file(
        share, "b.gz", compress_lines(make_app_record("b"))[:-5]
    )
    run_watcher()
    write_export_file(
        share,
        "a[1].gz",
        initial_content + compress_lines(make_app_record("a"), make_app_record("more")),
    )
    write_export_file(share, "b.gz", compress_lines(make_app_record("b")))
    corrupt_file = write_export_file(share, "c.gz", b"no gzip")
    # The third write updates the ledger; by then the lines are already in the landing table.
    with stopped_at(Table, "replace_partitions", call=3):
        run_watcher()
    run_watcher()
    assert sorted(collect_rows(warehouse.landing.read(), "eventId")) == [
        ("a",),
        ("a",),
        ("b",),
        ("more",),
    ]
    assert collect_rows(warehouse.quarantine.read(), "source_id", "reason") == [
        (appended_file, "malformed")
    ]
    expected_report = [
        (appended_file, 3, 1, False, False),
        (completed_file, 1, 0, True, True),
        (corrupt_file, 0, 0, True, False),
    ]
    assert_same_rows(collect_rows(uploads.report_uploads(warehouse)), expected_report)


def test_watcher_processes_full_batches_immediately_and_flushes_on_shutdown(
    folder, warehouse, monkeypatch
):
    share = folder / "share"
    stop_event = threading.Event()
    batch_sizes = []
    for name in "abcde":
        write_export_file(share, f"{name}.gz", b"x" * 100)

    def land_states_spy(_, states_df, **options):
        batch_sizes.append(states_df.count())
        original_land_states(warehouse, states_df, **options)

    original_land_states = uploads.land_states
    batch_policy = Pace(records=2, seconds=3600)
    monkeypatch.setattr(uploads, "land_states", land_states_spy)
    watcher = uploads.watch_share(
        warehouse, share, batch_policy.trigger, pace=batch_policy
    )
    while not watcher.lastProgress:
        watcher.awaitTermination(1)
    watcher.stop()
    assert batch_sizes == [2, 2]
    stop_event.set()
    run_until(
        stop_event,
        partial(uploads.watch_share, warehouse, share, pace=batch_policy),
        batch_policy,
    )
    assert batch_sizes == [2, 2, 1]


@pytest.mark.parametrize(
    "query", [queries.ingest_app_stream, queries.ingest_atm_stream]
)
def test_query_respects_batch_size(spark, archives, caplog, query):
    caplog.set_level("INFO", ingest.log.name)
    query(spark, archives["odd"], pace=Pace(records=600))
    batch_sizes = [
        record.args[1] for record in caplog.records if record.name == ingest.log.name
    ]
    assert len(batch_sizes) > 1 and max(batch_sizes) == 600


def test_consumer_ingests_exactly_once_after_crash_between_write_and_load(
    folder, warehouse
):
    file_topic = FileTopic(folder)
    landing_folder = LandingFolder(folder / "flat", by_minute=False)
    start_query = partial(
        ingest.land_atm_messages,
        warehouse,
        file_topic.stream,
        landing_folder,
        load=True,
    )
    file_topic.send(make_atm_message(time="2025-03-21T20:00:00.25Z"))
    with stopped_at(ingest, "load_files"):
        start_query().awaitTermination()
    assert (
        len(list_parquet_files(landing_folder.location)) == 1
        and warehouse.landing.read().isEmpty()
    )
    start_query().awaitTermination()
    for df in (landing_folder.read(), warehouse.landing.read()):
        assert collect_rows(df, "timestamp") == [("2025-03-21 20:00:00.250",)]


def test_consumer_loads_its_own_files_without_schema_inference(
    folder, warehouse, monkeypatch
):
    file_topic = FileTopic(folder)
    landing_folder = LandingFolder(folder / "flat", by_minute=False)
    file_topic.send(make_atm_message(level="INFO"))
    file_topic.send(make_atm_message(Level="other", agentBuild=412))
    original_option = DataFrameReader.option
    option_keys = []
    monkeypatch.setattr(
        DataFrameReader,
        "option",
        lambda *args: option_keys.append(args[1]) or original_option(*args),
    )
    ingest.land_atm_messages(
        warehouse, file_topic.stream, landing_folder, load=True
    ).awaitTermination()
    assert "mergeSchema" not in option_keys
    written_df = landing_folder.read()
    assert_same_rows(
        collect_rows(warehouse.landing.read(), *written_df.columns),
        collect_rows(written_df),
    )
    assert_same_rows(
        collect_rows(written_df, "source_position", "agentBuild"),
        [("0", ""), ("1", "412")],
    )


def test_topic_messages_reach_folder_and_table_exactly_once_with_schema_evolution(
    folder, warehouse
):
    def consume():
        ingest.land_atm_messages(
            warehouse, file_topic.stream, landing_folder
        ).awaitTermination()

    file_topic = FileTopic(folder)
    landing_folder = LandingFolder(folder / "flat", by_minute=False, codec="zstd")
    file_topic.send(make_atm_message(level="INFO"))
    with stopped_at(ingest.log, "info"):
        consume()
    file_topic.send("{cut", None)
    file_topic.send(make_atm_message(agentBuild=412))
    consume()
    load_folder(
        warehouse, landing_folder.location, files_per_batch=1
    ).awaitTermination()

    assert [
        name.endswith(".zstd.parquet") and "/" not in name
        for name in list_parquet_files(landing_folder.location)
    ] == [True, True]
    for df in (landing_folder.read(), warehouse.landing.read()):
        assert_same_rows(
            collect_rows(df, "source_position", "level", "agentBuild"),
            [("0", "INFO", ""), ("3", "", "412")],
        )
    assert sorted(collect_rows(warehouse.quarantine.read(), "reason")) == [
        ("no_value",),
        ("not_record",),
    ]


def test_batch_row_counts_and_json_keys_are_computed_in_one_pass(
    spark, folder, warehouse, monkeypatch, caplog
):
    caplog.set_level("INFO", ingest.log.name)
    file_topic = FileTopic(folder)
    landing_folder = LandingFolder(folder / "flat", by_minute=False)
    file_topic.send(
        "{}",
        "{cut",
        make_atm_message(time="soon", refused=1),
        make_atm_message(Level="a"),
        *[make_atm_message(level="b")] * 2,
    )
    df_class = type(spark.range(1))
    group_by_calls = []
    original_group_by = df_class.groupBy
    monkeypatch.setattr(
        df_class,
        "groupBy",
        lambda df, *keys: group_by_calls.append(df) or original_group_by(df, *keys),
    )
    ingest.land_atm_messages(
        warehouse, file_topic.stream, landing_folder
    ).awaitTermination()
    assert len(group_by_calls) == 1
    assert [
        record.args[1:] for record in caplog.records if record.name == ingest.log.name
    ] == [(6, 4, 2)]
    assert "refused" not in landing_folder.columns()
    assert_same_rows(
        collect_rows(landing_folder.read(), "level", "key___4c_evel"),
        [("", ""), ("", "a"), ("b", ""), ("b", "")],
    )


def test_loader_archives_files_only_after_loading_them_exactly_once(folder, warehouse):
    def run_loader():
        load_folder(
            warehouse, landing_dir, AfterLoad("archive", archive_dir)
        ).awaitTermination()

    landing_dir = folder / "landed"
    archive_dir = folder / "archive"
    file_names = {"flat file+%.parquet", "date=2025-03-20/hour=22/minute=01/a.parquet"}
    for name in file_names:
        write_landing_file(landing_dir, name, timestamp_str=["2025-03-20 22:01:00"])
    for target_class, method_name in [(LandingTable, "load"), (AfterLoad, "apply")]:
        with stopped_at(target_class, method_name):
            run_loader()
        assert list_parquet_files(landing_dir) == file_names
    with stopped_at(Location, "move_to", call=2):
        run_loader()
    assert (
        len(list_parquet_files(landing_dir))
        == len(list_parquet_files(archive_dir))
        == 1
    )
    run_loader()
    assert (list_parquet_files(landing_dir), list_parquet_files(archive_dir)) == (
        set(),
        file_names,
    )
    assert_same_rows(
        collect_rows(warehouse.landing.read(), "landed_file", "minute"),
        [(name, "01") for name in file_names],
    )


def test_unreadable_file_is_retained_and_reported_without_blocking_other_files(
    folder, warehouse
):
    def run_loader():
        load_folder(
            warehouse, landing_dir, AfterLoad("archive", folder / "archive")
        ).awaitTermination()
        return sorted(
            name for (name,) in collect_rows(warehouse.landing.read(), "landed_file")
        )

    landing_dir = folder / "landed"
    for name in ("a.parquet", "cut.parquet", "z.parquet"):
        write_landing_file(landing_dir, name, timestamp_str=["2025-03-20 22:01:00"])
    truncated_file = local_path(landing_dir) / "cut.parquet"
    original_bytes = truncated_file.read_bytes()
    truncated_file.write_bytes(original_bytes[:-20])
    assert run_loader() == ["a.parquet", "z.parquet"] and list_parquet_files(
        landing_dir
    ) == {"cut.parquet"}
    assert collect_rows(warehouse.quarantine.read(), "source_id", "reason") == [
        ("cut.parquet", "unreadable_file")
    ]

    truncated_file.write_bytes(original_bytes)
    write_landing_file(landing_dir, "next.parquet", other=["x"])
    assert run_loader() == ["a.parquet", "cut.parquet", "next.parquet", "z.parquet"]


def test_late_result_clears_unanswered_request_after_restart(folder, warehouse):
    file_topic = FileTopic(folder)
    table = UnansweredRequests(warehouse)
    file_topic.send(make_atm_message("t1"))
    keep_current(table, file_topic.stream).awaitTermination()
    assert collect_rows(table.read(), "transaction_id", "result_at") == [("t1", None)]
    file_topic.send(make_atm_message("t1", "approved", "2025-03-21T20:02:00Z"))
    keep_current(table, file_topic.stream).awaitTermination()
    assert collect_rows(table.read()) == []


def test_replayed_batch_is_not_counted_twice(folder, warehouse):
    file_topic = FileTopic(folder)
    table = LatestStatus(warehouse)
    file_topic.send(make_atm_message("t1", "approved", "2025-03-21T20:01:00Z"))
    file_topic.send(make_atm_message("t1", "requested"), make_atm_message("t2"))
    with stopped_at(LatestStatus, "_point_view_at_runs", call=2):
        keep_current(table, file_topic.stream).awaitTermination()
    keep_current(table, file_topic.stream).awaitTermination()
    latest_statuses = collect_rows(
        table.read(), "transaction_id", "status", "n_messages"
    )
    assert_same_rows(latest_statuses, [("t1", "approved", 2), ("t2", "requested", 1)])


def test_new_stream_rejects_table_populated_by_another_source(spark, folder, warehouse):
    TextCounts(warehouse).apply(create_staged_df(spark, make_app_record()), "by_hand")
    with pytest.raises(ValueError, match="rows from elsewhere"):
        keep_current(TextCounts(warehouse), FileTopic(folder).stream)


@pytest.mark.parametrize(
    ("records", "sizes"), [(2000, [1000, 2000, 2000]), (0, [5000])]
)
def test_replay_emits_each_row_once_and_respects_batch_size(
    spark, folder, records, sizes
):
    batches = []
    with replay_as_feed(spark.range(5000, numPartitions=1), records) as feed:
        start_batches(
            feed.stream,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            folder,
            CATCH_UP,
        ).awaitTermination()
    assert sorted(map(len, batches)) == sizes
    assert sorted(sum(batches, [])) == [(i,) for i in range(5000)]


def test_topic_options_are_read_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(ValueError, match="kafka.bootstrap.servers"):
        topic.topic_options(session, 500, 60)
    # The broker address is a placeholder.
    settings = {"kafka.bootstrap.servers": "broker.example:9093", "subscribe": "atm"}
    for name, value in settings.items():
        session.conf.set(topic.SETTINGS_PREFIX + name, value)
    expected = settings | {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    expected |= {"minOffsetsPerTrigger": "500", "maxTriggerDelay": "60s"}
    assert expected.items() <= topic.topic_options(session, 500, 60).items()


def test_kafka_records_are_converted_to_messages(spark):
    arrival_time = datetime(2025, 3, 21, 20, tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [(3, 70, arrival_time, "ç".encode())],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_rows(topic.as_messages(records_df)) == [
        (3, 70, datetime(2025, 3, 21, 20), "ç")
    ]

"""Test optimisations that limit task size and avoid redundant work on large inputs."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from logwharf.catalogue import QUERIES
from logwharf.operators import events
from logwharf.plans import compaction, workflow
from logwharf.plans.incremental import StructuredEvents, TextCounts
from logwharf.session import apply_tuning
from logwharf.sources.archive import DATASETS
from logwharf.sources.folders import watch_files
from logwharf.storage import live_tables
from logwharf.storage.files import Location, run_folder, unsorted_writes
from logwharf.storage.tables import Table
from tests.support import (
    DAY,
    assert_same_rows,
    write_landing_file,
    make_app_record,
    collect_rows,
    create_staged_df,
)

FULL_PARSE_QUERIES = [
    "exports_to_structured",
    "readmit_quarantined_lines",
    "landing_schema_union",
    "landing_all_text",
]


@pytest.mark.parametrize("name", FULL_PARSE_QUERIES)
def test_full_parsed_dataset_is_not_cached(spark, archives, monkeypatch, name):
    df_class, persisted_dfs = type(spark.range(1)), []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class, "persist", lambda df: persisted_dfs.append(df) or original_persist(df)
    )
    assert not QUERIES[name](spark, archives["sample"]).isEmpty()
    input_files = [
        file
        for df in persisted_dfs
        if "members" in df.columns
        for file in df.inputFiles()
    ]
    assert not [file for file in input_files if archives["sample"] in file]
    assert not run_folder(spark).matches("parked-*")


def test_deduplicated_events_are_materialised_once_before_downstream_reads(
    spark, warehouse, monkeypatch
):
    n_computed = spark.sparkContext.accumulator(0)
    original_drop_stops = events.drop_covered_stops
    observed_counts = []
    counting_udf = udf(lambda event_id: n_computed.add(1) or event_id)
    deduplicated_df = events.to_deduplicated_structured(
        create_staged_df(
            spark, make_app_record("view"), make_app_record("stop", "clientSessionStop")
        )
    )
    monkeypatch.setattr(
        events,
        "drop_covered_stops",
        lambda df: observed_counts.append(n_computed.value) or original_drop_stops(df),
    )
    workflow.write_structured(
        warehouse.structured,
        deduplicated_df.withColumn("eventid", counting_udf("eventid")),
        [],
    )
    assert observed_counts == [2] and n_computed.value == 2
    assert collect_rows(warehouse.structured.read(), "eventid") == [("view",)]


@pytest.mark.parametrize(("given", "used"), [(None, "8"), ("0", "0")])
def test_unsorted_writes_restores_session_config(spark, given, used):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if given:
        session.conf.set(conf_key, given)
    with pytest.raises(OSError), unsorted_writes(session):
        assert session.conf.get(conf_key) == used
        raise OSError("the write failed")
    assert session.conf.get(conf_key, None) == given


def test_compaction_writes_each_hour_once_across_multiple_read_passes(
    folder, warehouse, monkeypatch
):
    def insert_spy(table, df, **options):
        inserted_counts.append(df.count())
        original_insert(table, df, **options)

    small_files_dir = folder / "small"
    original_insert = Table._insert
    inserted_counts = []
    column_by_file = {
        "a +%41.parquet": "kind",
        "minute=01/b.parquet": "Kind",
        "ç.parquet": "other",
        "_hour=1/d.parquet": "kind",
    }
    for name, column in column_by_file.items():
        write_landing_file(
            small_files_dir,
            name,
            timestamp_str=["2025-03-20 22:01:00"],
            **{column: ["x"]},
        )
    monkeypatch.setattr(Table, "_insert", insert_spy)
    table = compaction.compact(warehouse, small_files_dir, files_per_pass=1)
    assert inserted_counts == [3]
    expected = [
        ("a +%41.parquet", "x", None),
        ("minute=01/b.parquet", "x", None),
        ("ç.parquet", None, "x"),
    ]
    assert_same_rows(
        collect_rows(table.read(), "landed_file", "kind", "other"), expected
    )


def test_partition_discovery_task_count_is_capped(spark, folder):
    session = apply_tuning(spark.newSession())
    sc = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    for i in range(200):
        write_landing_file(folder, f"{i}/a.parquet", text=["x"])
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        watch_files(Location(session, folder.uri), "*.parquet")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    deadline = time.monotonic() + 30
    while (
        not (jobs := tracker.getJobIdsForGroup("listing"))
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert {
        tracker.getStageInfo(stage).numTasks
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
    } == {64}


def test_publish_merges_only_partitions_with_multiple_runs(
    spark, warehouse, monkeypatch
):
    table = StructuredEvents(warehouse)
    merged_partitions = set()
    table.apply(
        create_staged_df(
            spark,
            make_app_record(receivedAt=20),
            *[make_app_record(created="2025-03-11")] * 2,
        ),
        "first",
    )
    table.apply(
        create_staged_df(spark, make_app_record(name="buttonClick", receivedAt=10)),
        "second",
    )
    original_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda runs_df: merged_partitions.update(collect_rows(runs_df, "tarih"))
        or original_merge(runs_df),
    )
    table.publish()
    assert merged_partitions == {("2025-03-10",)}
    expected = [("2025-03-10", "buttonClick"), ("2025-03-11", "viewStop")]
    assert_same_rows(
        collect_rows(table.plain.read(), "tarih", "eventdisplayname"), expected
    )


def test_scan_is_split_into_small_partitions_regardless_of_core_count(spark, tmp_path):
    session = apply_tuning(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    (tmp_path / "lines.txt").write_bytes(b"line\n" * (8 << 20))
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() == 3


@pytest.mark.parametrize(("n_rows", "is_gathered"), [(10, True), (100_001, False)])
def test_only_small_batches_are_rebalanced_by_day(
    spark, warehouse, monkeypatch, capsys, n_rows, is_gathered
):
    def arrange_and_explain(df):
        original_arrange(df).explain()
        return original_arrange(df)

    table = TextCounts(warehouse)
    original_arrange = table.runs._arranged
    monkeypatch.setattr(table.runs, "_arranged", arrange_and_explain)
    log_text_expr = (
        "to_json(named_struct('clientCreationDate', '2025-03-10', 'n', id)) AS log_text"
    )
    table.apply(spark.range(n_rows).selectExpr(log_text_expr), "first")
    assert ("REBALANCE" in capsys.readouterr().out) == is_gathered
    assert table.read().count() == n_rows


def test_large_batch_is_detected_without_full_scan(spark):
    max_rows = live_tables.MOST_ROWS_GATHERED
    assert [
        live_tables.is_large(spark.range(n)) for n in (0, max_rows, max_rows + 1)
    ] == [False, False, True]
    batch_df = spark.range(20 * max_rows, numPartitions=40).filter(
        f"assert_true(id < {5 * max_rows}, 'read too far') IS NULL"
    )
    assert live_tables.is_large(batch_df)


def test_publish_does_not_cache_merged_partitions(spark, warehouse, monkeypatch):
    table = StructuredEvents(warehouse)
    table.apply(
        create_staged_df(
            spark, make_app_record("view"), make_app_record("stop", "clientSessionStop")
        ),
        "first",
    )
    monkeypatch.setattr(
        type(spark.range(1)), "persist", lambda _: pytest.fail("whole days were cached")
    )
    table.publish()
    assert collect_rows(table.plain.read(), "eventid") == [("view",)]
    assert not run_folder(spark).matches("parked-*")


def test_reprocessing_does_not_cache_large_loads_and_ranks_only_affected_events_for_report(
    spark, tmp_path, monkeypatch
):
    # The invalid timestamp is synthetic test data.
    bad_time_fields = {"@timestamp": "soon", "receivedAt": 2}
    records = [
        make_app_record("new", **bad_time_fields),
        make_app_record("old", **bad_time_fields),
        make_app_record("old", receivedAt=1),
        make_app_record("other"),
    ]
    lines = [
        (line_id, "APP", DAY, "a.gz", text) for line_id, text in enumerate(records)
    ]
    archive_df = spark.createDataFrame(lines, DATASETS["app_log_lines"])
    pq.write_table(archive_df.toArrow(), tmp_path / "app_log_lines.parquet")
    original_first_received = events.first_received
    dedup_inputs = []
    monkeypatch.setattr(
        events,
        "first_received",
        lambda df: dedup_inputs.append(df) or original_first_received(df),
    )
    monkeypatch.setattr(live_tables, "MOST_ROWS_GATHERED", 0)
    monkeypatch.setattr(
        type(archive_df), "persist", lambda _: pytest.fail("a whole load was cached")
    )
    result_df = QUERIES["readmit_quarantined_lines"](spark, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df, "line_id", "readmitted", "in_structured"),
        [(0, True, True), (1, True, False)],
    )
    assert_same_rows(collect_rows(dedup_inputs[-1], "eventid"), [("new",), ("old",)])

"""Tests for workflow steps 2 to 4 and the incremental and maintenance jobs that update their tables by date."""

import pytest

from logwharf.operators import events
from logwharf.plans import incremental, maintenance, workflow
from logwharf.storage import live_tables
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_app_record,
    collect_rows,
    create_staged_df,
    stopped_at,
)

MONDAY, TUESDAY = "2025-03-10", "2025-03-11"


def load_into_landing(warehouse, load_id, *messages):
    rows = [(load_id, message) for message in messages]
    warehouse.landing.load(
        warehouse.spark.createDataFrame(rows, "load_id string, parsed_message string")
    )


def read_stored_events(warehouse):
    return collect_rows(warehouse.structured.read(), "tarih", "eventid")


def test_run_steps_rejects_unknown_step(warehouse):
    with pytest.raises(ValueError, match="no step 5"):
        workflow.run_steps(warehouse, [2, 5])


def test_run_resumes_from_failed_step(spark, warehouse):
    with stopped_at(workflow, "count_staged_texts"):
        workflow.run_with_ingest(
            warehouse,
            "night",
            lambda: load_into_landing(
                warehouse, "load", make_app_record(), make_app_record(), ""
            ),
        )
    staging_files = list_parquet_files(warehouse.staging.location)
    assert staging_files and not list_parquet_files(warehouse.structured.location)

    workflow.run_with_ingest(
        warehouse, "night", lambda: pytest.fail("the ingest ran again")
    )
    assert list_parquet_files(warehouse.staging.location) == staging_files
    assert collect_rows(warehouse.text_counts.read()) == [
        (make_app_record(), 2, MONDAY)
    ]
    assert collect_rows(
        spark.sql(f"SELECT eventid FROM {warehouse.database}.structured_events")
    ) == [("e1",)]
    ranked_df = spark.newSession().sql(
        f"SELECT atr_viewid, rn FROM {warehouse.database}.parsed_events"
    )
    assert sorted(collect_rows(ranked_df)) == [("home", 1), ("home", 2)]

    workflow.run_with_ingest(
        warehouse,
        "night",
        lambda: load_into_landing(warehouse, "late load", make_app_record("late")),
    )
    assert_same_rows(read_stored_events(warehouse), [(MONDAY, "e1"), (MONDAY, "late")])


def test_single_step_overwrites_only_its_own_table(spark, warehouse):
    warehouse.staging.replace(
        create_staged_df(
            spark,
            make_app_record("old", created=MONDAY),
            make_app_record("undated", created=None),
        )
    )
    workflow.run_steps(warehouse, [3, 4])
    warehouse.staging.replace(
        create_staged_df(spark, make_app_record("new", created=TUESDAY))
    )
    workflow.run_steps(warehouse, [4])
    assert read_stored_events(warehouse) == [(TUESDAY, "new")]
    assert collect_rows(warehouse.text_counts.read(), "tarih") == [(MONDAY,)]

    tuesday_files = list_parquet_files(warehouse.structured.location)
    maintenance.rebuild_day(warehouse, MONDAY)
    assert list_parquet_files(warehouse.structured.location) > tuesday_files
    maintenance.rebuild_day(warehouse, TUESDAY)
    assert read_stored_events(warehouse) == [(MONDAY, "old")]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(warehouse):
    view_event = make_app_record("view", receivedAt=20)
    stop_event = make_app_record("stop", "clientSessionStop")
    load_into_landing(
        warehouse,
        "first",
        view_event,
        stop_event,
        make_app_record("quiet", created=TUESDAY),
    )
    assert incremental.take_in_new_loads(warehouse) == {MONDAY, TUESDAY}
    assert_same_rows(
        read_stored_events(warehouse), [(MONDAY, "view"), (TUESDAY, "quiet")]
    )
    tuesday_files = {
        file for file in list_parquet_files(warehouse.root) if TUESDAY in file
    }

    # An earlier non-view duplicate replaces the view event, restoring the session stop that the view suppressed.
    load_into_landing(
        warehouse,
        "second",
        make_app_record("view", "buttonClick", receivedAt=10),
        stop_event,
    )
    with stopped_at(incremental.StructuredEvents, "shown"):
        incremental.take_in_new_loads(warehouse)
    assert incremental.take_in_new_loads(warehouse) == {MONDAY}
    assert incremental.take_in_new_loads(warehouse) == set()
    assert_same_rows(
        read_stored_events(warehouse),
        [(MONDAY, "view"), (MONDAY, "stop"), (TUESDAY, "quiet")],
    )
    assert (
        dict(collect_rows(warehouse.text_counts.read(), "log_text", "adet"))[stop_event]
        == 2
    )
    assert {
        file for file in list_parquet_files(warehouse.root) if TUESDAY in file
    } == tuesday_files


def test_refresh_checks_new_load_size_once_without_counting_rows(
    spark, warehouse, monkeypatch
):
    load_into_landing(
        warehouse,
        "first",
        make_app_record("view"),
        make_app_record("stop", "clientSessionStop"),
    )
    original_is_large = live_tables.is_large
    is_large_calls = []
    for module in (incremental, live_tables):
        monkeypatch.setattr(
            module,
            "is_large",
            lambda df: is_large_calls.append(df) or original_is_large(df),
        )
    monkeypatch.setattr(
        type(spark.range(1)),
        "count",
        lambda _: pytest.fail("a load was read only to count it"),
    )
    assert incremental.take_in_new_loads(warehouse) == {MONDAY}
    assert incremental.take_in_new_loads(warehouse) == set()
    assert len(is_large_calls) == 1
    assert read_stored_events(warehouse) == [(MONDAY, "view")]


def test_publish_copies_partitions_only_when_merge_is_needed(
    spark, warehouse, monkeypatch
):
    table = incremental.TextCounts(warehouse)
    original_parked = incremental.parked
    parked_calls = []
    monkeypatch.setattr(
        incremental, "parked", lambda df: parked_calls.append(df) or original_parked(df)
    )
    for n_runs, expected_copies in [(1, 0), (2, 1)]:
        table.apply(create_staged_df(spark, make_app_record()), f"delivery {n_runs}")
        table.publish()
        assert len(parked_calls) == expected_copies
        assert collect_rows(table.plain.read()) == [(make_app_record(), n_runs, MONDAY)]


def test_refresh_matches_full_run_for_null_keys_duplicates_and_malformed_records(
    warehouse,
):
    null_key_records = [
        make_app_record(None),
        make_app_record(None, receivedAt=5),
        make_app_record(customerId=None),
        make_app_record(created=None),
    ]
    # The malformed records are synthetic test data.
    edge_case_records = [
        make_app_record(created=""),
        make_app_record("stop", "clientSessionStop", attributes={}),
        "{cut",
        "[]",
    ]
    loads = {
        "blank": [None, ""],
        "first": [*null_key_records, *edge_case_records] * 2,
        "second": [make_app_record(None, receivedAt=1), *null_key_records],
    }
    for load_id, messages in loads.items():
        load_into_landing(warehouse, load_id, *messages)
        incremental.take_in_new_loads(warehouse)
    incremental_counts = collect_rows(warehouse.text_counts.read())
    incremental_events = collect_rows(warehouse.structured.read())
    assert_same_rows(
        read_stored_events(warehouse),
        [(MONDAY, None), (MONDAY, "stop"), (None, "e1"), ("", "e1")],
    )
    workflow.run_steps(warehouse)
    assert_same_rows(incremental_counts, collect_rows(warehouse.text_counts.read()))
    assert_same_rows(incremental_events, collect_rows(warehouse.structured.read()))


def test_refresh_preserves_rows_with_missing_raw_files(spark, warehouse):
    maintenance.merge_new_events(
        warehouse.structured,
        create_staged_df(spark, make_app_record("old1"), make_app_record("old2")),
    )
    workflow.count_staged_texts(
        warehouse, create_staged_df(spark, make_app_record("old1"))
    )
    load_into_landing(
        warehouse, "late", make_app_record("late"), make_app_record("old2")
    )
    assert incremental.take_in_new_loads(warehouse) == {MONDAY}
    assert_same_rows(
        read_stored_events(warehouse),
        [(MONDAY, "old1"), (MONDAY, "old2"), (MONDAY, "late")],
    )
    assert warehouse.text_counts.read().count() == 3


def test_diff_against_rebuild_reports_changed_columns(spark):
    old_records = [
        make_app_record("same"),
        make_app_record("lost"),
        make_app_record("moved", attributes={"viewId": "cards", "label": "x"}),
    ]
    stored_df = events.to_deduplicated_structured(create_staged_df(spark, *old_records))
    staged_df = create_staged_df(
        spark, make_app_record("same"), make_app_record("moved"), make_app_record("new")
    )
    diff_df = maintenance.diff_against_rebuild(stored_df.union(stored_df), staged_df)
    assert sorted(collect_rows(diff_df.drop("tarih", "customerid"))) == [
        ("lost", "only_stored", 2, ""),
        ("moved", "changed", 2, "atr_label,atr_viewid"),
        ("new", "only_built", 0, ""),
        ("same", "same", 2, ""),
    ]


def test_merge_and_deduplicate_are_idempotent(spark, warehouse):
    table = warehouse.structured
    staged_df = create_staged_df(
        spark, make_app_record(None, created=None), make_app_record("e", created=MONDAY)
    )
    maintenance.merge_new_events(table, staged_df)
    original_files = list_parquet_files(table.location)
    assert_same_rows(
        collect_rows(maintenance.merge_new_events(table, staged_df)),
        [(None, 1, 0, 1, 1), (MONDAY, 1, 0, 1, 1)],
    )
    assert list_parquet_files(table.location) == original_files

    table.append(table.read([None]))
    assert_same_rows(
        collect_rows(maintenance.deduplicate_table(table)),
        [(None, 2, 1, True), (MONDAY, 1, 1, False)],
    )
    deduplicated_files = list_parquet_files(table.location)
    assert [MONDAY in file for file in original_files & deduplicated_files] == [True]
    maintenance.deduplicate_table(table)
    assert list_parquet_files(table.location) == deduplicated_files


def test_large_duplicate_group_is_ranked_exactly(spark):
    log_text_expr = """format_string('{"customerId":"c","_eventDisplayName":"viewStop","receivedAt":%d}', id div 2)"""
    duplicates_df = spark.range(5000).selectExpr(
        "id AS line_id", f"{log_text_expr} AS log_text"
    )
    ranked_df = events.parse_and_rank_duplicates(duplicates_df, large_group=1000)
    assert_same_rows(
        collect_rows(ranked_df, "line_id", "rn"),
        [(line_id, line_id + 1) for line_id in range(5000)],
    )


def test_sql_view_ranks_skewed_key_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_text_expr = """format_string('{"customerId":"c","_eventDisplayName":"viewStop","receivedAt":%s}', at) AS log_text"""
    timestamps_df = session.range(5000).selectExpr(
        "CASE WHEN id < 3000 THEN 0 WHEN id < 4990 THEN id * 10 END AS at"
    )
    timestamps_df.selectExpr(log_text_expr).createOrReplaceTempView("flood")
    ranked_df = session.sql(events.rank_duplicates_sql("flood", block=100))
    rows = sorted(
        collect_rows(ranked_df.selectExpr("rn", "receivedat", "spark_partition_id()"))
    )
    assert [rn for rn, _, _ in rows] == list(range(1, 5001))
    assert [received_at for _, received_at, _ in rows] == sorted(
        (received_at for _, received_at, _ in rows),
        key=lambda received_at: received_at or "never",
    )
    assert len({partition_id for _, _, partition_id in rows[:3000]}) > 4

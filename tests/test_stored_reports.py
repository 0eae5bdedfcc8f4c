"""Test reports and data quality checks that write their results to tables."""

from datetime import datetime

from logwharf.plans import recovery, workflow
from logwharf.quality.stored_tables import find_failing_rows
from logwharf.reports.customers import CustomerProfiles
from logwharf.sources import archive
from tests.support import (
    NOW,
    assert_same_rows,
    list_parquet_files,
    compress_lines,
    collect_rows,
)


def test_profile_upsert_is_idempotent_and_handles_out_of_order_days(spark, warehouse):
    def create_events_df(*rows):
        timestamped_rows = [
            (customer_id, datetime(2025, 1, day), version)
            for customer_id, day, version in rows
        ]
        schema = "customerid string, clientcreationdate timestamp_ntz, dp_appversionname string"
        return spark.createDataFrame(timestamped_rows, schema)

    profiles = CustomerProfiles(warehouse)
    late_events_df = create_events_df(("a", 1, "5.8"), ("a", 9, None), ("c", 9, None))
    profiles.upsert(
        create_events_df(("a", 5, "5.9"), ("a", 5, "5.10"), ("b", 5, "5.8"))
    )
    profiles.upsert(late_events_df)
    files_before = list_parquet_files(profiles.table.location)
    profiles.upsert(late_events_df)
    assert list_parquet_files(profiles.table.location) == files_before
    assert_same_rows(
        collect_rows(profiles.read().drop("first_seen", "last_seen")),
        [
            ("a", 4, 3, "5.9", "updated"),
            ("b", 1, 1, "5.8", "unchanged"),
            ("c", 1, 1, None, "inserted"),
        ],
    )

    profiles.upsert(create_events_df(("b", 5, "5.8"), ("b", 5, "5.9")))
    updated_profile_df = (
        profiles.read().filter("customerid = 'b'").drop("first_seen", "last_seen")
    )
    assert collect_rows(updated_profile_df) == [("b", 2, 1, "5.9", "updated")]


def test_failing_rows_list_all_violated_rules(spark):
    schema = "tarih string, customerid string, eventid string, duration double, atr_entertime int, atr_exittime int"
    rows = [
        ("2025-01-06", "a", "e", 0.0, 1, None),
        *[(None, "b ", None, -1.0, 2, 1)] * 2,
    ]
    rules = [
        "repeated_key",
        "bad_day",
        "bad_customer",
        "no_event_id",
        "negative_duration",
        "exit_before_enter",
    ]
    assert (
        collect_rows(find_failing_rows(spark.createDataFrame(rows, schema)))
        == [(*rows[1], rules)] * 2
    )


def test_staging_and_salvage_report_corrupt_files(spark, warehouse):
    # The corrupt files are synthetic test data.
    contents = {
        "whole.gz": compress_lines("a"),
        "cut.gz": compress_lines("b", "c")[:-1],
        "plain.gz": b"d\n",
    }
    files_df = spark.createDataFrame(
        contents.items(), "file_path string, content binary"
    )
    files_df = files_df.selectExpr("*", "length(content) AS length")
    assert_same_rows(
        collect_rows(workflow.stage_export_files(warehouse, files_df)),
        [("cut.gz",), ("plain.gz",)],
    )
    recovery.salvage(warehouse, files_df)
    assert_same_rows(
        collect_rows(spark.table(f"{warehouse.database}.salvaged_files")),
        [("cut.gz", 2), ("plain.gz", 0)],
    )


def test_only_dropped_messages_are_quarantined(spark, archives, warehouse):
    issues_df = recovery.quarantine_messages(
        warehouse, archive.atm_messages(spark, archives["odd"]), "topic", NOW
    )
    quarantined_rows = collect_rows(
        warehouse.quarantine.read(), "source_position", "reason", "raw"
    )
    assert {reason for _, reason, _ in quarantined_rows} == {
        "no_value",
        "not_record",
        "bad_time",
    }
    assert_same_rows(
        quarantined_rows,
        collect_rows(issues_df.filter("dropped"), "offset_no", "reason", "raw"),
    )

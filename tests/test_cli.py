"""End-to-end CLI tests, from files on an export share to warehouse tables."""

import re

import pytest

from logwharf.cli import main
from logwharf.storage.files import RUN_ID, run_folder, shared_folder
from tests.support import (
    write_export_file,
    compress_lines,
    make_app_record,
    collect_rows,
)

DATE_RANGE_ARGS = ["--first", "2025-03-09", "--last", "2025-03-10"]


def test_daily_run_builds_structured_table(spark, folder):
    write_export_file(
        folder / "share",
        "a.gz",
        compress_lines(
            make_app_record("a"), make_app_record("a"), make_app_record("b", "appCrash")
        ),
    )
    location_args = [
        "--warehouse",
        f"{folder}/warehouse",
        "--database",
        "daily_run",
        "--share",
        f"{folder}/share",
    ]
    assert main(["daily", *location_args, "--date", "2025-03-10"]) == 0
    assert collect_rows(
        spark.table("daily_run.structured_events"), "tarih", "eventid"
    ) == [("2025-03-10", "a")]
    assert sorted(collect_rows(spark.table("daily_run.text_counts"), "adet")) == [
        (1,),
        (2,),
    ]

    main(
        [
            "report",
            "inactivity_sessions",
            *location_args[:4],
            *DATE_RANGE_ARGS,
            "--output",
            f"{folder}/periods",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{folder}/periods"), "customerid", "n_events"
    ) == [("c1", 1)]


def test_audit_reads_share_directly(spark, folder, capsys):
    write_export_file(
        folder / "share", "a.gz", compress_lines(make_app_record(name="VIEWSTOP"))
    )
    main(["audit", "event_name_census", "--share", f"{folder}/share", *DATE_RANGE_ARGS])
    assert re.search(r"VIEWSTOP\|.*false\| *viewStop", capsys.readouterr().out)


def test_follow_exports_streams_share_into_table(spark, folder):
    write_export_file(
        folder / "share",
        "a.gz",
        compress_lines(make_app_record("a"), make_app_record("b")),
    )
    location_args = [
        "--warehouse",
        f"{folder}/warehouse",
        "--database",
        "followed",
        "--share",
        f"{folder}/share",
    ]
    main(["follow-exports", "minute_volumes", *location_args, "--catch-up"])
    assert collect_rows(
        spark.table("followed.minute_volumes"), "app_id", "n_records"
    ) == [("APP", 2)]


def test_query_writes_output_and_cleans_up_its_temporary_data(spark, archives, folder):
    other_run_folder = (shared_folder(spark) / "run-other").create()
    main(
        [
            "query",
            "stage_from_landing",
            "--data",
            archives["odd"],
            "--output",
            f"{folder}/staged",
        ]
    )
    assert spark.read.parquet(f"{folder}/staged").count() > 0
    assert other_run_folder.exists() and not run_folder(spark).exists()
    assert not spark.catalog.listDatabases(f"*{RUN_ID.hex}*")


@pytest.mark.parametrize(
    "arguments",
    [[], ["steps", "--warehouse", "w", "--step", "5"], ["query", "x", "--data", "d"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)

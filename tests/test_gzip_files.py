"""Test the gzip ingestion jobs against Python's gzip module. The corrupt files are synthetic."""

import gzip
import json
import re
import zlib
from collections import Counter
from datetime import datetime

import pytest

from logwharf.plans import queries
from logwharf.sources import gzip_lines
from logwharf.sources.exports import read_share
from logwharf.streaming.batches import Pace
from logwharf.streaming.queries import stream_gzip_exports
from tests import odd_archive
from tests.support import (
    DAY,
    assert_same_rows,
    read_dataset_rows,
    write_export_file,
    compress_lines,
    collect_rows,
)

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"


@pytest.fixture(scope="module")
def exports():
    return {
        path: content
        for path, _, content in odd_archive.generate_datasets()["app_log_files"]
        if path.endswith(".gz")
    }


def decompress_lines(content):
    """Return the lines of a gzip file, or None if it is corrupt."""
    try:
        *complete_lines, remainder = re.split(
            r"\r?\n", gzip.decompress(content).decode()
        )
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
    return [*complete_lines, remainder] if remainder else complete_lines


def decompress_readable_bytes(content):
    decompressed = b""
    while content.startswith(b"\x1f\x8b"):
        decompressor = zlib.decompressobj(31)
        decompressed += decompressor.decompress(content)
        content = decompressor.unused_data
    return decompressed


def is_accepted(line):
    try:
        record = json.loads(line)
        timestamps = [
            str(record[key])
            for key in ("@timestamp", "clientCreationDate")
            if record.get(key) is not None
        ]
        if not timestamps or timestamps[0].isdigit():
            return True
        return bool(
            re.fullmatch(_ISO_TIME, timestamps[0])
            and datetime.fromisoformat(timestamps[0])
        )
    except (ValueError, AttributeError):
        return False


def test_staging_skips_corrupt_files(spark, archives, exports):
    expected = [
        (line,)
        for content in exports.values()
        for line in decompress_lines(content) or []
    ]
    assert_same_rows(
        collect_rows(queries.stage_from_gzip(spark, archives["odd"])), expected
    )


def test_backfill_reports_every_file_in_date_range(spark, archives, exports):
    expected = []
    for path, content in exports.items():
        accepted_flags = [is_accepted(line) for line in decompress_lines(content) or []]
        status = "damaged" if decompress_lines(content) is None else "ok"
        if "day=20" not in path:
            expected.append(
                (
                    path,
                    status,
                    len(accepted_flags),
                    accepted_flags.count(False),
                    accepted_flags.count(True),
                )
            )
    assert_same_rows(
        collect_rows(queries.backfill_gzip_folders(spark, archives["odd"])), expected
    )


def test_salvage_recovers_complete_decodable_lines(spark, archives, exports):
    expected = [
        (path, line_no, line.decode())
        for path, content in exports.items()
        if decompress_lines(content) is None
        for line_no, line in enumerate(
            re.split(rb"\r?\n", decompress_readable_bytes(content))[:-1], start=1
        )
        if line.decode(errors="ignore").encode() == line
    ]
    assert len({path for path, _, _ in expected}) == 12
    assert_same_rows(
        collect_rows(queries.salvage_damaged_files(spark, archives["odd"])), expected
    )


def test_large_files_are_redistributed_and_oversized_files_are_read_in_place(
    folder, monkeypatch
):
    monkeypatch.setattr(gzip_lines, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(gzip_lines, "MAX_ROW_BYTES", 10_000)
    monkeypatch.setattr(gzip_lines, "MAX_HELD_TEXT_BYTES", 1000)
    expected = [
        (
            write_export_file(folder, "cut.gz", compress_lines(*range(90_000))[:-1]),
            True,
            None,
            None,
        )
    ]
    for n_lines in (3, 500, 90_000):
        path = write_export_file(
            folder, f"{n_lines} lines+%.gz", compress_lines(*range(n_lines))
        )
        expected += [
            (path, False, None, None),
            *[(path, False, n + 1, str(n)) for n in range(n_lines)],
        ]
    assert_same_rows(
        collect_rows(gzip_lines.decompress_intact_files(read_share(folder, [DAY]))),
        expected,
    )


def test_handles_line_endings_across_chunk_boundaries(folder, monkeypatch):
    monkeypatch.setattr(gzip_lines, "_PIECE_BYTES", 1)
    write_export_file(
        folder,
        "a.gz",
        gzip.compress("a\r\n\r\r\n\nç\rb\r\nlast\r".encode(), compresslevel=0),
    )
    lines = collect_rows(
        gzip_lines.decompress_intact_files(read_share(folder, [DAY])), "line_no", "line"
    )
    assert_same_rows(
        lines, [(None, None), (1, "a"), (2, "\r"), (3, ""), (4, "ç\rb"), (5, "last\r")]
    )


@pytest.mark.parametrize(("archive", "records"), [("odd", 500), ("sample", 10_000)])
def test_stream_loads_max_occurrences_of_each_line_across_file_versions(
    spark, archives, archive, records
):
    expected = Counter()
    for dataset in ("app_log_files", "app_log_uploads"):
        for path, _, content in map(
            dict.values, read_dataset_rows(archives[archive], dataset)
        ):
            lines = (
                filter(is_accepted, decompress_lines(content) or [])
                if path.endswith(".gz")
                else []
            )
            expected |= Counter((path, line) for line in lines)
    landing_df = stream_gzip_exports(spark, archives[archive], pace=Pace(records))
    assert_same_rows(
        collect_rows(landing_df, "file_path", "parsed_message"), expected.elements()
    )

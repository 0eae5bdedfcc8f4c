"""Test data builders and order-independent row comparisons."""

import gzip
import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logwharf.sources.archive import DATASETS

NOW = datetime(2025, 3, 11, 3)
DAY = date(2025, 3, 10)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _count_normalized_rows(rows):
    return Counter(
        tuple(
            f"{value + 0.0:.9e}" if isinstance(value, float) else value for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates. Floats are compared to ten significant digits."""
    actual = _count_normalized_rows(actual)
    expected = _count_normalized_rows(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} extra rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each dataset in the archive."""
    connection = duckdb.connect()
    for name in DATASETS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_dataset_rows(data_dir, name, *columns):
    """Read the rows of an archived dataset as dictionaries."""
    return pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns) or None
    ).to_pylist()


def read_session_routes(data_dir):
    """Return the distinct visits of each archived session as sorted (time, screen) tuples."""
    routes = defaultdict(set)
    columns = (
        "eventdisplayname",
        "customerid",
        "cs_sessionid",
        "atr_entertime",
        "atr_viewid",
    )
    for name, customer, session, *visit in map(
        dict.values, read_dataset_rows(data_dir, "screen_events", *columns)
    ):
        if name == "viewStop" and None not in (session, *visit):
            routes[customer, session].add(tuple(visit))
    return {session_key: sorted(visits) for session_key, visits in routes.items()}


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject a failure just before the given call to a function or method, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, fail_on_call)
        yield


def make_app_record(
    event_id="e1", name="viewStop", created="2025-03-10T08:15:30.250Z", **overrides
):
    """Build a JSON app record, defaulting to customer c1, screen ``home`` and session s1."""
    defaults = {
        "customerId": "c1",
        "attributes": {"viewId": "home"},
        "clientSession": {"sessionId": "s1"},
    }
    return json.dumps(
        {
            "eventId": event_id,
            "_eventDisplayName": name,
            "clientCreationDate": created,
            **defaults,
            **overrides,
        }
    )


def make_atm_message(
    transaction_id="t1", status="requested", time="2025-03-21T20:00:00Z", **overrides
):
    """Build a JSON ATM transaction message."""
    payload = {
        "terminal": {"id": "T1"},
        "transaction": {"id": transaction_id, "status": status, "timestamp": time},
    }
    return json.dumps({"message": json.dumps(payload), **overrides})


def create_staged_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "log_text string")


def compress_lines(*lines):
    """Return the lines as the gzip-compressed contents of an export file."""
    return gzip.compress("".join(f"{line}\n" for line in lines).encode(), mtime=0)


def local_path(location):
    return Path(location.uri.removeprefix("file:"))


def write_export_file(share, name, content, day=DAY, app_id="APP"):
    """Write a file to a date partition of an export share and return its relative path."""
    path = f"appId={app_id}/{day:year=%Y/month=%m/day=%d}/{name}"
    file = local_path(share) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return path


def write_landing_file(folder, path, **columns):
    """Write a Parquet file with the given string columns to a landing folder."""
    file = local_path(folder) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        ),
        file,
    )


def list_parquet_files(location):
    """Return the relative paths of all Parquet files under a folder, recursively."""
    root = local_path(location)
    return {str(file.relative_to(root)) for file in root.rglob("*.parquet")}

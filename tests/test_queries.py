"""Test every query against its reference SQL on sample and edge-case data, and run it on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logwharf.catalogue import QUERIES
from logwharf.statements import duckdb_statements
from tests.support import assert_same_rows, connect_duckdb, collect_rows

STATEMENTS = duckdb_statements()

# Results must not depend on the session time zone or on broadcast joins.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EMPTY_INPUT_ROW_COUNTS = {
    "check_screen_events": 6,
    "compression_round_trip": 3,
    "forecast_hourly_volume": 168,
    "hourly_usage_profile": 24,
    "transfer_funnel": 3,
    "approx_active_customers": 1,
    "daily_active_customers": 1,
    "ingest_row_counts": 1,
}


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Yield a future of (columns, rows) per selected test. Small queries mostly wait, so run them concurrently."""

    def run_query(archive, name):
        session = spark.newSession()
        for setting in NON_DEFAULT_SPARK_CONF.items() if archive == "odd" else ():
            session.conf.set(*setting)
        df = QUERIES[name](session, archives[archive])
        return df.columns, collect_rows(df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [(params["archive"], params["name"]) for params in selected_params]
    executor = ThreadPoolExecutor(6)
    yield {case: executor.submit(run_query, *case) for case in cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("archive", ["sample", "odd"])
def test_query_matches_reference_sql(results, archives, archive, name):
    columns, rows = results[archive, name].result()
    expected = connect_duckdb(archives[archive]).sql(STATEMENTS[name])
    assert columns == expected.columns
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("archive", ["empty"])
def test_query_handles_empty_input(results, archive, name):
    _, rows = results[archive, name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

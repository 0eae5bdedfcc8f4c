"""Test the skew-tolerant operators against brute-force reference implementations."""

import json
import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from logwharf.operators import joins, walks
from logwharf.operators.all_text import map_keys_to_columns
from logwharf.operators.flatten import flatten_records
from logwharf.operators.graphs import connected_components
from logwharf.operators.intervals import with_enclosing_interval
from logwharf.operators.sequences import Sequences, find_large_groups, with_row_numbers
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def groups():
    """Return sorted (key, at, value) rows per key: a dense group, a sparse group and a single-row group."""
    rng = random.Random(0)
    sizes = {"dense": 150, None: 12, "single": 1}
    return [
        [
            (key, pos, rng.choice([None, 1, 2, 2, -pos]))
            for pos in sorted(rng.sample(range(200), size))
        ]
        for key, size in sizes.items()
    ]


@pytest.fixture
def table(spark, groups):
    return spark.createDataFrame(
        [row for group in groups for row in group], "key string, at int, value int"
    )


@pytest.fixture
def sequences(spark):
    return Sequences(["key"], ["at"], floor(col("at") / 10))


def test_lag_and_lead_cross_bucket_boundaries(groups, table, sequences):
    expected = [
        (
            *row,
            *[
                group[i + offset][2] if 0 <= i + offset < len(group) else None
                for offset in (-1, 3)
            ],
        )
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        collect_rows(
            sequences.with_neighbours(table, before=("value", -1), later=("value", 3))
        ),
        expected,
    )


def test_running_totals_accumulate_across_buckets(groups, table, sequences):
    expected = [
        (*row, total)
        for group in groups
        for row, total in zip(group, accumulate(pos for _, pos, _ in group))
    ]
    assert_same_rows(
        collect_rows(sequences.with_running_sum(table, "total", "at")), expected
    )


def test_runs_are_merged_across_buckets(groups, table, sequences):
    expected = []
    for group in groups:
        run_ids = accumulate(
            i == 0 or row[1] - group[i - 1][1] > 2 for i, row in enumerate(group)
        )
        for _, numbered_rows in groupby(zip(run_ids, group), key=lambda pair: pair[0]):
            run = [row for _, row in numbered_rows]
            expected.append((run[0][0], run[0][1], run[-1][1], len(run)))
    runs_df = sequences.runs(
        table, lambda previous, current: current["at"] - previous["at"] <= 2
    )
    assert_same_rows(
        collect_rows(runs_df, "key", "first.at", "last.at", "n_rows"), expected
    )


def test_row_numbers_are_correct_when_large_group_is_split_across_tasks(groups, table):
    large_groups = find_large_groups(table, ["key"], min_rows=100)
    assert len(large_groups) == 1
    numbered_df = with_row_numbers(table, "rn", ["key"], [desc("at")], large_groups)
    assert_same_rows(
        collect_rows(numbered_df),
        [(*row, rn) for group in groups for rn, row in enumerate(group[::-1], 1)],
    )


def test_points_match_enclosing_interval_with_latest_start(spark):
    rng = random.Random(0)
    session = spark.newSession()
    # Use small Arrow batches so that open intervals must carry over batch boundaries.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def sample_timestamp():
        step = timedelta(microseconds=rng.choice([1, 10**6, 10**9, 10**14]))
        return datetime(2025, 1, 1) + rng.randrange(-20, 20) * step

    points = [
        (
            rng.choice(["a", "b", "c", None]),
            rng.choice([sample_timestamp()] * 9 + [None]),
        )
        for _ in range(600)
    ]
    keys = ["a"] * 8 + ["c", "d", None]
    intervals = [
        (
            rng.choice(keys),
            sample_timestamp(),
            sample_timestamp(),
            rng.choice([1, 2, 3, None]),
        )
        for _ in range(200)
    ]
    matched_df = with_enclosing_interval(
        session.createDataFrame(points, "key string, at timestamp_ntz"),
        session.createDataFrame(
            intervals, "key string, first timestamp_ntz, last timestamp_ntz, name int"
        ),
        ["key"],
        time="at",
        start="first",
        end="last",
        label="name",
    )

    def find_expected_match(key, ts):
        candidates = [
            interval
            for interval_key, *interval in intervals
            if key and ts and interval_key == key
        ]
        enclosing = [
            (label, start)
            for start, end, label in candidates
            if label and start <= ts <= end
        ]
        return max(sorted(enclosing), key=lambda match: match[1], default=(None, None))

    assert_same_rows(
        collect_rows(matched_df),
        [(*point, *find_expected_match(*point)) for point in points],
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = [f"n{i:03d}" for i in random.Random(0).sample(range(100), 100)]
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task=25
    )
    component_by_node = dict(collect_rows(components_df))
    assert [component_by_node.get(node, node) for node in nodes] == [
        min(chain)
    ] * 60 + [min(star)] * 40


def solve_walk_as_dict(spark, terms):
    return dict(
        collect_rows(
            walks.solve_walk(
                spark.createDataFrame(
                    terms, "node string, source string, weight double"
                )
            )
        )
    )


def test_walk_solver_matches_exact_solution(spark):
    terms = [
        ("a", None, 1.0),
        ("b", "a", 0.5),
        ("a", "b", 0.01),
        ("c", "b", 0.25),
        ("d", "d", 0.5),
        ("c", "gone", 0.5),
    ]
    solution = solve_walk_as_dict(spark, terms)
    expected = np.linalg.solve([[1, -0.01, 0], [-0.5, 1, 0], [0, -0.25, 1]], [1, 0, 0])
    assert [solution[node] for node in "abc"] == pytest.approx(expected, abs=1e-12)
    assert solution["d"] == 0


@pytest.mark.parametrize("n_others", [10, 3100])
def test_walk_solver_handles_slowly_converging_cycles_regardless_of_graph_size(
    spark, n_others
):
    terms = [
        ("goal", None, 1.0),
        ("itself", "itself", 0.9999),
        ("itself", "goal", 0.0001),
    ]
    terms += [("ping", "pong", 1.0), ("pong", "ping", 0.9998), ("pong", "goal", 0.0001)]
    terms += [(f"other{i}", f"other{(i + 1) % n_others}", 0.9) for i in range(n_others)]
    solution = solve_walk_as_dict(spark, terms)
    probabilities = [solution.pop(node) for node in ("goal", "itself", "ping", "pong")]
    assert probabilities == pytest.approx([1, 1, 0.5, 0.5], abs=1e-10)
    assert list(solution.values()) == [0] * n_others


def test_walk_solver_converges_on_long_chain_across_restarts(spark, monkeypatch):
    monkeypatch.setattr(walks, "_RESTART_AFTER", 3)
    solution = solve_walk_as_dict(
        spark, [("0", None, 1.0), *((str(i + 1), str(i), 0.25) for i in range(16))]
    )
    assert [solution[str(i)] for i in range(17)] == pytest.approx(
        [0.25**i for i in range(17)], abs=1e-13
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_history_is_prefiltered_by_batch_keys(groups, table, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    filtered_df = joins.prefilter_by_batch_keys(
        table, table.filter("key IS DISTINCT FROM 'dense'"), ["key"]
    )
    assert_same_rows(collect_rows(filtered_df), groups[1] + groups[2])


def test_flatten_preserves_every_element_of_large_array(spark, folder):
    input_df = spark.createDataFrame(
        [(1, json.dumps({"notes": list(range(200_000))}))], "key int, text string"
    )
    leaves_df = flatten_records(input_df, "text", ["key"], folder)
    assert (
        leaves_df.filter("path = format_string('notes[%d]', int(number_value))").count()
        == leaves_df.count()
        == 200_000
    )


def test_keys_map_to_unique_column_names():
    keys = [
        "level",
        "Level",
        "LEVEL",
        "date",
        "a.b",
        "a_2e_b",
        "key__date",
        "",
        "ü",
        "`",
    ]
    columns = map_keys_to_columns(keys, known=["Level"])
    assert len({name.lower() for name in columns.values()}) == len(keys)
    assert columns["Level"] == "Level"
    assert columns["date"] != "date"
    assert map_keys_to_columns(keys[::-1], known=columns.values()) == columns

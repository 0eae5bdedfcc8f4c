"""Test sketch estimates against exact results, and graph scores against pure Python reference calculations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from logwharf.quality import queries as quality
from logwharf.quality.sketches import estimate_heavy_customers, sample_customers
from logwharf.reports import queries as reports
from tests.support import read_dataset_rows, read_session_routes, collect_rows

PARAMETRIZE_ARCHIVES = pytest.mark.parametrize("archive", ["sample", "odd"])


def create_customer_lines_df(spark, n_lines, customer_expr):
    return spark.range(n_lines).selectExpr(
        "id AS line_id", f"to_json(named_struct('customerId', {customer_expr})) AS line"
    )


def read_screen_transitions(data_dir):
    transitions = defaultdict(Counter)
    for route in read_session_routes(data_dir).values():
        screens = [screen for _, screen in route]
        for screen, next_screen in zip(screens, [*screens[1:], None]):
            transitions[screen][next_screen] += 1
    return transitions


@PARAMETRIZE_ARCHIVES
def test_active_customers_are_estimated_within_five_percent(spark, archives, archive):
    customers_by_period = defaultdict(list)
    for event in read_dataset_rows(archives[archive], "screen_events"):
        if (time := event["clientcreationdate"]) and time.year == 2025:
            for period in [
                ("day", time.date()),
                ("week", time.date() - timedelta(time.weekday())),
                ("all", None),
            ]:
                customers_by_period[period].append(event["customerid"])
    estimates = collect_rows(reports.approx_active_customers(spark, archives[archive]))
    assert len(estimates) == len(customers_by_period)
    for period, start, n_events, estimate in estimates:
        assert n_events == len(customers_by_period[period, start])
        assert estimate == pytest.approx(
            len(set(customers_by_period[period, start])), rel=0.05, abs=2
        )


@PARAMETRIZE_ARCHIVES
def test_dwell_quantile_rank_error_is_within_one_percent(spark, archives, archive):
    dwell_times = defaultdict(list)
    for event in read_dataset_rows(archives[archive], "screen_events"):
        if event["eventdisplayname"] == "viewStop" and event["atr_viewid"] is not None:
            dwell_times[event["atr_viewid"]] += [event["duration"]] * (
                0 < event["duration"] <= 3_600_000
            )
    estimates = collect_rows(reports.approx_dwell_quantiles(spark, archives[archive]))
    assert len(estimates) == sum(map(bool, dwell_times.values()))
    for screen, n_views, *quantiles in estimates:
        values = sorted(dwell_times[screen])
        assert n_views == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.01) * n_views
            assert bisect_right(values, estimate) >= (probability - 0.01) * n_views


@PARAMETRIZE_ARCHIVES
def test_duplicate_rate_is_estimated_within_two_percent(spark, archives, archive):
    lines_by_app_day = defaultdict(list)
    for row in read_dataset_rows(archives[archive], "app_log_lines"):
        lines_by_app_day[row["app_id"], row["folder_day"]].append(row["line"])
    estimates = collect_rows(quality.approx_repeat_share(spark, archives[archive]))
    assert len(estimates) == len(lines_by_app_day)
    for app_id, day, n_lines, n_distinct, duplicate_rate in estimates:
        assert n_lines == len(lines_by_app_day[app_id, day])
        assert n_distinct == pytest.approx(
            len(set(lines_by_app_day[app_id, day])), rel=0.02, abs=2
        )
        assert duplicate_rate == (n_lines - n_distinct) / n_lines >= 0


def test_finds_heavy_hitters_when_customers_outnumber_counters(spark):
    customer_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 1500 IN (1, 2, 4) THEN 'heavy' ELSE string(id) END"
    heavy_hitters = collect_rows(
        estimate_heavy_customers(create_customer_lines_df(spark, 60_000, customer_expr))
    )
    assert {customer: n for customer, n, _ in heavy_hitters} == pytest.approx(
        {"": 20_000, "heavy": 120}, abs=60
    )
    assert {n_total for _, _, n_total in heavy_hitters} == {60_000}


def test_sampling_keeps_all_rows_per_customer_and_is_independent_of_other_customers(
    spark,
):
    def count_sampled_rows(n_customers, **options):
        sample_df = sample_customers(
            create_customer_lines_df(spark, 3 * n_customers, "id div 3"), **options
        )
        return Counter(
            int(customer) for (customer,) in collect_rows(sample_df, "customerid")
        )

    counts = count_sampled_rows(4000)
    assert set(counts.values()) == {3}
    assert abs(len(counts) - 400) <= 1.2 * math.sqrt(4000)
    assert (
        set(count_sampled_rows(1000))
        == {customer for customer in counts if customer < 1000}
        != set(count_sampled_rows(1000, seed=1))
    )


def test_compression_round_trip_is_lossless_for_every_codec(spark, archives):
    landing_rows = read_dataset_rows(archives["odd"], "landing_rows")
    payloads = [row["parsed_message"] for row in landing_rows]
    n_distinct = len({tuple(row.values()) for row in landing_rows})
    expected = [
        len(landing_rows),
        n_distinct,
        len("".join(filter(None, payloads)).encode()),
        payloads.count(None),
    ]
    results = collect_rows(quality.compression_round_trip(spark, archives["odd"]))
    assert {codec: metrics for codec, *metrics, _ in results} == dict.fromkeys(
        ["snappy", "gzip", "zstd"], expected
    )
    assert len({size for *_, size in results if size > 0}) == 3


@PARAMETRIZE_ARCHIVES
def test_screen_rank_matches_pagerank_power_iteration(spark, archives, archive):
    transitions = read_screen_transitions(archives[archive])
    scores = dict.fromkeys(transitions, 1 / len(transitions))
    for _ in range(200):
        contributions = Counter()
        for screen, targets in transitions.items():
            for target in targets.keys() - {None}:
                contributions[target] += (
                    0.85
                    * scores[screen]
                    * targets[target]
                    / (targets.total() - targets[None])
                )
        teleport_prob = (1 - contributions.total()) / len(transitions)
        scores = {
            screen: contributions[screen] + teleport_prob for screen in transitions
        }
    ranks = collect_rows(reports.screen_rank(spark, archives[archive]))
    assert {screen: score for screen, score, _ in ranks} == pytest.approx(
        scores, abs=1e-10
    )
    assert all(n_visits == transitions[screen].total() for screen, _, n_visits in ranks)


@PARAMETRIZE_ARCHIVES
def test_goal_probabilities_satisfy_markov_chain_equations(spark, archives, archive):
    transitions = read_screen_transitions(archives[archive])
    rows = collect_rows(reports.goal_reach_probability(spark, archives[archive]))
    probabilities = {screen: probability for screen, _, probability in rows}
    assert probabilities.keys() == transitions.keys()
    for screen, n_transitions, probability in rows:
        expected = (
            sum(
                n * probabilities.get(target, 0)
                for target, n in transitions[screen].items()
            )
            / transitions[screen].total()
        )
        assert n_transitions == transitions[screen].total()
        assert probability == pytest.approx(
            1 if screen == "transfer_done" else expected, rel=1e-9, abs=0
        )

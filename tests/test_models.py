"""Evaluate the models against simple baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from logwharf.models import queries
from logwharf.schemas import STRUCTURED_COLUMNS
from tests import odd_archive
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    make_atm_message,
    read_session_routes,
    collect_rows,
)

CUTOFF = datetime(2025, 2, 17)
LAST_WEEK = datetime(2025, 2, 24)


@pytest.fixture(scope="module")
def timed_events(archives):
    events = read_dataset_rows(
        archives["large"], "screen_events", "customerid", "clientcreationdate"
    )
    return [
        (customer, time)
        for customer, time in map(dict.values, events)
        if time and time.year == 2025
    ]


def write_events_archive(folder, events):
    rows = [[event.get(column) for column in STRUCTURED_COLUMNS] for event in events]
    return odd_archive.write(folder, {"screen_events": rows})


def test_next_screen_model_beats_most_frequent_transition_baseline(spark, archives):
    transition_counts = defaultdict(Counter)
    held_out = []
    for session, route in read_session_routes(archives["large"]).items():
        for (entered_at, screen), (exited_at, next_screen) in zip(route, route[1:]):
            if exited_at < CUTOFF:
                transition_counts[screen][next_screen] += 1
            elif entered_at >= CUTOFF:
                held_out.append((*session, entered_at, screen, next_screen))
    baseline = {
        screen: max(sorted(counts), key=counts.get)
        for screen, counts in transition_counts.items()
    }
    rows = collect_rows(queries.predict_next_screen(spark, archives["large"]))
    assert_same_rows([row[:-1] for row in rows], held_out)
    accuracy_gain = np.mean(
        [
            (predicted == actual) - (baseline.get(screen) == actual)
            for *_, screen, actual, predicted in rows
        ]
    )
    assert accuracy_gain >= 0.01
    assert {row[-1] for row in rows} <= set().union(*transition_counts.values())


def test_churn_model_auc_matches_or_beats_recency_baseline(
    spark, archives, timed_events
):
    last_seen = dict(sorted(event for event in timed_events if event[1] < CUTOFF))
    retained = {
        customer
        for customer, time in timed_events
        if CUTOFF <= time < CUTOFF + timedelta(days=14)
    }
    customers, labels, probabilities = zip(
        *collect_rows(queries.predict_lapsing_customers(spark, archives["large"]))
    )
    assert_same_rows(
        zip(customers, labels),
        [(customer, customer not in retained) for customer in last_seen],
    )

    def compute_auc(scores):
        scores = np.array(scores)
        is_churned = np.array(labels)
        return (
            1
            + np.sign(np.subtract.outer(scores[is_churned], scores[~is_churned])).mean()
        ) / 2

    recency_seconds = [
        (CUTOFF - last_seen[customer]).total_seconds() for customer in customers
    ]
    assert compute_auc(probabilities) >= compute_auc(recency_seconds)
    assert 0 <= min(probabilities) <= max(probabilities) <= 1


def test_forecast_beats_seasonal_naive_baseline(spark, archives, timed_events):
    counts = Counter(
        time.replace(minute=0, second=0, microsecond=0) for _, time in timed_events
    )
    rows = sorted(
        collect_rows(queries.forecast_hourly_volume(spark, archives["large"]))
    )
    hours = [LAST_WEEK + timedelta(hours=hour) for hour in range(168)]
    assert [row[:2] for row in rows] == [(hour, counts[hour]) for hour in hours]
    naive_error = sum(
        abs(counts[hour] - counts[hour - timedelta(days=7)]) for hour in hours
    )
    assert sum(abs(actual - forecast) for _, actual, forecast in rows) < naive_error


@pytest.mark.parametrize(
    ("predict", "cutoff"),
    [
        (queries.predict_lapsing_customers, CUTOFF),
        (queries.forecast_hourly_volume, LAST_WEEK),
    ],
)
def test_predictions_have_no_data_leakage_past_cutoff(
    spark, archives, tmp_path, predict, cutoff
):
    events = read_dataset_rows(archives["sample"], "screen_events")
    pre_cutoff_dir = write_events_archive(
        tmp_path,
        [event for event in events if (event["clientcreationdate"] or cutoff) < cutoff],
    )
    full_predictions, pre_cutoff_predictions = (
        {key: estimate for key, _, estimate in collect_rows(predict(spark, data_dir))}
        for data_dir in (archives["sample"], pre_cutoff_dir)
    )
    assert full_predictions == pytest.approx(pre_cutoff_predictions, rel=1e-9)


def test_segments_have_low_inertia_and_are_deterministic(spark, archives):
    visit_counts = defaultdict(Counter)
    for (customer, _), route in read_session_routes(archives["large"]).items():
        visit_counts[customer].update(screen for _, screen in route)
    screen_totals = sum(visit_counts.values(), Counter())
    top_screens = sorted(
        screen_totals, key=lambda screen: (-screen_totals[screen], screen)
    )[:20]
    rows = sorted(collect_rows(queries.customer_segments(spark, archives["large"])))
    assert [row[:2] for row in rows] == sorted(
        (customer, counts.total())
        for customer, counts in visit_counts.items()
        if counts.total() >= 20
    )

    features = np.array(
        [
            [visit_counts[customer][screen] / n_visits for screen in top_screens]
            for customer, n_visits, *_ in rows
        ]
    )
    segments = np.array([row[2] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        collect_rows(queries.customer_segments(other_spark, archives["large"])), rows
    )


def test_bot_sessions_are_flagged_as_anomalies(spark, tmp_path):
    rng = random.Random(0)

    def generate_session(
        session_id, dwell_fn, step_fn=lambda: rng.choice([1] * 30 + [2] * 8 + [3])
    ):
        time, screen = datetime(2025, 1, 6), 0
        for _ in range(15):
            base_fields = {
                "customerid": "c",
                "cs_sessionid": session_id,
                "atr_viewid": f"screen{screen}",
            }
            yield {**base_fields, "eventdisplayname": "viewStop", "atr_entertime": time}
            time = time + timedelta(seconds=dwell_fn())
            screen = (screen + step_fn()) % 8

    def sample_human_dwell():
        return rng.lognormvariate(2, 0.8)

    events = [
        event
        for i in range(200)
        for event in generate_session(f"person{i}", sample_human_dwell)
    ]
    events += [
        *generate_session("racing", lambda: sample_human_dwell() / 100),
        *generate_session("timer", lambda: 7),
    ]
    events += [
        *generate_session("crawler", sample_human_dwell, lambda: rng.randrange(4, 8)),
        *generate_session(None, sample_human_dwell),
        *events[:50],
    ]
    events += list(generate_session("tied clock", lambda: 0, lambda: 1))[:2]
    scored = collect_rows(
        queries.flag_unusual_sessions(spark, write_events_archive(tmp_path, events)),
        "cs_sessionid",
        "is_unusual",
    )
    flagged = {session_id for session_id, is_unusual in scored if is_unusual}
    assert len(scored) == 204 and "tied clock" not in flagged
    assert {"racing", "timer", "crawler"} <= flagged and len(flagged) <= 5


def test_scores_every_session_and_flags_click_only_bot(spark, tmp_path):
    rng = random.Random(0)

    def generate_clicks(
        session_id, n_clicks, interval_fn=lambda: rng.lognormvariate(2, 0.8)
    ):
        time = datetime(2025, 1, 6)
        base_fields = {"customerid": "c", "cs_sessionid": session_id}
        for _ in range(n_clicks):
            time += timedelta(seconds=interval_fn())
            yield {
                **base_fields,
                "eventdisplayname": "buttonClick",
                "clientcreationdate": time,
            }

    events = [
        event for i in range(200) for event in generate_clicks(f"person{i}", i % 9 + 1)
    ]
    events += [
        *generate_clicks("hammer", 300, lambda: 0.05),
        {"customerid": "c", "cs_sessionid": "quiet"},
    ]
    scored = collect_rows(
        queries.flag_unusual_sessions(spark, write_events_archive(tmp_path, events)),
        "cs_sessionid",
        "is_unusual",
    )
    assert len(scored) == 202
    assert [session_id for session_id, is_unusual in scored if is_unusual] == ["hammer"]


def test_journal_template_mining_recovers_source_patterns(spark, tmp_path):
    rng = random.Random(0)
    patterns = {
        "card retained after {n} tries": 40,
        "link to {word} restored after {n} ms": 60,
        "door open": 3,
    }
    patterns["dump" + " {n}" * 100_000] = 1
    lines = [
        pattern.format(n=rng.randrange(999), word="".join(rng.choices("abcdef", k=6)))
        for pattern, n_lines in patterns.items()
        for _ in range(n_lines)
    ]
    texts = ["\n".join(lines[:10]), *lines[10:], "", '{"cut":']
    values = [make_atm_message(message=text) for text in texts] + [
        make_atm_message(),
        None,
    ]
    messages = [
        (0, offset, datetime(2025, 3, 21), value) for offset, value in enumerate(values)
    ]
    templates_df = queries.atm_journal_templates(
        spark, odd_archive.write(tmp_path, {"atm_messages": messages * 2})
    )
    expected = {
        pattern.format(n="<n>", word="<*>"): n_lines
        for pattern, n_lines in patterns.items()
    }
    assert dict(collect_rows(templates_df, "template", "n_lines")) == expected

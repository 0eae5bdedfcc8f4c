"""Score sessions for anomalous timing and navigation, to detect scripted or faulty clients.

Five features are measured, each in standard errors, so a long session needs a smaller deviation to be flagged:

- ``pace``: dwell times are shorter (negative) or longer than the baseline for the same screens;
- ``regularity``: dwell times vary less than they do for human users, as with a timer;
- ``surprise``: the transitions are less likely than those typically made from the same screens;
- ``click_pace`` and ``click_regularity``: the first two features, computed on the intervals between clicks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    try_divide,
    var_samp,
)

from logwharf.functions.times import to_micros
from logwharf.operators.activity import filter_by_name, visit_order, get_visits
from logwharf.operators.joins import join_summary
from logwharf.operators.sequences import Sequences
from logwharf.schemas import BUTTON_CLICK, SESSION_KEY
from logwharf.storage.files import materialize

ANOMALY_THRESHOLD = 4.0
# Pseudo-count that shrinks the mean dwell time of rarely visited screens towards the global mean.
_PRIOR_DWELL_COUNT = 10
_MIN_VARIANCE = 1e-4
# Clip dwell times to within a factor of 20 of the baseline, so that one tied timestamp cannot flag a session.
_MAX_EXCESS = math.log(20)


def _compute_transition_baselines(transitions: DataFrame) -> DataFrame:
    """Compute each transition's excess surprisal, and its source screen's surprisal variance and dwell baseline."""
    screen_window = Window.partitionBy("view_id")
    probability = col("share")
    surprisal = -log("share")
    global_mean_dwell = transitions.agg(avg("stay")).scalar()
    return (
        transitions.groupBy("view_id", "next_view")
        .agg(count("*").alias("n"), F.sum("stay").alias("stays"))
        .withColumn("share", col("n") / F.sum("n").over(screen_window))
        .withColumn(
            "excess_rarity",
            surprisal - F.sum(probability * surprisal).over(screen_window),
        )
        .select(
            "view_id",
            "next_view",
            "excess_rarity",
            F.sum(probability * col("excess_rarity") ** 2)
            .over(screen_window)
            .alias("rarity_variance"),
            (
                (
                    F.sum("stays").over(screen_window)
                    + _PRIOR_DWELL_COUNT * global_mean_dwell
                )
                / (F.sum("n").over(screen_window) + _PRIOR_DWELL_COUNT)
            ).alias("usual_stay"),
        )
    )


def _log_dwell_time(start_col: str, end_col: str) -> Column:
    # The intervals between user actions are roughly log-normal.
    return log1p((to_micros(col(end_col)) - to_micros(col(start_col))) / 1000).alias(
        "stay"
    )


def _timing_aggregates(
    intervals: DataFrame, baseline: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Build per-session pace and regularity aggregates over ``stay``. ``baseline`` defaults to the overall mean."""
    # Weight sessions equally so that a single high-volume session cannot dominate the baseline.
    moments = intervals.groupBy(*SESSION_KEY).agg(
        avg("stay").alias("mean"), avg(col("stay") ** 2).alias("square")
    )
    mean, mean_square = moments.agg(avg("mean"), avg("square")).fillna(0).first()
    variance = max(mean_square - mean**2, _MIN_VARIANCE)
    residual = col("stay") - (mean if baseline is None else baseline)
    n_intervals = count("*")
    pace = F.sum(signum(residual) * least(F.abs(residual), lit(_MAX_EXCESS))) / sqrt(
        n_intervals * variance
    )
    # The cube root of a variance ratio is approximately normal (Wilson and Hilferty, 1931).
    cbrt_variance = try_divide(lit(2 / 9), n_intervals - 1)
    regularity = (1 - cbrt_variance - cbrt(var_samp("stay") / variance)) / sqrt(
        cbrt_variance
    )
    return [pace.alias(f"{prefix}pace"), regularity.alias(f"{prefix}regularity")]


def _compute_transition_features(events: DataFrame) -> DataFrame:
    with_next = visit_order().with_neighbours(
        get_visits(events), next_view=("view_id", 1), next_at=("entered_at", 1)
    )
    non_exits = with_next.filter(col("next_view").isNotNull())
    transitions = materialize(
        non_exits.select(
            *SESSION_KEY,
            "view_id",
            "next_view",
            _log_dwell_time("entered_at", "next_at"),
        )
    )
    surprise = F.sum("excess_rarity") / sqrt(F.sum("rarity_variance") + 1)
    return (
        join_summary(
            transitions,
            _compute_transition_baselines(transitions),
            ["view_id", "next_view"],
            "inner",
        )
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("n_moves"),
            *_timing_aggregates(transitions, col("usual_stay")),
            surprise.alias("surprise"),
        )
    )


def _compute_click_features(events: DataFrame) -> DataFrame:
    valid_clicks = filter_by_name(events, BUTTON_CLICK).filter(
        "cs_sessionid IS NOT NULL AND clientcreationdate IS NOT NULL"
    )
    clicks = valid_clicks.select(
        *SESSION_KEY, "eventid", col("clientcreationdate").alias("at")
    ).distinct()
    with_next = Sequences.in_time(SESSION_KEY, "at", "eventid").with_neighbours(
        clicks, next_at=("at", 1)
    )
    gaps = materialize(
        with_next.filter(col("next_at").isNotNull()).select(
            *SESSION_KEY, _log_dwell_time("at", "next_at")
        )
    )
    return gaps.groupBy(*SESSION_KEY).agg(
        count("*").alias("n_click_gaps"), *_timing_aggregates(gaps, prefix="click_")
    )


def score_sessions(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each session's features (0 if data is insufficient), combined ``score`` and ``is_unusual`` flag."""
    sessions = (
        events.filter(col("cs_sessionid").isNotNull()).select(*SESSION_KEY).distinct()
    )
    for features in (
        _compute_transition_features(events),
        _compute_click_features(events),
    ):
        sessions = sessions.join(features, list(SESSION_KEY), "left")
    one_sided_scores = [
        greatest(name, lit(0.0))
        for name in ("regularity", "surprise", "click_regularity")
    ]
    score = sqrt(
        sum(
            z * z
            for z in (col("pace"), least("click_pace", lit(0.0)), *one_sided_scores)
        )
    )
    return sessions.fillna(0).withColumns(
        {"score": score, "is_unusual": score >= threshold}
    )

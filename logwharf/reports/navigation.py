"""Screen navigation reports: transitions, paths, funnels, PageRank and goal probabilities."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    element_at,
    first,
    least,
    lit,
    row_number,
    struct,
    try_divide,
)

from logwharf.operators.activity import (
    get_transitions,
    get_view_entries,
    visit_order,
    get_visits,
)
from logwharf.operators.joins import join_summary
from logwharf.operators.walks import solve_walk
from logwharf.schemas import SESSION_KEY
from logwharf.storage.files import materialize

# The screens of the money transfer funnel, in order.
TRANSFER_STEPS = ("transfer_form", "transfer_confirm", "transfer_done")


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and customers per screen pair, with its outgoing share. A null ``to_view`` is an exit."""
    counts = (
        get_transitions(events)
        .groupBy(col("view_id").alias("from_view"), col("next_view").alias("to_view"))
        .agg(
            count("*").alias("n_moves"),
            count_distinct("customerid").alias("n_customers"),
        )
    )
    return counts.withColumn(
        "share", col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_view"))
    )


def rank_paths(events: DataFrame, length: int = 4, places: int = 100) -> DataFrame:
    """Return the top ``places`` paths of ``length`` screens by session count, collapsing consecutive duplicates."""
    order = visit_order()
    steps = [f"view_{step_no}" for step_no in range(1, length + 1)]
    with_previous = order.with_neighbours(get_visits(events), previous=("view_id", -1))
    changes = with_previous.filter(~col("view_id").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    with_next = order.with_neighbours(
        changes,
        **{step: ("view_id", offset) for offset, step in enumerate(steps) if offset},
    )
    path_counts = (
        with_next.filter(col(steps[-1]).isNotNull())
        .groupBy(col("view_id").alias(steps[0]), *steps[1:])
        .agg(
            count_distinct(*SESSION_KEY).alias("n_sessions"),
            count("*").alias("n_times"),
        )
    )
    sort_cols = [desc("n_sessions"), desc("n_times"), *steps]
    top_paths = path_counts.orderBy(*sort_cols).limit(places)
    return top_paths.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def measure_funnel(
    events: DataFrame, steps: Sequence[str] = TRANSFER_STEPS
) -> DataFrame:
    """Count the sessions and customers that reach each screen in ``steps`` after all earlier steps, in order."""
    funnel_views = materialize(
        get_view_entries(events).filter(col("view_id").isin(list(steps)))
    )
    entries = funnel_views.withColumn("visit", struct("entered_at", "view_id"))
    step_sessions = []
    for position, screen in enumerate(steps, start=1):
        candidates = entries.filter(col("view_id") == screen)
        if step_sessions:
            # Greedily matching the earliest visit for each step leaves the most candidates for later steps.
            previous_step = step_sessions[-1].drop("step_no")
            candidates = join_summary(
                candidates, previous_step, SESSION_KEY, "inner"
            ).filter("visit > earliest")
        earliest_visits = candidates.groupBy(*SESSION_KEY).agg(
            F.min("visit").alias("earliest")
        )
        step_sessions.append(earliest_visits.withColumn("step_no", lit(position)))
    counts = (
        reduce(DataFrame.unionByName, step_sessions)
        .groupBy("step_no")
        .agg(
            count("*").alias("n_sessions"),
            count_distinct("customerid").alias("n_customers"),
        )
    )
    step_no = col("id").cast("int")
    all_steps = events.sparkSession.range(1, len(steps) + 1, numPartitions=1).select(
        step_no.alias("step_no"), element_at(lit(list(steps)), step_no).alias("view_id")
    )
    conversion_rate = try_divide(
        "n_sessions", first("n_sessions").over(Window.orderBy("step_no"))
    )
    return (
        all_steps.join(counts, "step_no", "left")
        .fillna(0)
        .withColumn("share_of_first", conversion_rate)
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Build the navigation graph: ``n`` transitions from ``view_id`` to ``next_view``, which is null for an exit."""
    return materialize(
        get_transitions(events)
        .groupBy("view_id", "next_view")
        .agg(count("*").alias("n"))
    )


def _with_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("view_id"))
    )


def rank_screens(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each screen's PageRank ``score`` and ``n_visits``, using transition counts as edge weights.

    Teleportation and dangling nodes both distribute rank uniformly across screens, so it is enough to give each
    screen a constant term, solve, and normalize the values to sum to 1.
    """
    counts = _count_transitions(events)
    screens = counts.groupBy("view_id").agg(F.sum("n").alias("n_visits"))
    edges = _with_share(counts.filter(col("next_view").isNotNull()))
    damped_edges = edges.select("next_view", "view_id", damping * col("share"))
    terms = damped_edges.union(screens.select("view_id", lit(None), lit(1.0))).toDF(
        "node", "source", "weight"
    )
    raw_scores = solve_walk(terms).withColumnRenamed("node", "view_id")
    score = col("value") / raw_scores.agg(F.sum("value")).scalar()
    return screens.join(raw_scores, "view_id").select(
        "view_id", score.alias("score"), "n_visits"
    )


def estimate_goal_chances(
    events: DataFrame, goal: str = TRANSFER_STEPS[-1]
) -> DataFrame:
    """Estimate each screen's ``probability`` of reaching ``goal`` before exiting the app, using a Markov chain."""
    counts = _count_transitions(events)
    screens = counts.groupBy("view_id").agg(F.sum("n").alias("n_moves"))
    edges = _with_share(counts).filter(
        (col("view_id") != goal) & col("next_view").isNotNull()
    )
    goal_terms = screens.select(
        "view_id", lit(None), (col("view_id") == goal).cast("double")
    )
    terms = (
        edges.select("view_id", "next_view", "share")
        .union(goal_terms)
        .toDF("node", "source", "weight")
    )
    probabilities = (
        solve_walk(terms)
        .select("node", least("value", lit(1.0)))
        .toDF("view_id", "probability")
    )
    return screens.join(probabilities, "view_id")

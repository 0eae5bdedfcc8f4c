"""Predict the screen that a customer opens next, for shortcuts and preloading.

The model is a per-customer Markov chain with the global chain as its prior. A customer's own transition overrides
the global prediction once it has been observed often enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from logwharf.functions.times import timestamp_literal
from logwharf.operators.activity import most_frequent, visit_order, get_visits
from logwharf.operators.joins import join_summary
from logwharf.schemas import SESSION_KEY
from logwharf.storage.files import materialize

# Weight of each screen's global prior, as a pseudo-count of customer transitions.
PRIOR_TRANSITIONS = 10.0


@dataclass(frozen=True)
class NextScreenModel:
    """Global predictions per screen, per-customer overrides, and a fallback for unseen screens."""

    routes: DataFrame
    habits: DataFrame
    favourite: DataFrame

    @classmethod
    def fit(
        cls, transitions: DataFrame, prior_weight: float = PRIOR_TRANSITIONS
    ) -> NextScreenModel:
        """Fit the model on rows of ``customerid``, ``view_id`` and a non-null ``next_view``."""
        transition_key = ("view_id", "next_view")
        state_key = ("customerid", "view_id")
        global_counts = transitions.groupBy(*transition_key).count()
        priors = global_counts.withColumn(
            "prior",
            prior_weight
            * col("count")
            / F.sum("count").over(Window.partitionBy("view_id")),
        ).select(
            *transition_key,
            "prior",
            F.max("prior").over(Window.partitionBy("view_id")).alias("route_prior"),
        )
        customer_counts = join_summary(
            transitions.groupBy("customerid", *transition_key).count(),
            priors,
            transition_key,
            "inner",
        )
        score = col("count") + col("prior")
        candidates = customer_counts.filter(score > col("route_prior")).withColumn(
            "score", score
        )
        next_view_counts = global_counts.groupBy("next_view").agg(
            F.sum("count").alias("count")
        )
        return cls(
            routes=global_counts.groupBy("view_id").agg(
                most_frequent("next_view", "count").alias("route")
            ),
            habits=candidates.groupBy(*state_key).agg(
                most_frequent("next_view", "score").alias("habit")
            ),
            favourite=next_view_counts.agg(most_frequent("next_view", "count")),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_next`` to rows with a ``customerid`` and a ``view_id``."""
        joined = join_summary(
            join_summary(df, self.habits, ["customerid", "view_id"]),
            self.routes,
            ["view_id"],
        )
        prediction = coalesce("habit", "route", self.favourite.scalar())
        return joined.select(*df.columns, prediction.alias("predicted_next"))


def backtest_next_screen(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on transitions completed before ``cutoff`` and predict those that start at or after it."""
    with_next = visit_order().with_neighbours(
        get_visits(events), next_view=("view_id", 1), next_at=("entered_at", 1)
    )
    transitions = materialize(with_next.filter(col("next_view").isNotNull()))
    model = NextScreenModel.fit(
        transitions.filter(col("next_at") < timestamp_literal(cutoff))
    )
    holdout = transitions.filter(col("entered_at") >= timestamp_literal(cutoff))
    return model.predict(
        holdout.select(
            *SESSION_KEY, "entered_at", "view_id", col("next_view").alias("actual_next")
        )
    )

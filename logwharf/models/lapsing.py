"""Predict which app customers are about to churn.

The model is a logistic regression on customer recency, frequency and tenure. It is trained on a snapshot taken one
horizon before the cutoff, so labels are known without leaking data from after the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, exp, lit, log1p, when

from logwharf.operators.activity import activity_date
from logwharf.storage.files import cached

HORIZON = timedelta(days=14)
_HISTORY_COLUMNS = ("days_silent", "days_active", "days_known")
_L2_PENALTY = 1e-3


def _build_features() -> dict[str, Column]:
    return {
        "weeks_silent": col("days_silent") / 7,
        "log_days_active": log1p("days_active"),
        "log_days_known": log1p("days_known"),
    }


def _build_customer_snapshot(
    active_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Summarize each customer active before ``cutoff``, labeled ``lapsed`` if inactive for the next ``horizon``."""
    day = col("activity_date")
    pre_cutoff_day = when(day < cutoff, day)
    customers = active_days.groupBy("customerid").agg(
        datediff(lit(cutoff), F.max(pre_cutoff_day)).alias("days_silent"),
        count(pre_cutoff_day).alias("days_active"),
        datediff(lit(cutoff), F.min(pre_cutoff_day)).alias("days_known"),
        (~bool_or((day >= cutoff) & (day < cutoff + horizon))).alias("lapsed"),
    )
    return customers.filter(col("days_active") > 0)


def _fit_churn_probability(examples: DataFrame, horizon: timedelta) -> Column:
    """Fit the model and return the churn probability as an expression over the customer history columns."""
    features = _build_features()
    # Collapse identical examples into weighted rows, so the date range bounds the data scanned per iteration.
    weighted = (
        examples.groupBy(*_HISTORY_COLUMNS, col("lapsed").cast("double").alias("label"))
        .count()
        .withColumns(features)
    )
    with cached(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            weighted
        )
    ) as training:
        if training.select("label").distinct().count() < 2:
            # Fitting needs both classes, so fall back to a heuristic that increases with days of inactivity.
            return col("days_silent") / (col("days_silent") + horizon.days)
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=_L2_PENALTY
        ).fit(training)
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features.values())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def backtest_churn(
    events: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return ``lapse_probability`` as of ``cutoff`` and the actual ``lapsed`` label per customer seen before it."""
    active_days = events.select("customerid", activity_date()).distinct()
    probability = _fit_churn_probability(
        _build_customer_snapshot(active_days, cutoff - horizon, horizon), horizon
    )
    customers = _build_customer_snapshot(active_days, cutoff, horizon)
    return customers.select(
        "customerid", "lapsed", probability.alias("lapse_probability")
    )

"""Train and evaluate the models on a directory of archived datasets.

Predictive models are trained only on data before their cutoff. Predictions are returned with the actual outcomes.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logwharf.models.journal_templates import extract_journal_lines, learn_templates
from logwharf.models.lapsing import backtest_churn
from logwharf.models.next_screen import backtest_next_screen
from logwharf.models.segments import segment_customers
from logwharf.models.unusual_sessions import score_sessions
from logwharf.models.volume import backtest_volume
from logwharf.operators.activity import filter_by_year
from logwharf.sources.archive import YEAR, atm_messages, screen_events
from logwharf.storage.warehouse import Warehouse


def predict_next_screen(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2025, 2, 17)
) -> DataFrame:
    """Return the predicted and actual next screen for each transition from ``cutoff`` on."""
    return backtest_next_screen(screen_events(spark, data_dir), cutoff)


def predict_lapsing_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    cutoff: date = date(2025, 2, 17)
) -> DataFrame:
    """Return each customer's probability of churn (no activity for two weeks from ``cutoff``) and the outcome."""
    return backtest_churn(filter_by_year(screen_events(spark, data_dir), year), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by screen usage and save the centroids to the ``segment_means`` table."""
    segmentation = segment_customers(screen_events(spark, data_dir))
    Warehouse.scratch(spark, "segments").save("segment_means", segmentation.means)
    return segmentation.customers


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    start: datetime = datetime(2025, 2, 24)
) -> DataFrame:
    """Return the forecast and actual event count for each hour of the week from ``start``."""
    return backtest_volume(filter_by_year(screen_events(spark, data_dir), year), start)


def flag_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for anomalous timing and navigation."""
    return score_sessions(screen_events(spark, data_dir))


def atm_journal_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from plain-text ATM journal lines and count the lines per template."""
    return learn_templates(extract_journal_lines(atm_messages(spark, data_dir)))

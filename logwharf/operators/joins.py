"""Helpers for joining rows to per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, xxhash64

# About 32 MB of key hashes.
MAX_BROADCAST_KEYS = 4_000_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that is unique on ``keys``, using null-safe equality.

    The summary is only broadcast if Spark measures it to be small. Otherwise the null-safe join keys force a new
    shuffle of both sides, which adaptive query execution needs in order to split a skewed key in ``rows``.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``history`` to rows whose key occurs in ``batch``. Hash collisions may cause false positives.

    Triggers a count of ``batch``. Up to ``MAX_BROADCAST_KEYS`` rows, its key hashes are broadcast to avoid shuffling
    the history; larger batches use a shuffle join.
    """
    hashes = batch.select(xxhash64(*keys).alias("_key_hash"))
    lookup_df = (
        broadcast(hashes) if batch.count() <= MAX_BROADCAST_KEYS else hashes.distinct()
    )
    return history.join(lookup_df, xxhash64(*keys) == col("_key_hash"), "left_semi")


def merge_counts(key: str, *counts: DataFrame) -> DataFrame:
    """Union ``counts`` and sum all other columns by ``key`` (including null), defaulting missing counts to 0."""
    union_df = counts[0]
    for df in counts[1:]:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in union_df.columns
        if name != key
    ]
    return union_df.groupBy(key).agg(*totals)


def count_by(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the row count per ``key`` in a column called ``name``."""
    return rows.groupBy(key).agg(count("*").alias(name))

"""Lookup joins that attach per-key decisions or statistics to rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    octet_length,
    struct,
    to_json,
)

from logwharf.operators.joins import join_summary
from logwharf.session import apply_tuning
from logwharf.storage.files import materialize

MAX_BROADCAST_BYTES = 16 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that is unique on ``keys``, using null-safe equality.

    The lookup is materialized eagerly. If its size as JSON is at most ``MAX_BROADCAST_BYTES``, it is broadcast to avoid
    shuffling ``rows``. Larger lookups use a shuffle join, where adaptive query execution handles skewed keys.
    """
    apply_tuning(rows.sparkSession)
    materialized = materialize(lookup)
    n_bytes = (
        materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return join_summary(
        rows,
        broadcast(materialized) if n_bytes <= MAX_BROADCAST_BYTES else materialized,
        keys,
        how,
    )


def filter_by_decisions(
    rows: DataFrame, decisions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the ``rows`` rejected by ``decisions``, which has ``keys`` and a ``stays`` flag for each evaluated row.

    Of evaluated rows with the same keys, one is kept if any has ``stays`` set. Rows without a decision are all kept.
    """
    by_key = decisions.groupBy(*keys).agg(
        bool_or("stays").alias("stays"), count("*").alias("n")
    )
    affected_keys = materialize(by_key.filter("NOT stays OR n > 1").drop("n"))
    joined = join_lookup(rows, affected_keys, keys)
    filtered = joined.filter("stays IS NULL")
    # Only retained rows with duplicate keys need a shuffle for deduplication.
    if not affected_keys.filter("stays").isEmpty():
        filtered = filtered.union(joined.filter("stays").dropDuplicates(list(keys)))
    return filtered.drop("stays")

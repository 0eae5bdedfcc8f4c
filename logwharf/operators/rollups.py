"""Rollup counts with subtotals and a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, coalesce, col, grouping_id, lit


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates skip the nulls, but the row ensures a grand total even for empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).select(), allowMissingColumns=True
    )


def roll_up(
    df: DataFrame, keys: Sequence[str], levels: Sequence[str], **counts: Column
) -> DataFrame:
    """Aggregate ``counts`` for every prefix of ``keys``. The first count must be positive for any group of input rows.

    ``level`` names each row's grouping level, with ``levels`` ordered from all keys to none. It distinguishes a
    rolled-up key from a null value.
    """
    level = lit(list(levels))[bit_count(grouping_id())].alias("level")
    totals = [coalesce(count, lit(0)).alias(name) for name, count in counts.items()]
    is_nonempty_or_total = (col(next(iter(counts))) > 0) | (col("level") == levels[-1])
    return (
        with_null_row(df)
        .rollup(*keys)
        .agg(level, *totals)
        .filter(is_nonempty_or_total)
        .select("level", *keys, *counts)
    )

"""Skew-resistant window calculations over ordered groups.

A plain window sends a whole group to one task, and a shared customer id or a stuck session can account for a third
of a table. Here each group is split into buckets, such as ten-minute time ranges. Windows are computed per
bucket, and only a few rows per bucket are shuffled to one task to propagate results across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from logwharf.functions.times import time_bucket_index
from logwharf.operators.joins import join_summary
from logwharf.storage.files import materialize

TIME_BUCKET = timedelta(minutes=10)
# No group outside the largest 1000 can hold more than 0.1% of the rows.
_MAX_LARGE_GROUPS = 1000

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Sequences:
    """A bucketed window, partitioned by ``keys`` (null-safe) and sorted by the ``order`` columns.

    ``stretch`` is the bucket expression. It must be non-null and non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column

    @classmethod
    def in_time(
        cls, keys: Sequence[str], time_column: str, *tie_breakers: str
    ) -> Sequences:
        """Create sequences ordered and bucketed by a non-null time column."""
        return cls(
            keys,
            [time_column, *tie_breakers],
            time_bucket_index(col(time_column), TIME_BUCKET),
        )

    def with_neighbours(self, rows: DataFrame, **wanted: tuple[str, int]) -> DataFrame:
        """Add lead (positive offset) or lag (negative offset) columns, specified as ``name=(column, offset)``."""
        max_offset = max(abs(offset) for _, offset in wanted.values())
        window = Window.partitionBy(*self.keys, "_stretch").orderBy(*self.order)

        def shift(column: Column | str, offset: int) -> Column:
            return (lead(column, offset) if offset > 0 else lag(column, -offset)).over(
                window
            )

        # The struct distinguishes a neighbour with a null value from a neighbour in another bucket.
        neighbours = {
            name: shift(struct(col(column).alias("value")), offset)
            for name, (column, offset) in wanted.items()
        }
        is_interior = (
            shift(lit(1), max_offset).isNotNull()
            & shift(lit(1), -max_offset).isNotNull()
        )
        bucketed_df = rows.withColumn("_stretch", self.stretch).withColumns(
            {**neighbours, "_is_inner": is_interior}
        )
        # Move each group's bucket boundary rows into one window partition to resolve cross-bucket neighbours.
        regrouped_df = bucketed_df.withColumn(
            "_stretch", when(col("_is_inner"), col("_stretch"))
        )
        resolved_columns = {
            name: when(col(name).isNotNull(), col(name)["value"]).otherwise(
                shift(column, offset)
            )
            for name, (column, offset) in wanted.items()
        }
        return regrouped_df.withColumns(resolved_columns).drop("_stretch", "_is_inner")

    def with_running_sum(self, rows: DataFrame, name: str, column: str) -> DataFrame:
        """Add the running sum of the non-null ``column``, up to and including the current row."""
        # Packing the group keys and bucket into one struct lets the window and the join share a shuffle.
        bucketed_df = rows.withColumn(
            "_cell", struct(*self.keys, self.stretch.alias("_stretch"))
        )
        running_window = (
            Window.partitionBy("_cell")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prior_buckets_window = (
            Window.partitionBy(*[col("_cell")[key] for key in self.keys])
            .orderBy("_cell._stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        bucket_offsets = (
            bucketed_df.groupBy("_cell")
            .agg(F.sum(column).alias("_total"))
            .select(
                "_cell", F.sum("_total").over(prior_buckets_window).alias("_earlier")
            )
            .filter(col("_earlier").isNotNull())
        )
        return (
            bucketed_df.withColumn(name, F.sum(column).over(running_window))
            .join(bucket_offsets, "_cell", "left")
            .withColumn(name, col(name) + coalesce("_earlier", lit(0)))
            .drop("_cell", "_earlier")
        )

    def runs(
        self,
        rows: DataFrame,
        is_same_run: Callable[[Column, Column], Column],
        compared: Sequence[str] = (),
        totals: Mapping[str, Aggregate] | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of rows satisfying ``is_same_run(previous, current)`` (gaps and islands).

        Both predicate arguments are structs of the order columns and the ``compared`` columns. The result has the
        keys, these structs for the run's ``first`` and ``last`` row, ``n_rows``, and each column named in ``totals``
        aggregated by its function (sum, min or max).
        """
        totals = {"n_rows": F.sum, **(totals or {})}
        bucket_keys = [*self.keys, "_stretch"]
        window = Window.partitionBy(*bucket_keys).orderBy("first")

        def merge_runs(partial_runs: DataFrame, can_merge: Column) -> DataFrame:
            previous = lag("last").over(window)
            run_start_flag = when(
                can_merge & is_same_run(previous, col("first")), 0
            ).otherwise(1)
            run_id = F.sum("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return (
                partial_runs.withColumn("_starts", run_start_flag)
                .withColumn("_run", run_id)
                .groupBy(*bucket_keys, "_run")
                .agg(
                    F.min("first").alias("first"),
                    F.max("last").alias("last"),
                    *[
                        aggregate(name).alias(name)
                        for name, aggregate in totals.items()
                    ],
                )
            )

        row_struct = struct(*self.order, *compared)
        single_row_runs = rows.withColumns(
            {
                "_stretch": self.stretch,
                "first": row_struct,
                "last": row_struct,
                "n_rows": lit(1),
            }
        )
        bucket_runs = merge_runs(single_row_runs, lit(True)).withColumn(
            "_opens", col("_run") == 1
        )
        is_interior = ~col("_opens") & lead("_run").over(window).isNotNull()
        regrouped_df = bucket_runs.withColumn(
            "_stretch", when(is_interior, col("_stretch"))
        )
        return merge_runs(regrouped_df, col("_opens")).drop("_stretch", "_run")


def with_value_ranks(
    counts: DataFrame, keys: Sequence[str], value_column: str, bucket_width: float
) -> DataFrame:
    """Add the per-group cumulative counts needed to compute exact quantiles.

    ``counts`` has one row per group and value, with its observation count ``n``. This adds ``n_below`` (observations
    less than the value), ``n_up_to`` (less than or equal to it) and the group's ``n_total``.
    """
    sequences = Sequences(keys, [value_column], floor(col(value_column) / bucket_width))
    ranked_df = sequences.with_running_sum(counts, "n_up_to", "n").withColumn(
        "n_below", col("n_up_to") - col("n")
    )
    return join_summary(
        ranked_df, counts.groupBy(*keys).agg(F.sum("n").alias("n_total")), keys
    )


def find_large_groups(rows: DataFrame, keys: Sequence[str], min_rows: int) -> list[int]:
    """Return the key hashes of the largest groups with at least ``min_rows`` rows, for ``with_row_numbers``."""
    group_sizes = (
        rows.groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .filter(col("count") >= min_rows)
    )
    return [
        row["hash"]
        for row in group_sizes.orderBy(desc("count")).take(_MAX_LARGE_GROUPS)
    ]


def with_row_numbers(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[Column],
    large_groups: Sequence[int] = (),
) -> DataFrame:
    """Add 1-based row numbers within each group, for a sort order that has no natural buckets.

    The ``large_groups`` are range-partitioned, with each partition acting as a bucket. Listing a group
    there only affects how the work is distributed, never the result.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if not large_groups:
        return rows.withColumn(name, row_number)
    # Range partitioning samples the input in extra passes, so materialize it to avoid recomputation.
    rows = materialize(rows)
    is_large = xxhash64(*keys).isin(list(large_groups))
    sorted_df = (
        rows.filter(is_large)
        .repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
    )
    # Range boundaries are non-deterministic, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_share": spark_partition_id(),
                "_at": monotonically_increasing_id(),
                "_1": lit(1),
            }
        )
    )
    numbered_df = Sequences(keys, ["_at"], col("_share")).with_running_sum(
        partitioned_df, name, "_1"
    )
    large_groups_df = numbered_df.select(*rows.columns, col(name).cast("int"))
    return (
        rows.filter(~is_large).withColumn(name, row_number).unionByName(large_groups_df)
    )

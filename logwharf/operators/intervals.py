"""Match points in time to their enclosing intervals without a range join.

A range join pairs every point in a group with every interval in that group. Instead, each group's timeline is split
into buckets of about nine minutes, and a single sweep with a stack of open intervals matches all points in a bucket.

An interval is only assigned to the buckets in which it starts and ends. Among intervals that span an entire bucket,
only the highest-priority one matters. It is found recursively at a coarser granularity, treating buckets as points,
so a sweep covers only one bucket of a group or, at the top level, the group's weeks.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    shiftleft,
    shiftright,
    struct,
)

from logwharf.functions.times import to_micros

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bucket is 2^29 microseconds, 2^10 buckets make about a week, and the top level is effectively unbucketed.
_BUCKET_BITS = (29, 10, 62)


def _sweep_intervals(
    cell: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sweep sorted rows, matching each point to the latest-starting open ``_interval`` with the same ``cell`` key."""
    open_intervals = []
    for batch in batches:
        table = pa.Table.from_batches([*open_intervals, batch])
        is_bucket_start = [
            True,
            *np.any(
                [pc.not_equal(table[name][1:], table[name][:-1]) for name in cell],
                axis=0,
            ),
        ]
        ends = table["_last"].to_numpy().tolist()
        is_point = table["_interval"].is_null().to_numpy()
        stack, match_indices = [], []
        for i, end in enumerate(ends):
            if is_bucket_start[i]:
                stack.clear()
            if is_point[i]:
                while stack and ends[stack[-1]] < end:
                    stack.pop()
                match_indices.append(stack[-1] if stack else None)
            else:
                stack.append(i)
        open_intervals = table.take(pa.array(stack, pa.int64())).to_batches()
        matches = table["_interval"].take(pa.array(match_indices, pa.int64()))
        yield from table.drop_columns("_interval").filter(is_point).append_column(
            "_interval", matches
        ).to_batches()


def _match_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    bucket_bits: Sequence[int],
) -> DataFrame:
    """Match each point at ``_first`` to the smallest ``_interval`` whose range [``_first``, ``_last``] contains it.

    Intervals that start later must compare as smaller.
    """
    bits, *coarser_bits = bucket_bits
    bucket_keys = [*keys, "_stretch"]
    min_interval = F.min("_interval").alias("_interval")
    first_bucket = shiftright("_first", bits)
    last_bucket = shiftright("_last", bits)
    bucket_start = shiftleft("_stretch", bits)
    bucket_end = shiftleft(col("_stretch") + 1, bits) - 1

    segments = (
        intervals.withColumn(
            "_stretch", explode(array_distinct(array(first_bucket, last_bucket)))
        )
        .groupBy(
            *bucket_keys,
            greatest("_first", bucket_start).alias("_first"),
            least("_last", bucket_end).alias("_last"),
        )
        .agg(min_interval)
    )
    if coarser_bits:
        spanning_df = intervals.filter(last_bucket - first_bucket > 1).withColumns(
            {"_first": first_bucket + 1, "_last": last_bucket - 1}
        )
        buckets = points.select(*keys, first_bucket.alias("_first")).distinct()
        covered_df = _match_intervals(buckets, spanning_df, keys, coarser_bits).filter(
            col("_interval").isNotNull()
        )
        full_segments = covered_df.withColumnRenamed("_first", "_stretch").withColumns(
            {"_first": bucket_start, "_last": bucket_end}
        )
        segments = segments.unionByName(full_segments)

    bucketed_points = points.withColumns(
        {"_last": col("_first"), "_stretch": first_bucket}
    )
    sorted_df = (
        bucketed_points.unionByName(segments, allowMissingColumns=True)
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys, "_first", desc_nulls_last("_interval"))
    )
    return sorted_df.mapInArrow(
        partial(_sweep_intervals, bucket_keys), sorted_df.schema
    ).select(*points.columns, "_interval")


def with_enclosing_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    start: str,
    end: str,
    label: str,
) -> DataFrame:
    """Add the ``label`` and ``start`` of the interval with the same ``keys`` that contains each point's ``time``.

    Both bounds are inclusive. If several intervals match, the latest start is chosen, then the smallest label.
    A null key, time or label never matches; unmatched points get nulls.
    """
    interval = struct((-to_micros(col(start))).alias("_age"), label, start).alias(
        "_interval"
    )
    valid_intervals = (
        intervals.dropna(subset=[*keys, label])
        .filter(col(start) <= col(end))
        .select(
            *keys,
            to_micros(col(start)).alias("_first"),
            to_micros(col(end)).alias("_last"),
            interval,
        )
    )
    can_match = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, time)))
    matched_df = _match_intervals(
        points.filter(can_match).withColumn("_first", to_micros(col(time))),
        valid_intervals,
        keys,
        _BUCKET_BITS,
    )
    labelled_df = matched_df.select(
        *points.columns, f"_interval.{label}", f"_interval.{start}"
    )
    return labelled_df.unionByName(points.filter(~can_match), allowMissingColumns=True)

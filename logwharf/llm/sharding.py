"""Split documents into shards of equal byte size with histogram sort, using only built-in Spark functions.

Documents are ordered by text hash and then id hash, which interleaves sources and keeps duplicate texts adjacent.
Each pass over the keys and sizes counts the exact bytes below the candidate boundaries, and only key ranges that
still contain a target boundary are refined. The documents themselves are shuffled once.

Based on Solomonik and Kale, "Highly Scalable Parallel Sorting" (2010).
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    floor,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from logwharf.llm.corpus import get_shuffle_partitions, text_or_empty
from logwharf.storage.files import materialize

ID_BYTES = 8
_HASH_HEX_DIGITS = 16
# Each pass splits a key range on this many more hex digits, giving at most 256 subranges.
_DIGITS_PER_PASS = 2
_RANGES_PER_PARTITION = 4


class _KeyRange(NamedTuple):
    """Statistics for the keys that start with ``prefix``."""

    prefix: str
    first_key: str
    last_key: str
    n_rows: int
    n_bytes: int
    largest: int

    @property
    def shared_digits(self) -> int:
        return len(commonprefix([self.first_key, self.last_key]))


class _RangeBoundary(NamedTuple):
    key: str
    rows_below: int


def _to_padded_hex(number: Column) -> Column:
    return lpad(F.hex(number), _HASH_HEX_DIGITS, "0")


def _sort_key() -> Column:
    return concat(
        _to_padded_hex(xxhash64(text_or_empty())), _to_padded_hex(xxhash64("doc_id"))
    )


def _with_unique_keys(keyed: DataFrame) -> DataFrame:
    """Append a unique row id to each key. The result is materialized, as a retried task could assign different ids."""
    return materialize(
        keyed.withColumn(
            "key", concat("key", _to_padded_hex(monotonically_increasing_id()))
        )
    )


def _build_histogram(keys: DataFrame, prefix_length: int) -> list[_KeyRange]:
    aggregates = F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
    return [
        _KeyRange(*row)
        for row in keys.groupBy(substring("key", 1, prefix_length))
        .agg(*aggregates)
        .collect()
    ]


def _refine_ranges(
    keys: DataFrame, key_ranges: Sequence[_KeyRange], to_refine: set[_KeyRange]
) -> list[_KeyRange]:
    """Return ``key_ranges`` with those in ``to_refine`` subdivided, skipping digits common to all keys in a range."""
    first_keys = sorted(key_range.first_key for key_range in to_refine)
    last_keys = _array_literal(
        ["", *sorted(key_range.last_key for key_range in to_refine)], "string"
    )
    keys_in_ranges = keys.filter(
        col("key") <= last_keys[_bisect_right(first_keys, col("key"))]
    )
    prefix_length = (
        min(key_range.shared_digits for key_range in to_refine) + _DIGITS_PER_PASS
    )
    return sorted(
        [*set(key_ranges) - to_refine, *_build_histogram(keys_in_ranges, prefix_length)]
    )


def _find_range_boundaries(
    keys: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> list[_RangeBoundary] | None:
    """Return the lower bound of every range in every shard, or None if a boundary would have to split duplicate keys.

    Boundaries within a shard only parallelize the sort, so they can be approximate.
    """
    key_ranges = sorted(_build_histogram(keys, _DIGITS_PER_PASS + 1))
    if not key_ranges:
        return [_RangeBoundary("", 0)]
    total_bytes = sum(r.n_bytes for r in key_ranges)
    max_doc_bytes = max(r.largest for r in key_ranges)
    n_ranges = n_shards * ranges_per_shard
    while True:
        bytes_below = [0, *accumulate(r.n_bytes for r in key_ranges)]
        boundary_indices, to_refine = [], set()
        for range_id in range(n_ranges):
            target_bytes = total_bytes * range_id // n_ranges
            i = bisect_right(bytes_below, target_bytes) - 1
            error, nearest = min(
                (abs(bytes_below[edge] - target_bytes), edge) for edge in (i, i + 1)
            )
            boundary_indices.append(nearest)
            max_error = (
                total_bytes / n_ranges / 2
                if range_id % ranges_per_shard
                else tolerance * total_bytes / n_shards / 2
            )
            target_range = key_ranges[i]
            is_small_group = (
                target_range.shared_digits >= _HASH_HEX_DIGITS
                and target_range.n_bytes <= max_doc_bytes
            )
            if error > max_error and not is_small_group:
                to_refine.add(target_range)
        if not to_refine:
            break
        if any(r.first_key == r.last_key for r in to_refine):
            return None
        key_ranges = _refine_ranges(keys, key_ranges, to_refine)
    # "G" sorts after every hexadecimal key.
    lower_bounds = [*(r.first_key for r in key_ranges), "G"]
    rows_below = [0, *accumulate(r.n_rows for r in key_ranges)]
    return [_RangeBoundary(lower_bounds[i], rows_below[i]) for i in boundary_indices]


def _array_literal(values: Sequence[str | int], element_type: str) -> Column:
    """Build a constant array from a single Spark literal, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _bisect_right(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = _array_literal(bounds, "string")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda n, step: n
        + when(get(bounds_array, n + step - 1) <= key, step).otherwise(0),
    )


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (0-based position in the shard), replacing any columns with those names.

    ``size`` is the UTF-8 byte length of the text (0 if null) plus ``ID_BYTES``. A shard deviates from the mean size by
    at most ``tolerance`` times the mean or the size of the largest document, whichever is greater, so a very long text
    may leave other shards empty. Duplicate texts stay in one shard unless that bound forces a split. The same applies
    to duplicate rows and null ids, and each row gets its own slot; splitting them costs one extra write of the
    documents. Empty input gives an empty result.

    Each shard is sorted as several key ranges whose slot offsets come from the histogram, so no task processes a whole
    shard.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + ID_BYTES
    keyed = docs.select(
        _sort_key().alias("key"), size.alias("size"), struct("*").alias("row")
    )
    ranges_per_shard = math.ceil(
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession) / n_shards
    )
    boundaries = _find_range_boundaries(
        materialize(keyed.select("key", "size")), n_shards, ranges_per_shard, tolerance
    )
    if boundaries is None:
        keyed = _with_unique_keys(keyed)
        boundaries = _find_range_boundaries(
            keyed, n_shards, ranges_per_shard, tolerance
        )
    slot_offsets = [
        b.rows_below - boundaries[i - i % ranges_per_shard].rows_below
        for i, b in enumerate(boundaries)
    ]
    with_range = keyed.withColumn(
        "range", _bisect_right([b.key for b in boundaries], col("key")) - 1
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("size", "shard", "slot")
    ]
    return with_range.select(
        *(
            col("row")[name].alias(f"_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
        "size",
        floor(col("range") / ranges_per_shard).cast("int"),
        _array_literal(slot_offsets, "bigint")[col("range")] + index_in_range,
    ).toDF(*passthrough_columns, "size", "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write ``assign_shards`` output as new Parquet data, partitioned by ``shard``, each file sorted by ``slot``."""
    sharded = assign_shards(docs, n_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

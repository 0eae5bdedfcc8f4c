"""Detect groups of rows, such as files, that have identical content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, conv, count, sha2, struct, substring

from logwharf.operators.joins import join_summary

_LANES = 4
_LANE_HEX_DIGITS = 15


def find_duplicate_groups(
    df: DataFrame, group_cols: Sequence[str], text: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Find groups that have the same multiset of ``text`` values as a group with a smaller key.

    Only groups with matching ``within`` values are compared. The result has the ``within`` and ``group_cols`` columns,
    ``n_rows``, and the smallest key among the identical groups as the struct ``original``.

    To avoid pairwise comparison, each group is fingerprinted by summing the SHA-256 digests of its values in
    four 60-bit lanes. The sum is order-independent and allows partial aggregation before the shuffle.
    """
    lanes = [
        substring("_digest", 1 + _LANE_HEX_DIGITS * lane, _LANE_HEX_DIGITS)
        for lane in range(_LANES)
    ]
    fingerprint = array(
        *[F.sum(conv(lane, 16, 10).cast("decimal(28,0)")) for lane in lanes]
    )
    groups = (
        df.withColumn("_digest", sha2(text, 256))
        .groupBy(*within, *group_cols)
        .agg(count("*").alias("n_rows"), fingerprint.alias("fingerprint"))
    )
    content_key = (*within, "n_rows", "fingerprint")
    group_key = struct(*group_cols)
    originals = groups.groupBy(*content_key).agg(
        F.min(group_key).alias("original"), count("*").alias("n_groups")
    )
    duplicates = join_summary(
        groups, originals.filter(col("n_groups") > 1), content_key, "inner"
    )
    return duplicates.filter(group_key != col("original")).select(
        *within, *group_cols, "original", "n_rows"
    )

"""Low-cost approximate profiling and sampling of raw export lines, before any pipeline step runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from logwharf.operators.app_records import parse_app_records

# 2^17 registers: a standard error of 0.3% in 64 to 128 KiB per sketch.
_SKETCH_BITS = 17
# The maximum error of Spark's frequent-items sketch is this factor * total count / number of counters.
_FREQUENT_ITEMS_ERROR = 3.5


def _customer_lines(lines: DataFrame) -> DataFrame:
    return parse_app_records(lines, "customerid").filter(col("customerid").isNotNull())


def estimate_repeats(lines: DataFrame) -> DataFrame:
    """Estimate the share of duplicate lines per delivery, using one HLL sketch per task to avoid shuffling the text."""
    n_lines = count("*")
    est_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64("line"), _SKETCH_BITS))
    counts = lines.groupBy("app_id", "folder_day").agg(
        n_lines.alias("n_lines"), least(est_distinct, n_lines).alias("est_distinct")
    )
    return counts.withColumn(
        "est_repeat_share", (col("n_lines") - col("est_distinct")) / col("n_lines")
    )


def estimate_heavy_customers(lines: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every customer with at least ``share`` of all records, and none with less than half that.

    The sketch is sized to keep the error under a quarter of ``share``, and the threshold is three quarters of it.
    """
    n_counters = int(_FREQUENT_ITEMS_ERROR / (share / 4))
    top_customers = call_function(
        "approx_top_k", col("customerid"), lit(int(2 / share)), lit(n_counters)
    )
    return (
        _customer_lines(lines)
        .agg(top_customers.alias("leaders"), count("*").alias("n_total"))
        .select(inline("leaders").alias("customerid", "est_records"), "n_total")
        .filter(col("est_records") >= 0.75 * share * col("n_total"))
    )


def sample_customers(lines: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all lines for about ``rate`` of the customers. Selection depends only on the customer ID and ``seed``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "customerid"), 11) / float(
        1 << 53
    )
    return (
        _customer_lines(lines)
        .filter(normalized_hash < rate)
        .select("line_id", "customerid", "line")
    )

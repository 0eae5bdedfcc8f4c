"""SparkSession setup for the CLI and default tuning for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only: these settings do not affect job results.
TUNING = {
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep writes parallel for small batches that span many partition directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let adaptive query execution resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit memory use: Python workers hold several copies of each Arrow batch, and 10,000 long strings add up.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Avoid one listing task per path, since a task result is several times the size of a single file entry.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Log text expands tenfold when read, so sorting larger input partitions spills to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Scaled with maxPartitionBytes so that a task still reads 32 small files.
    "spark.sql.files.openCostInBytes": "512k",
}
LOCAL_TUNING = {
    # Parallel listing of day and minute partitions only helps when each listing is a network call.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults not already set by the cluster or caller, and return ``spark``."""
    tuning = (
        TUNING | LOCAL_TUNING
        if spark.sparkContext.master.startswith("local")
        else TUNING
    )
    for key, value in tuning.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("logwharf")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of each column expression makes building a plan four times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())

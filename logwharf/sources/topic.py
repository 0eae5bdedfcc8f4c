"""Kafka source for the ATM log topic.

Brokers, topic and credentials come from the session config: each ``spark.logwharf.topic.<option>`` is passed to
Spark's Kafka source as ``<option>``. The Kafka connector package must be installed on the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from logwharf.functions.times import from_millis

SETTINGS_PREFIX = "spark.logwharf.topic."
_REQUIRED_OPTIONS = ("kafka.bootstrap.servers", "subscribe")


def topic_options(
    spark: SparkSession, records_per_batch: int, max_delay_seconds: int
) -> dict[str, str]:
    """Build the Kafka source options. Defaults to the earliest offset and TLS unless overridden in the config."""
    configured = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if missing := [
        SETTINGS_PREFIX + option
        for option in _REQUIRED_OPTIONS
        if option not in configured
    ]:
        raise ValueError(f"the topic needs the settings {', '.join(missing)}")
    defaults = {
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL",
        # Let multiple tasks read a busy Kafka partition in parallel.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    batch_size = str(records_per_batch)
    trigger_options = {
        "minOffsetsPerTrigger": batch_size,
        "maxOffsetsPerTrigger": batch_size,
        "maxTriggerDelay": f"{max_delay_seconds}s",
    }
    return defaults | (trigger_options if records_per_batch else {}) | configured


def as_messages(kafka_records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the schema of the archived ``atm_messages``."""
    return kafka_records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        from_millis(unix_millis("timestamp")).alias("broker_time"),
        col("value").cast("string").alias("msg_value"),
    )


def stream_topic(
    spark: SparkSession, records_per_batch: int, max_delay_seconds: int
) -> DataFrame:
    """Stream the topic's messages.

    A batch triggers once ``records_per_batch`` messages are pending (0 for no limit), or after ``max_delay_seconds``.
    """
    options = topic_options(spark, records_per_batch, max_delay_seconds)
    return as_messages(spark.readStream.format("kafka").options(**options).load())

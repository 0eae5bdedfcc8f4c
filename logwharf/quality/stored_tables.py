"""Data quality checks for stored tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    octet_length,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import StructType

from logwharf.functions.sql_text import sql_name
from logwharf.functions.times import real_date
from logwharf.operators.fingerprints import find_duplicate_groups
from logwharf.operators.joins import count_by, join_summary
from logwharf.schemas import EVENT_KEY
from logwharf.sources.folders import read_files
from logwharf.storage.compression import BUILT_IN_CODECS, validate_codec
from logwharf.storage.files import Location, materialize


def _validation_rules() -> dict[str, Column]:
    """Map each validation rule for the structured table to its failure condition."""
    customer_id = col("customerid")
    return {
        "repeated_key": col("_rows_with_key").isNotNull(),
        "bad_day": real_date(col("tarih")).isNull(),
        "bad_customer": (customer_id == "") | (customer_id != trim(customer_id)),
        "no_event_id": col("eventid").isNull() | (col("eventid") == ""),
        "negative_duration": col("duration") < 0,
        "exit_before_enter": col("atr_exittime") < col("atr_entertime"),
    }


def find_failing_rows(events: DataFrame) -> DataFrame:
    """Return the rows of the structured table that fail validation, with the rule names in ``broken_rules``."""
    key_counts = events.groupBy(*EVENT_KEY).agg(count("*").alias("_rows_with_key"))
    # Materialize the duplicate keys so Spark can broadcast them if small enough and avoid shuffling the table.
    flagged = join_summary(
        events, materialize(key_counts.filter(col("_rows_with_key") > 1)), EVENT_KEY
    )
    rules = _validation_rules()
    violations = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return flagged.filter(reduce(operator.or_, rules.values())).select(
        *events.columns, violations.alias("broken_rules")
    )


def count_rule_failures(events: DataFrame, failing_rows: DataFrame) -> DataFrame:
    """Return the table's ``n_rows`` and the ``n_failed`` count for every ``rule``, including rules with no failures."""
    rules = events.agg(count("*").alias("n_rows")).select(
        explode(lit(list(_validation_rules()))).alias("rule"), "n_rows"
    )
    failure_counts = count_by(
        failing_rows.select(explode("broken_rules").alias("rule")), "rule", "n_failed"
    )
    return rules.join(failure_counts, "rule", "left").fillna({"n_failed": 0})


def find_reflushed_files(landed: DataFrame) -> DataFrame:
    """Find each ``landed_file`` that exactly duplicates one whose name sorts earlier, as happens on a flush retry."""
    row_json = to_json(array(*map(sql_name, landed.drop("landed_file").columns)))
    duplicates = find_duplicate_groups(landed, ["landed_file"], row_json)
    return duplicates.selectExpr(
        "landed_file", "original.landed_file AS original_file", "n_rows"
    )


def _measure_copy(location: Location, schema: StructType) -> DataFrame:
    row_count = col("count")
    payload = col("parsed_message")
    file_bytes = (
        read_files(location.spark, [location.uri], "*.parquet")
        .agg(F.sum("length"))
        .scalar()
    )
    return (
        location.spark.read.schema(schema)
        .parquet(location.uri)
        .groupBy(*schema.names)
        .count()
        .agg(
            F.sum(row_count).alias("n_rows"),
            count("*").alias("n_distinct"),
            F.sum(row_count * octet_length(payload)).alias("payload_bytes"),
            F.sum(when(payload.isNull(), row_count)).alias("n_null_payloads"),
        )
        .fillna(0)
        .select(lit(location.name).alias("codec"), "*", file_bytes.alias("file_bytes"))
    )


def compare_codecs(
    landed: DataFrame, folder: Location, codecs: Sequence[str] = BUILT_IN_CODECS
) -> DataFrame:
    """Write landed rows under ``folder`` once per codec, then read each copy back to measure its content and size."""
    locations = [
        folder / validate_codec(landed.sparkSession, codec) for codec in codecs
    ]
    for location in locations:
        landed.write.parquet(location.uri, compression=location.name)
    return reduce(
        DataFrame.unionByName,
        [_measure_copy(location, landed.schema) for location in locations],
    )

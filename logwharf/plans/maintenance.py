"""Maintenance operations on the structured table that rewrite as few day partitions as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from logwharf.operators import events
from logwharf.operators.joins import count_by, merge_counts, join_summary
from logwharf.plans.workflow import write_structured
from logwharf.schemas import EVENT_KEY, STRUCTURED_COLUMNS
from logwharf.storage.files import cached, materialize
from logwharf.storage.tables import Table
from logwharf.storage.warehouse import Warehouse


def empty_day_as_null(df: DataFrame) -> DataFrame:
    """Convert an empty ``tarih`` to null to match other tools, whose partition folders cannot distinguish the two."""
    return df.withColumn("tarih", nullif("tarih", lit("")))


def rebuild_day(warehouse: Warehouse, day: str) -> None:
    """Rebuild one day partition of the structured table from the count table, which holds all of its payloads."""
    write_structured(
        warehouse.structured,
        events.to_deduplicated_structured(warehouse.text_counts.read([day])),
        [day],
    )


def merge_new_events(table: Table, staged_df: DataFrame) -> DataFrame:
    """Insert staged events whose key is not yet in the table. Intended for tables that cannot be rebuilt.

    The merge is insert-only and idempotent: existing files are never modified. Returns ``existing_rows``,
    ``inserted_rows``, ``skipped_rows`` and ``final_rows`` per ``tarih``.
    """
    with cached(events.to_deduplicated_structured(staged_df)) as deduped_df:
        days = [
            row["tarih"]
            for row in empty_day_as_null(deduped_df.select("tarih"))
            .distinct()
            .collect()
        ]
        existing_keys = (
            table.read(days)
            .select(*EVENT_KEY)
            .distinct()
            .withColumn("is_present", lit(True))
        )
        incoming_df = join_summary(
            empty_day_as_null(events.drop_covered_stops(deduped_df)),
            existing_keys,
            EVENT_KEY,
        )
        is_new = col("is_present").isNull()
        merge_stats = incoming_df.groupBy("tarih").agg(
            count_if(is_new).alias("inserted_rows"),
            count_if(~is_new).alias("skipped_rows"),
        )
        counts_before = materialize(
            merge_counts(
                "tarih", count_by(table.read(), "tarih", "existing_rows"), merge_stats
            )
        )
        table.append(incoming_df.filter(is_new))
    return merge_counts(
        "tarih", counts_before, count_by(table.read(), "tarih", "final_rows")
    )


def diff_against_rebuild(stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Compare the structured rows in ``stored_df`` with a rebuild from ``staged_df``, returning one row per event key.

    ``status`` is ``only_stored``, ``only_built``, ``changed`` or ``same``. ``n_stored`` counts the stored rows, and
    ``changed_columns`` lists the columns in which any of them differs from the rebuilt row.
    """
    with cached(events.to_deduplicated_structured(staged_df)) as deduped_df:
        rebuilt_df = materialize(
            empty_day_as_null(events.drop_covered_stops(deduped_df))
        )
    value_columns = sorted(set(STRUCTURED_COLUMNS) - set(EVENT_KEY))
    new_values = rebuilt_df.select(*EVENT_KEY, struct(*value_columns).alias("new"))
    joined_df = join_summary(empty_day_as_null(stored_df), new_values, EVENT_KEY)
    # Encode changes as a bitmask, one bit per column, so each key's rows reduce to two numbers before the shuffle.
    mask_sql = " + ".join(
        f"if({name} <=> new.{name}, 0, {1 << bit})"
        for bit, name in enumerate(value_columns)
    )
    combined_df = joined_df.selectExpr(
        *EVENT_KEY, "true AS is_stored", f"if(new IS NULL, 0, {mask_sql}) AS changes"
    ).union(rebuilt_df.selectExpr(*EVENT_KEY, "false", "0"))
    change_mask = bit_or("changes")
    n_stored = count_if("is_stored")
    status = (
        when(bool_and("is_stored"), "only_stored")
        .when(n_stored == 0, "only_built")
        .when(change_mask != 0, "changed")
        .otherwise("same")
    )
    changed_columns = concat_ws(
        ",",
        *[
            when(change_mask.bitwiseAND(1 << bit) != 0, name)
            for bit, name in enumerate(value_columns)
        ],
    )
    return combined_df.groupBy(*EVENT_KEY).agg(
        status.alias("status"),
        n_stored.alias("n_stored"),
        changed_columns.alias("changed_columns"),
    )


def deduplicate_table(table: Table) -> DataFrame:
    """Remove exact duplicate rows, rewriting only the day partitions that contain duplicates.

    Returns ``rows_before``, ``rows_after`` and a ``rewritten`` flag per ``tarih``.
    """
    # Shuffling only row hashes rules out duplicates for most days. Compare full rows for the remaining days.
    n_hashes = count_distinct(xxhash64(*table.columns)).alias("n_hashes")
    day_stats = materialize(
        table.read().groupBy("tarih").agg(count("*").alias("rows_before"), n_hashes)
    )
    if candidate_days := dict(
        day_stats.filter(col("n_hashes") < col("rows_before"))
        .select("tarih", "rows_before")
        .collect()
    ):
        draft = table.draft(table.read(candidate_days).distinct())
        deduped_counts = (
            table.spark.read.schema("tarih string")
            .parquet(draft.uri)
            .groupBy("tarih")
            .count()
            .collect()
        )
        table.publish(
            draft,
            [day for day, n_rows in deduped_counts if n_rows < candidate_days[day]],
        )
    counts = merge_counts(
        "tarih",
        day_stats.drop("n_hashes"),
        count_by(table.read(), "tarih", "rows_after"),
    )
    return counts.withColumn("rewritten", col("rows_after") < col("rows_before"))

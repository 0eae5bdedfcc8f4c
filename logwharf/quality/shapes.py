"""Schema profiling: the keys present in the records and their JSON types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    transform_values,
    when,
)

from logwharf.functions.json_text import (
    json_type,
    object_members,
    mask_json_values,
    with_members,
    with_variant,
)
from logwharf.operators.all_text import non_empty_keys, expand_to_columns
from logwharf.operators.app_records import parse_app_records
from logwharf.operators.joins import join_summary
from logwharf.storage.files import parked, materialize
from logwharf.storage.landing import LandingFolder


def _typed_paths(variant: Column, prefix: Column) -> Column:
    """Return the path and JSON type of each key in a variant, or an empty array if it is not an object."""

    def to_typed_path(member: Column) -> Column:
        return struct(
            concat(prefix, member["key"]).alias("path"),
            json_type(member["value"]).alias("json_type"),
        )

    return coalesce(
        transform(map_entries(object_members(variant)), to_typed_path), array()
    )


def describe_drift(lines: DataFrame) -> DataFrame:
    """Profile JSON paths (up to depth 2) and types per app version, with their record share and version count."""
    versioned = parse_app_records(lines, "dp_appversionname").filter(
        col("dp_appversionname").isNotNull()
    )
    grouped = versioned.groupBy(
        col("dp_appversionname").alias("app_version"),
        mask_json_values(col("line")).alias("text"),
    )
    schema_counts = with_variant(grouped.count(), "text", "record")
    nested_paths = transform(
        map_entries(object_members(col("record"))),
        lambda member: _typed_paths(member["value"], concat(member["key"], lit("."))),
    )
    paths = array_distinct(
        concat(_typed_paths(col("record"), lit("")), flatten(nested_paths))
    )
    # The appended null entry yields the total record count for each version.
    counts = materialize(
        schema_counts.select("app_version", "count", inline(array_append(paths, None)))
        .groupBy("app_version", "path", "json_type")
        .agg(F.sum("count").alias("n_records"))
    )
    totals = counts.filter(col("path").isNull()).select(
        "app_version", col("n_records").alias("n_all")
    )
    return join_summary(
        counts.filter(col("path").isNotNull()), totals, ["app_version"]
    ).select(
        *counts.columns,
        (col("n_records") / col("n_all")).alias("share"),
        count("*").over(Window.partitionBy("path", "json_type")).alias("n_versions"),
    )


def land_with_key_types(
    folder: LandingFolder, texts_by_source: Mapping[str, DataFrame]
) -> None:
    """Write the valid records in each source's ``text`` as a landing batch with only its own keys as columns.

    String columns cannot distinguish a missing key from a null, or a number from a quoted number, so each row also
    stores its ``record_outline`` (the JSON with its values masked).
    """
    for source, texts in texts_by_source.items():
        records = with_members(texts, "text").filter("is_record")
        with parked(
            records.select(
                "members", mask_json_values(col("text")).alias("record_outline")
            )
        ) as batch:
            metadata_cols = [lit(source).alias("source_id"), "record_outline"]
            folder.write_batch(
                source, expand_to_columns(batch, metadata_cols, folder.columns())
            )


def profile_landed_keys(landed: DataFrame, sources: list[str]) -> DataFrame:
    """Profile each key in ``record_outline``: row count per source, non-empty row count and JSON types."""
    grouped = landed.groupBy(
        "source_id", "record_outline", non_empty_keys(landed).alias("filled")
    )
    schema_counts = with_variant(grouped.count(), "record_outline", "record")
    key_types = transform_values(
        object_members(col("record")), lambda _, value: json_type(value)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        schema_counts.select("*", explode(key_types).alias("key_name", "kind"))
        .groupBy("key_name")
        .agg(
            *[
                count_rows_where(col("source_id") == source).alias(f"{source}_rows")
                for source in sources
            ],
            count_rows_where(array_contains("filled", col("key_name"))).alias(
                "filled_rows"
            ),
            array_join(array_sort(collect_set("kind")), ",").alias("json_types"),
        )
    )

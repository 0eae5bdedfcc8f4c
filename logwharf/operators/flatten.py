"""Flatten nested JSON with an unknown schema into path/value rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from logwharf.functions.json_text import json_type, object_members, with_variant
from logwharf.storage.files import Location

# Deep enough to flatten typical records in a single pass.
LEVELS_PER_PASS = 4


def _split_branches_and_leaves(nodes: DataFrame) -> DataFrame:
    """Move each new ``value`` to ``branch`` if it has children, and to ``leaf`` otherwise.

    Only leaves are carried through an explode, so a long array is not copied for each of its elements.
    """
    value = col("value")
    has_children = col("has_children")
    return nodes.withColumn(
        "has_children", to_json(value).rlike(r"^[\[{][^\]}]")
    ).select(
        "origin",
        "path",
        when(has_children, value).alias("branch"),
        when(~has_children, value).otherwise(col("leaf")).alias("leaf"),
    )


def _explode_levels(nodes: DataFrame) -> DataFrame:
    """Explode ``LEVELS_PER_PASS`` levels of nesting, leaving deeper values as JSON text in ``nested``."""
    path_segment = coalesce(concat(lit("."), "key"), concat(lit("["), "pos", lit("]")))
    nodes = _split_branches_and_leaves(
        nodes.withColumn("leaf", lit(None).cast("variant"))
    )
    for _ in range(LEVELS_PER_PASS):
        children = nodes.lateralJoin(
            nodes.sparkSession.tvf.variant_explode_outer(col("branch").outer())
        )
        nodes = _split_branches_and_leaves(
            children.withColumn("path", concat_ws("", "path", path_segment))
        )
    leaf = col("leaf")
    leaf_type = col("json_type")
    return nodes.withColumn("json_type", json_type(leaf)).select(
        "origin",
        "path",
        "json_type",
        when(leaf_type.isin("string", "boolean"), leaf.cast("string")).alias(
            "text_value"
        ),
        when(leaf_type == "number", leaf.try_cast("double")).alias("number_value"),
        to_json("branch").alias("nested"),
    )


def flatten_records(
    df: DataFrame, text_column: str, keys: Sequence[str], staging_folder: Location
) -> DataFrame:
    """Return one row per JSON leaf, at any depth, with ``keys``, ``path``, ``json_type`` and the value.

    Empty arrays and objects count as leaves. No shuffle is needed. Each pass is written to a new subfolder of
    ``staging_folder``, and the next pass processes only the branches that are still nested.
    """
    spark = df.sparkSession
    json_df = df.select(struct(*keys).alias("origin"), col(text_column).alias("text"))
    records = with_variant(json_df, "text", "record")
    nodes = records.select(
        "origin", explode(object_members(col("record"))).alias("path", "value")
    )
    output_paths = []
    while True:
        exploded_df = _explode_levels(nodes)
        output_paths.append(staging_folder.new_child("leaves").uri)
        exploded_df.write.parquet(output_paths[-1])
        reader = spark.read.schema(exploded_df.schema)
        nested_df = (
            reader.parquet(output_paths[-1])
            .filter(col("nested").isNotNull())
            .select("origin", "path", "nested")
        )
        if nested_df.count() == 0:
            leaves = reader.parquet(*output_paths).filter(col("nested").isNull())
            return leaves.select(
                "origin.*", "path", "json_type", "text_value", "number_value"
            )
        nodes = with_variant(nested_df, "nested", "value").drop("nested")

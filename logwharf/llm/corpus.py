"""Corpus table access and document helpers shared by the operators."""

import os
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from logwharf.session import apply_tuning
from logwharf.sources.archive import dataset_location, ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus Parquet table ``name``, partitioned across all cores even if too small for Spark to split."""
    location = dataset_location(spark, data_dir, name)
    return ensure_parallelism(apply_tuning(spark).read.parquet(location.uri), location)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty()).alias("version")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``version``, and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", text_version(), struct("*").alias("row"))


def unwrap_rows(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore the rows nested by ``wrap_rows``. A non-null ``new_text`` replaces the text and updates ``n_chars``."""
    row = col("row")
    if new_text is not None:
        df = df.select("row", new_text.alias("new_text"))
        row = row.withField("text", coalesce("new_text", "row.text"))
        if "n_chars" in df.schema["row"].dataType.names:
            row = row.withField("n_chars", coalesce(length("new_text"), "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def split_by_id_range(df: DataFrame, n_ranges: int) -> list[DataFrame]:
    """Split ``df`` into at most ``n_ranges`` similarly sized ``doc_id`` ranges, ascending with null ids first."""
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = (
        df.agg(percentile_approx("doc_id", fractions, 100)).first()[0]
        if fractions
        else None
    )
    below_bounds = [
        coalesce(col("doc_id") < bound, lit(True))
        for bound in sorted(set(quantiles or []))
    ]
    return [
        df.filter(upper & ~lower)
        for lower, upper in pairwise([lit(False), *below_bounds, lit(True)])
    ]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT``.

Each stage consumes the output of the previous one. Results are checkpointed to shared storage and read back, so
losing an executor only reruns tasks of the current stage.

All stages except the last preserve their input columns, regardless of name, and update ``n_chars`` when the text
changes. Texts are never truncated. The first stage drops null and empty texts; a text emptied by line deduplication
is kept and treated as a duplicate of all other empty texts. The third stage removes duplicate rows. Nulls in other
columns, including ``doc_id``, do not cause rows to be dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from logwharf.llm.corpus import read_table
from logwharf.llm.jaccard_join import keep_one_per_cluster
from logwharf.llm.language_id import filter_by_language
from logwharf.llm.language_model import train_language_model
from logwharf.llm.line_dedup import drop_duplicate_lines
from logwharf.llm.packing import pack_pieces
from logwharf.llm.queries import build_training_pieces
from logwharf.llm.secret_scan import redact_secrets
from logwharf.session import build_session
from logwharf.storage.files import scratch_folder
from logwharf.storage.warehouse import remove_scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    return filter_by_language(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in only one document."""
    return drop_duplicate_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return keep_one_per_cluster(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and assign each chunk a position in a training sequence."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder.uri)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.parquet(folder.uri)
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.corpus).write.parquet(args.output)
    remove_scratch(spark)


if __name__ == "__main__":
    main()

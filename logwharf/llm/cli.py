"""Run one corpus operator on a Parquet table and write the result to a new Parquet folder."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwharf.llm.byte_bpe import decode_ids, encode_texts
from logwharf.llm.exact_dedup import drop_exact_duplicates
from logwharf.llm.jaccard_join import Similarity, keep_one_per_cluster
from logwharf.llm.language_id import filter_by_language
from logwharf.llm.language_model import train_language_model
from logwharf.llm.license_scan import scan_licenses
from logwharf.llm.line_dedup import MIN_DOCS, MIN_LENGTH, drop_duplicate_lines
from logwharf.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from logwharf.llm.secret_scan import redact_secrets
from logwharf.llm.sharding import write_shards
from logwharf.llm.top_k import quantize, search_top_k
from logwharf.session import build_session
from logwharf.storage.files import Location
from logwharf.storage.warehouse import remove_scratch


def filter_languages(docs: DataFrame, given: Namespace) -> DataFrame:
    """Keep documents that are confidently identified as a target language."""
    labelled = (
        docs.sparkSession.read.parquet(given.labelled) if given.labelled else docs
    )
    return filter_by_language(docs, train_language_model(labelled), given.language)


def drop_copies(docs: DataFrame, given: Namespace) -> DataFrame:
    """Deduplicate documents whose texts are identical after collapsing whitespace."""
    return drop_exact_duplicates(docs)


def drop_lines(docs: DataFrame, given: Namespace) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    return drop_duplicate_lines(docs, given.min_length, given.min_docs)


def drop_near_copies(docs: DataFrame, given: Namespace) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return keep_one_per_cluster(docs, Similarity(given.words, given.similarity))


def redact(docs: DataFrame, given: Namespace) -> DataFrame:
    """Replace each credential with a redaction marker."""
    return redact_secrets(docs)


def licenses(files: DataFrame, given: Namespace) -> DataFrame:
    """Detect the license that each file declares or inherits; the table also needs a path column."""
    return scan_licenses(files)


def encode(docs: DataFrame, given: Namespace) -> DataFrame:
    """Replace each text with its byte-level BPE token ids."""
    return encode_texts(docs, given.ranks).drop("text")


def decode(rows: DataFrame, given: Namespace) -> DataFrame:
    """Replace byte-level BPE token ids with their decoded bytes."""
    return decode_ids(rows, given.ranks).drop("ids")


def pack(docs: DataFrame, given: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(docs, given.tokenizer, given.end_id, given.length)
    return assemble_sequences(pack_pieces(pieces, given.length))


def shard(docs: DataFrame, given: Namespace) -> None:
    """Shuffle the documents into shard subfolders of roughly equal size in bytes."""
    write_shards(docs, given.output, given.shards)


def search(embeddings: DataFrame, given: Namespace) -> DataFrame:
    """For each query vector, find the vectors with the highest inner product."""
    return search_top_k(
        quantize(embeddings.sparkSession.read.parquet(given.queries)),
        quantize(embeddings),
        given.top,
    )


_OPTIONS = {
    "input": dict(
        help="a Parquet table with doc_id and text, or for a search with vec_id and embedding"
    ),
    "output": dict(help="a folder that does not exist yet"),
    "--labelled": dict(
        help="documents with a column lang to learn from; by default the input"
    ),
    "--language": dict(
        action="append",
        help="a wanted language, repeatable; by default all that have labels",
    ),
    "--min-length": dict(
        type=int, default=MIN_LENGTH, help="shorter lines always stay"
    ),
    "--min-docs": dict(
        type=int, default=MIN_DOCS, help="lines of fewer documents always stay"
    ),
    "--words": dict(type=int, default=Similarity.n, help="the words in an n-gram"),
    "--similarity": dict(
        type=float,
        default=Similarity.threshold,
        help="the Jaccard similarity that links texts",
    ),
    "--ranks": dict(required=True, help="a local tiktoken rank file"),
    "--tokenizer": dict(
        required=True, help="a local JSON file of the tokenizers library"
    ),
    "--end-id": dict(type=int, required=True, help="the id that ends a document"),
    "--length": dict(
        type=int, default=SEQUENCE_LENGTH, help="the most tokens in a sequence"
    ),
    "--shards": dict(type=int, required=True, help="the number of shards"),
    "--queries": dict(required=True, help="a Parquet table with vec_id and embedding"),
    "--top": dict(type=int, required=True, help="the results per query"),
    "--master": dict(
        help="the Spark master; by default the one that spark-submit names"
    ),
}
_COMMANDS = {
    filter_languages: ("--labelled", "--language"),
    drop_copies: (),
    drop_lines: ("--min-length", "--min-docs"),
    drop_near_copies: ("--words", "--similarity"),
    redact: (),
    licenses: (),
    encode: ("--ranks",),
    decode: ("--ranks",),
    pack: ("--tokenizer", "--end-id", "--length"),
    shard: ("--shards",),
    search: ("--queries", "--top"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logwharf.llm", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ("input", "output", *options, "--master"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failed job raises and leaves its scratch files in place."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    # Fail fast: Spark also rejects an existing output path, but only after most of the work is done.
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    result = args.command(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
    remove_scratch(spark)

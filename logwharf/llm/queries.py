"""Queries that run each corpus operator with production settings over a full table in a corpus directory.

Large outputs are reduced to digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    sha2,
    transform,
)

from logwharf.llm.byte_bpe import decode_ids, encode_texts
from logwharf.llm.corpus import read_table, get_tokenizer_path, text_or_empty
from logwharf.llm.exact_dedup import find_exact_duplicates
from logwharf.llm.jaccard_join import cluster_documents
from logwharf.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from logwharf.llm.language_model import train_language_model
from logwharf.llm.line_dedup import drop_lines, find_duplicate_lines
from logwharf.llm.packing import tokenize_into_pieces, pack_pieces
from logwharf.llm.secret_scan import GENERIC_RULES, scan_secrets
from logwharf.llm.sharding import assign_shards
from logwharf.llm.top_k import quantize, search_top_k

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
N_SHARDS = 24
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most 4096 token ``ids`` and add the ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset that best-fit packing assigns to each document piece."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_VOCABULARY)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path
    )
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans for each document, plus counts and a digest of the generic-rule matches."""
    spans = col("spans")
    generic = F.filter(spans, lambda span: span["rule"] < len(GENERIC_RULES))
    counts = (
        expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind, *_ in GENERIC_RULES
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        sha2(_format_spans(generic), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, using word 5-grams and a 0.8 Jaccard threshold."""
    return cluster_documents(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of approximately equal byte size."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = drop_lines(docs, find_duplicate_lines(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents, then identify the language of each document (``doc_id``) and web page (``page_id``)."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(
        evidence, train_language_model(docs), ["doc_id", "page_id"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th vector, ranked by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")

"""Tests for the corpus queries and pipeline on sample, edge-case and empty inputs. The credential is fake."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logwharf.llm import queries
from logwharf.llm.statements import get_duckdb_statement
from logwharf.storage.files import materialize
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows, collect_rows

TABLES = ("documents", "embeddings", "pages")
SECRET = "0123456789abcdef" * 2


@pytest.mark.parametrize(
    "name", ["exact_copies", "deduplicated_lines", "nearest_embeddings"]
)
def test_query_matches_duckdb_reference(spark, archives, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{archives['sample']}/{table}.parquet").create_view(
            table
        )
    result = getattr(queries, name)(spark, archives["sample"])
    expected = connection.sql(get_duckdb_statement(name))
    assert result.columns == expected.columns
    assert_same_rows(collect_rows(result), expected.fetchall())


def test_digests_are_computed_from_actual_outputs(spark, folder):
    text = f"é token='{SECRET}' xoxb-0000000000"
    make_documents(spark, [text, None]).write.parquet(f"{folder}/documents.parquet")
    generic_spans = "assign:2:41,hex:9:41"
    empty_digest = hashlib.sha256().hexdigest()
    assert sorted(collect_rows(queries.secret_spans(spark, folder.uri))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            f"{generic_spans},slack:43:58",
        ),
        (1, 0, 0, 0, empty_digest, ""),
    ]
    decoded = collect_rows(
        queries.byte_bpe_round_trip(spark, folder.uri), "doc_id", "decoded_sha256"
    )
    assert sorted(decoded) == [
        (0, hashlib.sha256(text.encode()).hexdigest()),
        (1, empty_digest),
    ]
    checksums = collect_rows(
        queries.document_shards(spark, folder.uri),
        "doc_id",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert sorted(checksums) == [
        (0, zlib.crc32(text.encode()), "bytes", None),
        (1, 0, "bytes", None),
    ]


def test_empty_tables_give_empty_results(spark, archives, tmp_path):
    for table in TABLES:
        schema = pq.read_schema(f"{archives['sample']}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{table}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.near_copy_classes,
        queries.corpus_languages,
        queries.packed_documents,
        queries.byte_bpe_round_trip,
        queries.secret_spans,
        queries.document_shards,
        queries.deduplicated_lines,
        queries.nearest_embeddings,
        queries.exact_copies,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: collect_rows(job(spark, str(tmp_path))), jobs)
        ) == [[]] * len(jobs)


def test_each_stage_processes_previous_stage_output(spark, folder):
    footer = generate_text("footer", 12)
    texts = {doc_id: f"{generate_text(doc_id, 80)}\n{footer}" for doc_id in range(6)}
    texts |= {10: None, 11: "", 12: "123 456"}
    texts |= {
        20: generate_text(20, 200),
        21: f"{generate_text(20, 200)} ka",
        22: generate_text(20, 200),
    }
    texts |= {
        30: f"{generate_text(30, 80)} token={SECRET}",
        40: generate_text(40, 20_000),
        None: generate_text(50, 80),
    }
    ids = [*texts, 20]
    labels = ["aa", None] * (len(ids) // 2)
    sources = [None, "crawl"] * (len(ids) // 2)
    corpus = make_documents(
        spark, [texts[doc_id] for doc_id in ids], ids, lang=labels, source=sources
    )
    corpus.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )

    identified = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (10, 11, 12)
    }
    without_footers = identified | {
        doc_id: generate_text(doc_id, 80) for doc_id in range(5)
    }
    deduplicated = {
        doc_id: text
        for doc_id, text in without_footers.items()
        if doc_id not in (21, 22)
    }
    redacted = deduplicated | {30: f"{generate_text(30, 80)} token=[REDACTED]"}
    duplicate = (20, texts[20])
    expected_outputs = [
        [*identified.items(), duplicate],
        [*without_footers.items(), duplicate],
        deduplicated.items(),
        redacted.items(),
    ]

    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_outputs):
        docs = materialize(stage(spark, docs, folder.uri))
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(
            collect_rows(docs, "doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )
    packed = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder.uri))
    assert {row[0] for row in packed} == redacted.keys()
    assert_same_rows(collect_rows(corpus_pipeline.run(spark, folder.uri)), packed)

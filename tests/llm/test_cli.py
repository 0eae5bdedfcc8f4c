"""Test each CLI command end to end with Parquet input and output. The credential is a dummy value."""

import uuid

import pytest

from logwharf.llm.cli import main
from logwharf.llm.corpus import get_tokenizer_path
from logwharf.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows, collect_rows

OWN = generate_text(0, 80)
FOREIGN = generate_text(1, 80, "bry chy dwf gh jq")


@pytest.fixture
def run(spark, folder):
    def run_command(input_df, command, *options):
        run_dir = folder / uuid.uuid4().hex
        input_df.write.parquet(f"{run_dir}/in")
        main([command, f"{run_dir}/in", f"{run_dir}/out", *map(str, options)])
        return spark.read.parquet(f"{run_dir}/out")

    return run_command


@pytest.mark.parametrize(
    ("arguments", "texts", "expected"),
    [
        ("filter-languages --language bb", [OWN, FOREIGN], {1: FOREIGN}),
        ("drop-copies", ["a  b", "a b"], {0: "a  b"}),
        (
            "drop-lines --min-length 3 --min-docs 2",
            ["a\nfoot", "a\nfoot"],
            {0: "a", 1: "a\nfoot"},
        ),
        (
            "drop-near-copies --words 1 --similarity 0.5",
            ["a b c", "d c b"],
            {0: "a b c"},
        ),
        (
            "redact",
            ["token=made-up-value", "clean"],
            {0: "token=[REDACTED]", 1: "clean"},
        ),
    ],
)
def test_cleaning_commands_write_expected_rows(spark, run, arguments, texts, expected):
    docs_df = make_documents(spark, texts, lang=["aa", "bb"])
    cleaned_df = run(docs_df, *arguments.split())
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(cleaned_df, "doc_id", "text"), expected.items())


def test_encode_decode_round_trip(spark, run):
    ranks_args = "--ranks", get_tokenizer_path(BYTE_VOCABULARY)
    decoded_df = run(
        run(make_documents(spark, ["é 中"]), "encode", *ranks_args),
        "decode",
        *ranks_args,
    )
    assert collect_rows(decoded_df, "decoded") == [("é 中".encode(),)]


def test_pack_shard_and_licenses_commands(spark, run):
    docs_df = make_documents(
        spark,
        ["Released under the MIT License.", "a", "b"],
        path=["r/LICENSE", "r/a", "s/b"],
    )
    packed_df = run(
        docs_df,
        "pack",
        "--tokenizer",
        get_tokenizer_path(WORD_VOCABULARY),
        "--end-id",
        1,
        "--length",
        7,
    )
    assert sorted(len(ids) // 4 for (ids,) in collect_rows(packed_df, "ids")) == [4, 7]
    assert sorted(
        collect_rows(run(docs_df, "shard", "--shards", 1), "shard", "slot")
    ) == [(0, 0), (0, 1), (0, 2)]
    assert_same_rows(
        collect_rows(run(docs_df, "licenses"), "doc_id", "license"),
        [(0, "MIT"), (1, "MIT"), (2, None)],
    )


def test_search_reads_queries_from_separate_table(spark, run, folder):
    schema = "vec_id long, embedding array<float>"
    spark.createDataFrame([(9, [0.0, 1.0])], schema).write.parquet(f"{folder}/queries")
    vectors_df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], schema)
    assert collect_rows(
        run(vectors_df, "search", "--queries", f"{folder}/queries", "--top", 1)
    ) == [(9, 1, 1, 64 * 64)]


def test_fails_fast_when_output_exists(folder):
    with pytest.raises(SystemExit):
        main(["redact", f"{folder}/missing", folder.uri])

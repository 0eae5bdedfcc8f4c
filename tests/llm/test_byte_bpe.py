"""Test chunked encoding against tiktoken on full texts, and round-trip decoding."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from logwharf.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    load_encoding,
    split_into_chunks,
)
from logwharf.llm.corpus import get_tokenizer_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

RANKS = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
ENCODING = load_encoding(RANKS.read_bytes())


@settings(deadline=None, max_examples=1000, database=None)
@given(st.text("ast'l1 \n\t.,-中。\x1c\x85　é") | st.text(), st.integers(1, 5))
def test_chunking_preserves_tokens(text, chunk_size):
    chunks = list(split_into_chunks(text, chunk_size))
    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in ENCODING.encode_ordinary(chunk)
    ] == ENCODING.encode_ordinary(text)
    pretokens = [
        pretoken for chunk in chunks for pretoken in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_chunks_long_texts_with_and_without_spaces():
    for text in (generate_text(0, 1000), "没有空格的句子。" * 1000):
        assert max(map(len, split_into_chunks(text, 100))) < 120


def test_edge_case_texts_round_trip_exactly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "x" * 5000,
        " " * 5000,
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    result_df = decode_ids(
        encode_texts(
            make_documents(spark, texts, doc_ids, n_tokens=doc_ids),
            RANKS,
            chunk_chars=1000,
        ),
        RANKS,
    )
    expected_tokens = [ENCODING.encode_ordinary(text or "") for text in texts]
    expected = [
        (
            doc_id,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            (text or "").encode(),
        )
        for doc_id, text, token_ids in zip(doc_ids, texts, expected_tokens)
    ]
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_tokens", "ids", "decoded"), expected
    )
    assert set(CLASHING_COLUMNS) < set(result_df.columns)
    assert get_executed_plan(result_df).count(
        "encode("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_handles_whitespace_runs_exceeding_tiktoken_limit(spark):
    texts = [f"a.{' ' * 70_000}\n b", f"a{' ' * 1_500_000}b{chr(10) * 1_500_000}"]
    rows = collect_rows(
        decode_ids(encode_texts(make_documents(spark, texts), RANKS), RANKS),
        "doc_id",
        "ids",
        "decoded",
    )
    assert [decoded.decode() for _, _, decoded in sorted(rows)] == texts
    assert np.frombuffer(min(rows)[1], "<u4").tolist() == ENCODING.encode_ordinary(
        texts[0]
    )


def test_partial_utf8_character_decodes_to_raw_bytes(spark):
    partial_char_ids = np.array(
        [ENCODING.encode_single_token(b"\xf0")], "<u4"
    ).tobytes()
    encoded_df = spark.createDataFrame([(partial_char_ids,), (None,)], "ids binary")
    assert_same_rows(
        collect_rows(decode_ids(encoded_df, RANKS), "decoded"), [(b"\xf0",), (None,)]
    )
    assert collect_rows(encode_texts(make_documents(spark, []), RANKS)) == []

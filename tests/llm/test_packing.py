"""Test sequence packing against full-text tokenization and a reference best-fit decreasing implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logwharf.llm import word_tokenizer
from logwharf.llm.corpus import get_tokenizer_path
from logwharf.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from logwharf.llm.word_tokenizer import WordTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, collect_rows

VOCABULARY = get_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
WORD_TOKENIZER = WordTokenizer(VOCABULARY.read_text("utf-8"))


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text()
        | st.text("abAJ'stΣ .,!?\ň́\x1c\xa01")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        unpack_token_ids(ids)
        for ids in WORD_TOKENIZER.encode(pa.array(texts)).to_pylist()
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_reference_without_cache_and_with_significant_whitespace(
    name, monkeypatch
):
    monkeypatch.setattr(word_tokenizer, "MAX_MEMORY_BYTES", 0)
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    tokenizer = WordTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in EDGE_CASE_TEXTS[1:]:
        [ids] = tokenizer.encode(pa.array([text])).to_pylist()
        assert (
            unpack_token_ids(ids)
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=24,
        )
        if capacity < 24:
            remaining_capacities.remove(capacity)
        remaining_capacities.append(capacity - length)
    sequence_lengths = defaultdict(int)
    ranks_by_length = defaultdict(list)
    for run in plan_slots(histogram, 24):
        for slot in range(run.n_slots):
            sequence_id = run.first_sequence + slot // run.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + slot % run.per_sequence * run.length
            )
            sequence_lengths[sequence_id] += run.length
            ranks_by_length[run.length].append(run.first_rank + slot)
    assert sorted(24 - size for size in sequence_lengths.values()) == sorted(
        remaining_capacities
    )
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 3 * 4096 * 12
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packs_edge_case_documents_without_gaps_or_split_pieces(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text(0, 5000),
        *["many copies"] * 200,
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, texts, doc_ids), VOCABULARY, end_id=1, max_length=32
        ),
        32,
    )
    expected = []
    for doc_id, text in zip(doc_ids, texts):
        tokens = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        pieces = (
            (start, tokens[start : start + 32]) for start in range(0, len(tokens), 32)
        )
        expected += [
            (doc_id, start // 32, start, len(piece), np.array(piece, "<u4").tobytes())
            for start, piece in pieces
        ]
    rows = collect_rows(packed_df)
    assert_same_rows([row[:5] for row in rows], expected)

    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[sequence_id][4 * offset :].startswith(token_ids)
        for *_, token_ids, sequence_id, offset in rows
    )
    assert len({row[-2:] for row in rows}) == len(rows)
    n_tokens = sum(row[3] for row in rows)
    assert (
        sum(map(len, sequences.values())) == 4 * n_tokens
        and max(map(len, sequences.values())) == 4 * 32
    )
    assert len(sequences) <= n_tokens / 32 + 3


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pieces_df = spark.createDataFrame(
        [(7, 0, 3, "x", "y", "z")],
        ["doc_id", "piece", "length", "rank", "row", "offset"],
    )
    assert collect_rows(
        pack_pieces(pieces_df), "rank", "row", "sequence_id", "offset"
    ) == [("x", "y", 0, 0)]
    assert (
        collect_rows(
            pack_pieces(
                tokenize_into_pieces(make_documents(spark, []), VOCABULARY, end_id=1)
            )
        )
        == []
    )

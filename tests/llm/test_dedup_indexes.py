"""Test exact and line-level deduplication, and their indexes across batches, sessions and failures."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logwharf.llm import lookups
from logwharf.llm.exact_dedup import (
    DigestIndex,
    digest_texts,
    find_exact_duplicates,
    drop_exact_duplicates,
)
from logwharf.llm.line_dedup import (
    LineIndex,
    drop_lines,
    find_duplicate_lines,
    hash_lines,
    drop_duplicate_lines,
)
from logwharf.llm.sorted_runs import SortedRuns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    uses_python,
)
from tests.support import assert_same_rows, collect_rows, stopped_at

FOOTER = "A footer that is just forty characters.."


def test_exact_dedup_keeps_smallest_id(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "A b",
        "a\xa0b",
        " ",
        long_text,
        long_text + "!",
        long_text,
        *["hot"] * 50,
    ]
    ids = random.Random(0).sample(range(-100, 100), len(texts))
    ids_by_digest = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        ids_by_digest[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).digest()
        ].append(doc_id)
    expected = [
        (member_id, min(group), len(group), member_id == min(group), digest)
        for digest, group in ids_by_digest.items()
        for member_id in group
    ]
    result_df = find_exact_duplicates(make_documents(spark, texts, ids))
    assert_same_rows(collect_rows(result_df), expected)
    assert not uses_python(result_df)


def test_exact_dedup_keeps_one_identical_row_and_orders_null_ids_last(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    result_df = find_exact_duplicates(
        make_documents(spark, ["a", "a", "a", "b", "b"], [9, 9, None, None, None])
    ).drop("digest")
    expected = [
        (9, 9, 3, True),
        (9, 9, 3, False),
        (None, 9, 3, False),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_exact_dedup_leaves_retained_rows_unchanged(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (1, "a\tb"),
        (2, "other"),
        (3, None),
        (None, "alone"),
        (5, generate_text(0, 100_000)),
    ]
    ids, texts = zip(*expected, (1, "a\tb"), (2, "a b"), (4, ""), (None, "other"))
    docs_df = make_documents(spark, texts, ids)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and not uses_python(deduplicated_df)
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)
    assert collect_rows(drop_exact_duplicates(docs_df.limit(0))) == []


def test_digest_index_persists_across_jobs_and_recovers_from_failure(spark, folder):
    monday_df = digest_texts(make_documents(spark, ["a", "b"], [5, 6]))
    tuesday_df = digest_texts(make_documents(spark, ["b", "c", "c"], [1, 3, 2]))
    with DigestIndex(folder, n_buckets=3) as index:
        index.add("monday", monday_df)
        with stopped_at(SortedRuns, "_commit"):
            index.add("tuesday", tuesday_df)
    with DigestIndex(folder, n_buckets=3) as index:
        for _ in range(2):
            assert collect_rows(index.add("tuesday", tuesday_df), "keep_id") == [(2,)]
        assert sorted(collect_rows(index.entries(), "keep_id")) == [(2,), (5,), (6,)]
        dedup_results = collect_rows(
            index.judge(tuesday_df), "doc_id", "keep_id", "kept"
        )
        assert_same_rows(dedup_results, [(1, 6, False), (2, 2, True), (3, 2, False)])
        plan = get_executed_plan(
            tuesday_df.repartition(3, "digest").join(
                index.entries().hint("merge"), "digest", "left_anti"
            )
        )
        assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="was made with"):
        DigestIndex(folder, n_buckets=4)


def expected_line_dedup(rows):
    """Return (doc_id, n_lines, n_dropped, text) rows from a reference implementation of line deduplication."""
    doc_ids_by_key, results = defaultdict(set), []
    keyed_docs = [
        (
            row_id,
            [
                (line, line.encode().strip().lower())
                for line in (text or "").split("\n")
            ],
        )
        for row_id, text in rows
    ]
    for doc_id, lines in keyed_docs:
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    keep_id_by_key = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= 5 and len(key.decode()) >= 40
    }
    for doc_id, lines in keyed_docs:
        retained_lines = [
            line for line, key in lines if keep_id_by_key.get(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def corpus_with_boilerplate():
    rng = random.Random(0)
    boilerplate_lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        FOOTER[1:],
        "é" * 39,
        "É" * 40,
        "é" * 40,
        f"\xa0{FOOTER}",
        "",
    ]
    line_pool = [*boilerplate_lines, *(generate_text(seed, 12) for seed in range(50))]
    texts = [
        *EDGE_CASE_TEXTS,
        FOOTER,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(1, 8))) for _ in range(70)),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_line_dedup_keeps_duplicates_only_in_largest_doc_id(spark):
    rows = corpus_with_boilerplate()
    rows += [
        rows[-1],
        (rows[-1][0], f"another text\n{FOOTER}"),
        (None, FOOTER),
        (-999, f"{FOOTER}\nx\n" * 30_000),
    ]
    docs_df = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    expected = expected_line_dedup(rows)
    assert_same_rows(
        collect_rows(drop_lines(docs_df, find_duplicate_lines(docs_df))), expected
    )

    cleaned_df = drop_duplicate_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected_texts = [
        (doc_id, cleaned if n_dropped else original)
        for (_, original), (doc_id, _, n_dropped, cleaned) in zip(rows, expected)
    ]
    assert_same_rows(collect_rows(cleaned_df, "doc_id", "text"), expected_texts)


def test_line_index_compacts_runs_and_handles_unordered_or_replayed_batches(
    spark, folder
):
    rows = corpus_with_boilerplate()
    docs_df = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    lines_df = hash_lines(docs_df)
    with LineIndex(folder, n_buckets=2, fan_in=2) as index:
        index.add("0", lines_df.filter("pmod(doc_id, 5) = 0"))
        with stopped_at(SortedRuns, "_commit", call=2):
            index.add("1", lines_df.filter("pmod(doc_id, 5) = 1"))
    with LineIndex(folder, n_buckets=2, fan_in=2) as index:
        for batch_id in range(5):
            index.add(str(batch_id), lines_df.filter(f"pmod(doc_id, 5) = {batch_id}"))
        assert [len(level) for level in index.levels] == [1, 0, 1]
        assert_same_rows(
            collect_rows(drop_lines(docs_df, index.surplus_lines(lines_df))),
            expected_line_dedup(rows),
        )


def test_line_index_adds_no_entry_for_known_duplicate(spark, folder):
    with LineIndex(folder, n_buckets=2) as index:
        index.add("new", hash_lines(make_documents(spark, [FOOTER] * 5, range(10, 15))))
        index.add(
            "old",
            hash_lines(
                make_documents(spark, [f"{FOOTER}\n{generate_text(0, 20)}"], [1])
            ),
        )
        assert sorted(collect_rows(index.entries(), "n_docs", "keep_id")) == [
            (1, 1),
            (5, 14),
        ]

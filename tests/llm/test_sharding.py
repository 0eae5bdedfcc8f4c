"""Tests that shards are balanced, have contiguous slots and do not depend on input partitioning."""

import random
from collections import Counter, defaultdict

import pytest

from logwharf.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    uses_python,
)
from tests.support import assert_same_rows, collect_rows

VARIED_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(seed % 2700, random.Random(seed % 2700).randrange(60))
        for seed in range(3000)
    ),
]


@pytest.mark.parametrize(
    "texts",
    [
        VARIED_TEXTS,
        [*VARIED_TEXTS, *[generate_text("hot", 30)] * 2000],
        [None] * 500,
        ["x" * 1_000_000, *EDGE_CASE_TEXTS],
        ["alone"],
    ],
    ids=["varied", "a hot text", "all null", "a very long text", "one row"],
)
def test_shards_are_balanced_with_contiguous_slots(spark, texts):
    rows = collect_rows(
        assign_shards(make_documents(spark, texts), 7),
        "doc_id",
        "size",
        "shard",
        "slot",
    )
    sizes = [len((text or "").encode()) + 8 for text in texts]
    assert_same_rows([row[:2] for row in rows], enumerate(sizes))
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = sum(sizes) / 7
    assert slots_by_shard.keys() <= set(range(7))
    assert all(
        abs(shard_sizes[shard] - mean) <= max(0.001 * mean, *sizes) + 1
        for shard in range(7)
    )


def test_small_duplicate_groups_share_a_shard_with_unique_slots(spark):
    texts = [
        *(generate_text(seed, 5) for seed in range(100) for _ in range(3)),
        generate_text("long", 50),
    ]
    docs = make_documents(
        spark, texts, [None if i % 3 else i for i in range(len(texts))]
    )
    rows = collect_rows(assign_shards(docs, 5), "text", "shard", "slot")
    assert len({row[:2] for row in rows}) == 101 and len(
        {row[1:] for row in rows}
    ) == len(texts)
    assert_same_rows(
        collect_rows(assign_shards(docs.repartition(5), 5), "text", "shard", "slot"),
        rows,
    )


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [(7, generate_text("hot", 3)), (None, None)],
    ids=["repeated", "null"],
)
def test_heavily_duplicated_rows_are_balanced_across_shards(spark, doc_id, text):
    texts = [*VARIED_TEXTS[:100], *[text] * 5000]
    ids = [*range(100), *[doc_id] * 5000]
    rows = collect_rows(
        assign_shards(make_documents(spark, texts, ids), 7),
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    )
    assert_same_rows([row[:2] for row in rows], zip(ids, texts))
    sizes = [row[2] for row in rows]
    for shard in range(7):
        shard_rows = [row for row in rows if row[3] == shard]
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[2] for row in shard_rows) - sum(sizes) / 7) <= max(sizes) + 1


def test_documents_are_shuffled_once_and_written_by_shard(spark, folder):
    docs = make_documents(spark, VARIED_TEXTS[:200])
    sharded_df = assign_shards(docs, 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1 and not uses_python(
        sharded_df
    )
    write_shards(docs, f"{folder}/shards", 3)
    columns = ("doc_id", "text", "key", "`a.b`", "shard", "slot")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{folder}/shards"), *columns),
        collect_rows(sharded_df, *columns),
    )

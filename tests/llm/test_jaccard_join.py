"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from logwharf.llm import jaccard_join, lookups
from logwharf.llm.jaccard_join import (
    Similarity,
    cluster_documents,
    keep_one_per_cluster,
    find_similar_pairs,
)
from logwharf.llm.minhash import Banding
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, collect_rows


def word_shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 60) for seed in range(30)),
    *(
        apply_random_edits(generate_text("hub", 120), seed, seed % 4)
        for seed in range(90)
    ),
    *(numbered_words(start, start + 104) for start in range(1000, 1100, 10)),
    *(
        f"{generate_text('passage', 60)} {generate_text(seed, 40)}"
        for seed in range(100, 120)
    ),
    *[numbered_words(0, 12), numbered_words(0, 14), numbered_words(0, 17)],
    *["Short text", "short  TEXT\n", "short texts"],
    *[
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), 0, 50),
        generate_text("long", 15_000) + generate_text("end", 15_000),
    ],
]
SHINGLE_SETS = [word_shingles(text) for text in TEXTS]
SIMILAR_PAIRS = {
    (left, right): jaccard
    for left, right in combinations(range(len(TEXTS)), 2)
    if (
        jaccard := (common := len(SHINGLE_SETS[left] & SHINGLE_SETS[right]))
        / (len(SHINGLE_SETS[left]) + len(SHINGLE_SETS[right]) - common)
    )
    >= 0.8
}


def brute_force_clusters():
    cluster_ids = list(range(len(TEXTS)))
    for left, right in SIMILAR_PAIRS:
        min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return cluster_ids


@pytest.fixture
def travelled(monkeypatch):
    """Record the number of shingle sets sent to the tiles in each comparison pass."""
    counts = []
    original_summaries = jaccard_join._summaries

    def summaries_spy(tiles, similarity):
        counts.append(tiles.count())
        return original_summaries(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_summaries", summaries_spy)
    return counts


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.99999)
    assert banding == Banding(29, 5)
    assert Banding(28, 5).recall(0.8) < 0.99999 <= banding.recall(0.8)
    assert Banding.for_recall(0.8, 0.9).rows > 5
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.999)


@pytest.mark.parametrize(
    "sets_per_block", [256, 3], ids=["whole groups, broadcast", "tiles, shuffled"]
)
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, sets_per_block):
    if sets_per_block < 256:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    cluster_ids = brute_force_clusters()
    expected = [
        (doc_id, cluster_ids[doc_id], sum(doc_id in pair for pair in SIMILAR_PAIRS))
        for doc_id in range(len(TEXTS))
    ]
    clusters_df = cluster_documents(
        make_documents(spark, TEXTS), Similarity(sets_per_block=sets_per_block)
    )
    assert_same_rows(collect_rows(clusters_df), expected)
    assert 0.8 in SIMILAR_PAIRS.values()


def test_similar_pairs_use_first_document_per_shingle_set(spark):
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, TEXTS), Similarity(sets_per_block=16)
    )
    representative_ids = [SHINGLE_SETS.index(shingles) for shingles in SHINGLE_SETS]
    assert_same_rows(collect_rows(members_df), enumerate(representative_ids))
    assert_same_rows(
        collect_rows(pairs_df),
        [
            (*pair, jaccard)
            for pair, jaccard in SIMILAR_PAIRS.items()
            if set(pair) <= set(representative_ids)
        ],
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (2, apply_random_edits(text_a, 0, 1)),
        (2, text_b),
        (None, text_c),
    ]
    rows += [(5, None), (6, "")]
    docs_df = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = keep_one_per_cluster(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(1, text_a), (2, text_b), (None, text_c), (5, None)],
    )


def test_second_pass_clusters_sets_unmatched_by_tree_neighbours(
    spark, monkeypatch, travelled
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    deduplicated_df = keep_one_per_cluster(
        make_documents(spark, TEXTS), Similarity(sets_per_block=1)
    )
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"),
        [(cluster_id,) for cluster_id in set(brute_force_clusters())],
    )
    assert len(travelled) == 2


def test_near_duplicate_removal_scales_linearly(spark, travelled):
    def count_shuffled_sets(n_copies):
        travelled.clear()
        near_duplicates_df = make_documents(
            spark, [f"{generate_text('flood', 200)} end{i}" for i in range(n_copies)]
        )
        assert collect_rows(
            keep_one_per_cluster(near_duplicates_df, Similarity(sets_per_block=8)),
            "doc_id",
        ) == [(0,)]
        return sum(travelled)

    assert count_shuffled_sets(4000) < 1.25 * 8 * count_shuffled_sets(500)

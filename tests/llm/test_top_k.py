"""Tests that compare top-k search with brute-force pairwise scoring."""

import math
import random

import pytest

from logwharf.llm.top_k import quantize, search_top_k
from tests.llm.support import get_executed_plan
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, terms array<int>, weights array<long>, tile string"


def table(spark, vectors):
    return spark.createDataFrame(
        [
            (vec_id, list(vector), list(vector.values()), "other")
            for vec_id, vector in vectors
        ],
        VECTOR_SCHEMA,
    )


def best(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * candidate.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("n_terms", "largest"),
    [(6, 2), (6, 20_000), (500, 10**8)],
    ids=["dense with ties", "wide scores", "sparse"],
)
def test_blockwise_search_matches_exact_ranking(spark, n_terms, largest):
    rng = random.Random(0)
    random_vectors = [
        {term: rng.randint(-largest, largest) for term in rng.sample(range(n_terms), 5)}
        for _ in range(200)
    ]
    vectors = list(
        zip(
            rng.sample(range(-999, 999), 302),
            [*random_vectors, {}, {}, *[random_vectors[0]] * 100],
        )
    )
    queries = vectors[::10]
    result = search_top_k(
        table(spark, queries),
        table(spark, vectors),
        7,
        queries_per_block=12,
        candidates_per_block=90,
    )
    assert_same_rows(collect_rows(result), best(queries, vectors, 7))
    assert "Join" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan]), (7, [-math.inf])]
    vectors = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result = search_top_k(
        vectors.filter("vec_id = 0"), vectors, 20, candidates_per_block=1
    )
    assert sorted(collect_rows(result)) == [
        (0, 1, 1, 32 * 64),
        (0, 2, 2, 0),
        (0, 3, 3, -64),
    ]
    empty_df = vectors.limit(0)
    assert (
        collect_rows(search_top_k(empty_df, vectors, 3))
        == collect_rows(search_top_k(vectors, empty_df, 3))
        == []
    )


def test_score_overflow_raises_error(spark):
    vectors = table(spark, [(0, {0: 2**40}), (1, {0: 2**40})])
    with pytest.raises(Exception, match="too large for 64-bit"):
        search_top_k(vectors, vectors, 1).collect()

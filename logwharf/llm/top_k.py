"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Queries and candidates are each hash-partitioned into blocks of bounded size, and each pair of blocks is searched by
one task. Neither side is broadcast or collected, so both can be arbitrarily large; the cost is the product of their
sizes.
"""

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from logwharf.llm.corpus import get_shuffle_partitions
from logwharf.storage.files import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 16384
# Number of scores accumulated per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 17
# Posting lists covering more than this fraction of a block are faster to add as a dense row than by index.
_DENSITY_THRESHOLD = 1 / 16


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` to a sparse integer vector with ``floor(scale * x)``.

    Returns ``vec_id`` with the ``terms`` (indices) and ``weights`` of the non-zero components. Vectors that are null or
    contain a null or non-finite component are dropped.
    """
    is_valid = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    dense = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return (
        embeddings.filter(is_valid)
        .select("vec_id", dense.alias("dense"))
        .select(
            "vec_id",
            array_compact(
                transform("dense", lambda weight, i: when(weight != 0, i))
            ).alias("terms"),
            array_remove("dense", 0).alias("weights"),
        )
    )


def _postings(
    vectors: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = pc.list_parent_indices(vectors["terms"].combine_chunks()).to_numpy()[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype)
    unique_terms, starts = np.unique(terms[order], return_index=True)
    slices = (slice(start, end) for start, end in pairwise([*starts, len(terms)]))
    return {
        term: (rows[term_slice], weights[term_slice])
        for term, term_slice in zip(unique_terms.tolist(), slices)
    }


def _choose_score_dtype(*tables: pa.Table) -> type:
    """Return the narrowest integer dtype that fits every partial sum, bounded by the product of the maximum norms."""
    bound = 1.0
    for table in tables:
        weights = table["weights"].combine_chunks()
        squared_norms = np.bincount(
            pc.list_parent_indices(weights),
            weights.flatten().to_numpy().astype(float) ** 2,
        )
        bound *= math.sqrt(squared_norms.max(initial=1))
    for dtype in (np.int16, np.int32, np.int64):
        if bound < np.iinfo(dtype).max:
            return dtype
    raise OverflowError("the weights are too large for 64-bit scores")


class _BlockIndex:
    """The inverted index of one block of candidates."""

    def __init__(self, candidates: pa.Table, dtype: type):
        self._size, self._dtype = len(candidates), dtype
        self._sparse = _postings(candidates, dtype)
        self._dense = {}
        for term in [
            term
            for term, (rows, _) in self._sparse.items()
            if len(rows) > _DENSITY_THRESHOLD * self._size
        ]:
            self._dense[term] = self._scattered(*self._sparse.pop(term), self._size)

    def _scattered(
        self, rows: np.ndarray, weights: np.ndarray, size: int
    ) -> np.ndarray:
        dense = np.zeros(size, self._dtype)
        dense[rows] = weights
        return dense

    def scores(self, queries: pa.Table) -> np.ndarray:
        """Return the dense query-by-candidate score matrix, accumulating weighted postings one term at a time."""
        scores = np.zeros((len(queries), self._size), self._dtype)
        for term, (query_rows, query_weights) in _postings(
            queries, self._dtype
        ).items():
            if term in self._sparse:
                rows, weights = self._sparse[term]
                scores[np.ix_(query_rows, rows)] += np.outer(query_weights, weights)
            elif term in self._dense:
                scores += np.outer(
                    self._scattered(query_rows, query_weights, len(queries)),
                    self._dense[term],
                )
        return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in this block as parallel ``vec_id`` and ``score`` lists."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    index = _BlockIndex(candidates, _choose_score_dtype(queries, candidates))
    queries_per_batch = max(_SCORE_BATCH_SIZE // max(len(ids), 1), 1)
    top_ids, top_scores = [], []
    for offset in range(0, len(queries), queries_per_batch):
        for scores in index.scores(queries.slice(offset, queries_per_batch)):
            top_indices = _top_k_indices(scores, k)
            top_ids.append(ids[top_indices])
            top_scores.append(scores[top_indices].astype(np.int64))
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "vec_id": pa.array(top_ids, list_type),
            "score": pa.array(top_scores, list_type),
        }
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(
        col("vec_id").isNotNull()
        & col("terms").isNotNull()
        & col("weights").isNotNull()
    )
    deduped = non_null.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(struct("terms", "weights"))
    )
    return materialize(deduped.toDF("vec_id", "vector").select("vec_id", "vector.*"))


def _replicate_to_tiles(
    vectors: DataFrame,
    n_blocks: int,
    stride: int,
    n_other_blocks: int,
    other_stride: int,
) -> DataFrame:
    """Replicate each vector once per block of the other side, adding a ``tile`` id for the pair of blocks."""
    first_tile = pmod(xxhash64("vec_id"), lit(n_blocks)) * stride
    tiles = sequence(
        first_tile, first_tile + (n_other_blocks - 1) * other_stride, lit(other_stride)
    )
    # Tiles are compute-heavy for their byte size, so AQE must not coalesce these partitions.
    return vectors.withColumn("tile", explode(tiles)).repartition(
        get_shuffle_partitions(vectors.sparkSession), "tile"
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, distinct integer ``terms`` and their integer ``weights``. Missing terms have weight 0,
    so vectors may differ in length or be empty. Zero and negative scores are included. Ties go to the smaller id, and
    a query never matches its own id. Rows with a null are dropped, and duplicate ids resolve to the lexicographically
    smallest vector. If either input is empty, so is the result. The job fails if scores could overflow 64 bits.
    """
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    n_query_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidates_per_block), 1)
    query_tiles = _replicate_to_tiles(
        queries, n_query_blocks, n_candidate_blocks, n_candidate_blocks, 1
    ).groupBy("tile")
    candidate_tiles = _replicate_to_tiles(
        candidates, n_candidate_blocks, 1, n_query_blocks, n_candidate_blocks
    ).groupBy("tile")
    # Fetch k + 1 results, since one may be a self-match.
    tile_results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_block(left, right, k + 1),
        "query_id long, vec_id array<long>, score array<long>",
    )
    hits = tile_results.select(
        "query_id", inline(arrays_zip("vec_id", "score"))
    ).filter("vec_id <> query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

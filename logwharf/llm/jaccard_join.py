"""Self-join of documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH banding.

1. Texts with the same n-gram set are deduplicated to one representative.
2. The sets are shuffled on their band hashes. Buckets with the same smallest member form one *group*, so a set is
   shuffled to its near-duplicates once rather than once per band.
3. Each group is split into blocks of bounded size, and each pair of blocks forms a *tile*. A tile verifies its
   candidate pairs on the full sets with a matrix product. Each pair is verified once, in the group that holds its
   first matching band.

No task holds more than two blocks and candidate pairs are never materialized as rows, so groups can be of any size.
Listing or counting the links in a group of *distinct* near-duplicates is still quadratic, because the number of links
is. Keeping one document per cluster avoids this by skipping pairs that other links already connect.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logwharf.llm.buffers import unpack
from logwharf.llm.corpus import (
    wrap_rows,
    get_shuffle_partitions,
    text_version,
    unwrap_rows,
    text_or_empty,
)
from logwharf.llm.lookups import join_lookup, filter_by_decisions
from logwharf.llm.minhash import (
    Banding,
    ngram_set,
    count_shared_ngrams,
    minhash_signature,
)
from logwharf.operators.graphs import connected_components, find_local_components
from logwharf.operators.joins import join_summary
from logwharf.storage.files import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRAMS_PER_BLOCK = 1_000_000
# A set is replicated once per block in its group, so beyond this many blocks the block size grows, by up to this factor.
_BLOCK_GROWTH_FACTOR = 16

# The blocks in its group that a block is paired with: all of them, or itself and its binary tree parent and children.
_ALL_BLOCKS = "sequence(0, n_blocks - 1)"
_TREE_NEIGHBOURS = "filter(array_distinct(array(block, block DIV 2, 2 * block, 2 * block + 1)), no -> no < n_blocks)"
_TREE_IS_CHEAPER = "n_blocks > 4"


@dataclass(frozen=True)
class Similarity:
    """Join settings. Texts are linked if their word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. There are no false positives. ``sets_per_block`` affects only performance.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    sets_per_block: int = 256


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    banding = Banding.for_recall(similarity.threshold, similarity.recall)
    signatures = docs.select(
        "doc_id",
        text_version(),
        minhash_signature(text_or_empty(), similarity.n, banding).alias("signature"),
    )
    return materialize(signatures.select("doc_id", "version", "signature.*"))


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per ``set_id``, with its number of ``copies`` and its document with the smallest id."""
    representative = F.min(
        struct(col("doc_id").isNull(), "doc_id", "version", "n_grams", "bands")
    ).alias("first")
    sets = signatures.groupBy("set_id").agg(count("*").alias("copies"), representative)
    return materialize(
        sets.select(
            "set_id",
            "copies",
            "first.doc_id",
            "first.version",
            "first.n_grams",
            "first.bands",
        )
    )


def _find_group_members(sets: DataFrame) -> DataFrame:
    """Return each ``set_id`` that shares a bucket, once per group, with ``leader``, ``n_grams`` and a band ``mask``."""
    banded = sets.select(
        "set_id", "n_grams", posexplode("bands").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min(xxhash64("set_id")).alias("leader"), count("*").alias("size")
    )
    members = join_lookup(
        banded, buckets.filter("size > 1").drop("size"), ["bucket"], "inner"
    )
    return materialize(
        members.groupBy("leader", "set_id", "n_grams").agg(
            expr("bit_or(shiftleft(1L, band)) AS mask")
        )
    )


def _compute_block_count(
    n_sets: Column,
    n_grams: Column,
    sets_per_block: int,
    growth: int = _BLOCK_GROWTH_FACTOR,
) -> Column:
    n_base_blocks = n_sets / sets_per_block
    return ceil(
        greatest(
            least(n_base_blocks, lit(growth)),
            n_base_blocks / growth,
            n_grams / _GRAMS_PER_BLOCK,
        )
    )


def _hash_to_block(n_blocks_col: str) -> Column:
    return pmod(F.hash("set_id", "leader"), col(n_blocks_col))


def _assign_blocks(
    members: DataFrame, sets_per_block: int, growth: int = _BLOCK_GROWTH_FACTOR
) -> DataFrame:
    """Assign each member to a ``block`` among the ``n_blocks`` of its group."""
    n_blocks = _compute_block_count(
        count("*"), F.sum("n_grams"), sets_per_block, growth
    )
    with_block_counts = join_lookup(
        members, members.groupBy("leader").agg(n_blocks.alias("n_blocks")), ["leader"]
    )
    return with_block_counts.withColumn("block", _hash_to_block("n_blocks"))


def _assign_unconnected_blocks(
    members: DataFrame, components: DataFrame, sets_per_block: int
) -> DataFrame:
    """Assign blocks so that sets outside a group's largest component are compared with the whole group.

    These unconnected sets take the first blocks. The remaining sets count only those blocks in their ``n_blocks``, so
    they are not compared with each other. Groups with no unconnected sets are omitted.
    """
    with_components = members.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    component_sizes = with_components.groupBy("leader", "component").agg(
        count("*").alias("n_sets"), F.sum("n_grams").alias("n_grams")
    )
    largest = F.max(struct("n_sets", "n_grams", "component"))
    layouts = component_sizes.groupBy("leader").agg(
        largest["component"].alias("core"),
        _compute_block_count(
            largest["n_sets"], largest["n_grams"], sets_per_block
        ).alias("n_core"),
        _compute_block_count(
            *(
                F.sum(size_col) - largest[size_col]
                for size_col in ("n_sets", "n_grams")
            ),
            sets_per_block,
        ).alias("n_stray"),
    )
    is_unconnected = col("component") != col("core")
    n_unconnected_blocks = col("n_stray")
    return join_lookup(
        with_components, layouts.filter(n_unconnected_blocks > 0), ["leader"], "inner"
    ).select(
        *("leader", "set_id", "mask"),
        when(is_unconnected, _hash_to_block("n_stray"))
        .otherwise(n_unconnected_blocks + _hash_to_block("n_core"))
        .alias("block"),
        when(is_unconnected, n_unconnected_blocks + col("n_core"))
        .otherwise(n_unconnected_blocks)
        .alias("n_blocks"),
    )


def _build_tiles(
    docs: DataFrame,
    sets: DataFrame,
    assignments: DataFrame,
    n: int,
    paired_blocks: str = _ALL_BLOCKS,
) -> DataFrame:
    """Replicate each assigned member's full n-gram set to every ``tile`` that includes its block."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    groups = collect_list(struct("leader", "block", "n_blocks", "mask")).alias("groups")
    assigned_sets = materialize(
        sets.join(assignments.groupBy("set_id").agg(groups), "set_id")
    )
    texts = docs.select("doc_id", text_version(), text_or_empty().alias("text"))
    texts = join_lookup(
        texts,
        assigned_sets.select("doc_id", "version", "set_id"),
        ["doc_id", "version"],
        "inner",
    )
    members = (
        texts.select("set_id", "text")
        .distinct()
        .repartition(n_partitions, "set_id")
        .join(assigned_sets, "set_id")
    )
    block = col("block")
    other_block = col("other")
    return (
        members.select(
            "set_id",
            "copies",
            "bands",
            "groups",
            ngram_set(col("text"), n).alias("grams"),
        )
        .select("*", inline("groups"))
        .withColumn("other", explode(expr(paired_blocks)))
        .select(
            concat_ws(
                ":", "leader", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
            *("set_id", "copies", "bands", "mask", "grams"),
        )
        .repartition(n_partitions, "tile")
    )


def _build_all_tiles(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    return _build_tiles(
        docs,
        sets,
        _assign_blocks(_find_group_members(sets), similarity.sets_per_block),
        similarity.n,
    )


def _iter_verified_links(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the endpoint row indices and Jaccard similarity of each link that this tile owns, in chunks."""
    all_left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    masks = tile["mask"].to_numpy()
    ngrams = tile["grams"].combine_chunks()
    for start in range(0, len(all_left), similarity.sets_per_block):
        left = all_left[start : start + similarity.sets_per_block]
        band_matches = bands[left, None, :] == bands[None, right, :]
        is_candidate = band_matches.any(axis=2) & (
            masks[left, None] >> band_matches.argmax(axis=2) & 1 == 1
        )
        if len(all_left) == len(right) == len(tile):
            is_candidate &= left[:, None] < right
        left_idx, right_idx = np.nonzero(is_candidate)
        if len(left_idx):
            sides = [unpack(ngrams.take(side), "u8") for side in (left, right)]
            n_shared = count_shared_ngrams(*sides)[left_idx, right_idx]
            jaccard = n_shared / (
                np.diff(sides[0][1])[left_idx]
                + np.diff(sides[1][1])[right_idx]
                - n_shared
            )
            is_link = jaccard >= similarity.threshold
            yield left[left_idx[is_link]], right[right_idx[is_link]], jaccard[is_link]


def _summarize_links(tile: pa.Table, similarity: Similarity) -> Iterator[pa.Table]:
    """Yield each linked set with its number of linked documents and its component root within this tile."""
    copies = tile["copies"].to_numpy()
    size = len(tile)
    n_links = np.zeros(size, np.int64)
    root = np.arange(size)
    for left, right, _ in _iter_verified_links(tile, similarity):
        n_links += (
            np.bincount(left, copies[right], size)
            + np.bincount(right, copies[left], size)
        ).astype(np.int64)
        root = find_local_components(root[left], root[right], size)[root]
    ids = tile["set_id"]
    yield pa.table({"set_id": ids, "root": ids.take(root), "n_links": n_links}).filter(
        n_links > 0
    )


def _list_links(tile: pa.Table, similarity: Similarity) -> Iterator[pa.Table]:
    for left, right, jaccard in _iter_verified_links(tile, similarity):
        yield pa.table(
            {
                "one": tile["set_id"].take(left),
                "other": tile["set_id"].take(right),
                "jaccard": jaccard,
            }
        )


def _regroup_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` into one table per tile.

    Most tiles have only two rows, too few to justify a separate UDF call.
    """
    current_tile_id, slices = None, []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, tile_ids[1:] != tile_ids[:-1])).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if slices and tile_ids[start] != current_tile_id:
                yield pa.Table.from_batches(slices)
                slices = []
            current_tile_id = tile_ids[start]
            slices.append(batch[start:end])
    if slices:
        yield pa.Table.from_batches(slices)


def _verify_tiles(
    tiles: DataFrame, report: Callable, similarity: Similarity, schema: str
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _regroup_by_tile(batches):
            for table in report(tile, similarity):
                yield from table.combine_chunks().to_batches()

    return tiles.sortWithinPartitions("tile", "set_id").mapInArrow(verify, schema)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs as (``doc_id``, ``other_id``, ``jaccard``) and each row's (``doc_id``, ``copy_of``).

    Pairs link distinct n-gram sets, each represented by its smallest id, which ``copy_of`` holds. The number of pairs
    can be quadratic in the group size. See ``cluster_documents``, which only counts them, for edge case handling.
    """
    signatures = _compute_signatures(docs, similarity)
    sets = _deduplicate_sets(signatures)
    schema = "one binary, other binary, jaccard double"
    links = _verify_tiles(
        _build_all_tiles(docs, sets, similarity), _list_links, similarity, schema
    )
    for endpoint in ("one", "other"):
        links = join_summary(
            links,
            sets.selectExpr(f"set_id AS {endpoint}", f"doc_id AS {endpoint}_id"),
            [endpoint],
        )
    pairs = links.selectExpr(
        "least(one_id, other_id) AS doc_id",
        "greatest(one_id, other_id) AS other_id",
        "jaccard",
    )
    members = join_summary(
        signatures, sets.selectExpr("set_id", "doc_id AS copy_of"), ["set_id"]
    )
    return pairs, members.select("doc_id", "copy_of")


def _summaries(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    return materialize(
        _verify_tiles(
            tiles,
            _summarize_links,
            similarity,
            "set_id binary, root binary, n_links long",
        )
    )


def _find_components(summaries: DataFrame) -> DataFrame:
    return connected_components(summaries.selectExpr("set_id AS a", "root AS b")).toDF(
        "set_id", "component"
    )


def _find_all_links(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    return _summaries(_build_all_tiles(docs, sets, similarity), similarity)


def _find_spanning_links(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return link summaries with the same connected components as ``_find_all_links``.

    Here ``n_links`` only indicates that a set has a link. The blocks of a large group are first paired along a tree,
    which connects most near-duplicates in linear time. Sets left unconnected are then compared with the whole group,
    so every candidate pair is either verified or already connected.
    """
    assignments = _assign_blocks(
        _find_group_members(sets), similarity.sets_per_block, growth=1
    )
    paired_blocks = f"if({_TREE_IS_CHEAPER}, {_TREE_NEIGHBOURS}, {_ALL_BLOCKS})"
    summaries = _summaries(
        _build_tiles(docs, sets, assignments, similarity.n, paired_blocks), similarity
    )
    if (large_group_members := assignments.filter(_TREE_IS_CHEAPER)).isEmpty():
        return summaries
    assignments = materialize(
        _assign_unconnected_blocks(
            large_group_members, _find_components(summaries), similarity.sets_per_block
        )
    )
    return (
        summaries
        if assignments.isEmpty()
        else summaries.union(
            _summaries(_build_tiles(docs, sets, assignments, similarity.n), similarity)
        )
    )


def _assign_clusters(
    docs: DataFrame, similarity: Similarity, find_links: Callable
) -> DataFrame:
    """Return each row's ``doc_id``, ``version`` and ``n_links``, with its cluster representative's key in ``first``."""
    signatures = _compute_signatures(docs, similarity)
    sets = _deduplicate_sets(signatures)
    summaries = find_links(docs, sets, similarity)
    linked_sets = materialize(
        sets.join(
            summaries.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .withColumn("n_links", expr("copies - 1 + coalesce(n_links, 0)"))
        .filter("n_links > 0")
        .join(_find_components(summaries), "set_id", "left")
        .select(
            "set_id",
            "doc_id",
            "version",
            "n_links",
            coalesce("component", "set_id").alias("component"),
        )
    )
    doc_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "version")
    clusters = join_lookup(
        linked_sets,
        linked_sets.groupBy("component").agg(F.min(doc_key).alias("first")),
        ["component"],
    )
    return join_lookup(
        signatures, clusters.select("set_id", "first", "n_links"), ["set_id"]
    ).select(
        "doc_id",
        "version",
        coalesce("first", doc_key).alias("first"),
        zeroifnull("n_links").alias("n_links"),
    )


def cluster_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other rows linked to it) for every row.

    A cluster is a connected component of the links, and its ``class_id`` is its smallest id. Texts are compared in
    full and the threshold is inclusive. Null texts and texts without words are duplicates of each other, as are
    identical rows. ``class_id`` is null only if every id in the cluster is null. Empty input gives empty output.
    """
    clustered = _assign_clusters(docs, similarity, _find_all_links)
    return clustered.select("doc_id", col("first.doc_id").alias("class_id"), "n_links")


def keep_one_per_cluster(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the representative row of each ``cluster_documents`` cluster, with all its columns."""
    is_representative = expr("doc_id <=> first.doc_id AND version = first.version")
    decisions = (
        _assign_clusters(docs, similarity, _find_spanning_links)
        .filter("n_links > 0")
        .withColumn("stays", is_representative)
    )
    return unwrap_rows(
        filter_by_decisions(wrap_rows(docs), decisions, ["doc_id", "version"])
    )

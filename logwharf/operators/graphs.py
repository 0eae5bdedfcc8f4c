"""Connected components of an edge list, using iterative joins checkpointed to the shared folder to truncate lineage."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from logwharf.operators.joins import join_summary
from logwharf.storage.files import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return (
        join_summary(edges, min_nodes, ["low"])
        .select("high", coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    new_edges = join_summary(edges, min_nodes, ["high"]).select(
        new_high.alias("high"), col("smallest").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        stack(lit(2), "high", lit(1), "low", lit(0)).alias("node", "points_down")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("parents"), count("*").alias("degree")
    )
    return degrees.filter((col("parents") > 0) & (col("degree") > 1)).isEmpty()


def _node_indices(node_ids: pa.ChunkedArray, nodes: pa.Array) -> np.ndarray:
    return pc.index_in(node_ids, nodes).to_numpy()


def find_local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest connected node for each node 0 to ``n_nodes`` - 1 of a task-local graph."""
    root = np.arange(n_nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node in a partition directly to its local component's minimum, never increasing the edge count."""
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    root = find_local_components(
        _node_indices(edges["high"], nodes),
        _node_indices(edges["low"], nodes),
        len(nodes),
    )
    yield pa.record_batch({"high": nodes, "low": nodes.take(root)}).filter(
        root != np.arange(len(nodes))
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest connected node) for edges in columns ``a`` and ``b``.

    The smallest node of each component is omitted. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge list never grows, no task
    collects all neighbours of a high-degree node, and long chains converge in logarithmically many iterations.
    Between rounds, edges are repartitioned evenly and path-compressed per partition to reduce the iteration count.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = oriented_edges.filter(col("high") != col("low")).distinct()
    n_edges = edges.count()
    while True:
        partitioned_edges = edges.repartition(
            max(math.ceil(n_edges / edges_per_task), 1), "high", "low"
        )
        edges = materialize(
            partitioned_edges.mapInArrow(_compress_paths, partitioned_edges.schema)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        n_edges = edges.count()
        edges = _small_star(_large_star(edges))

"""Random-walk equations over a weighted edge list, solved by GMRES (Saad and Schultz, 1986).

Each vector is a column of a table with one row per node, and each walk step is a join and a sum. Only inner
products are collected to the driver. Fixed-point iteration needs more steps the more slowly a walk decays; GMRES
needs only a few extra iterations per slowly decaying cycle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from logwharf.operators.joins import join_summary
from logwharf.storage.files import materialize

# Number of walk steps chained in one query plan before the vectors are materialized.
_STEPS_PER_ITERATION = 4
# After this many iterations, GMRES discards the Krylov basis and restarts from the current solution.
_RESTART_AFTER = 60


def _eliminate_self_loops(terms: DataFrame) -> DataFrame:
    """Return an equivalent system with self-loops eliminated by solving each equation for its own node."""
    is_loop = col("source").eqNullSafe(col("node"))
    loops = terms.filter(is_loop).groupBy("node").agg(F.sum("weight").alias("staying"))
    weight = when(is_loop, 0.0).otherwise(
        try_divide("weight", 1 - coalesce("staying", lit(0.0)))
    )
    return join_summary(terms, loops, ["node"]).select(
        "node", "source", coalesce(weight, lit(0.0)).alias("weight")
    )


def _propagate(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each edge's unaggregated contribution: its weight times the ``amount`` at its source."""
    joined_df = join_summary(
        edges, amounts.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    return joined_df.select("node", (col("weight") * col("amount")).alias("amount"))


def _sum_by_node(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("node").agg(F.sum("amount").alias("amount"))


def _with_image(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``image`` = (I - W^k) v, for edge weights W, k = ``_STEPS_PER_ITERATION`` and the last ``basis`` vector v."""
    last_vector = element_at("basis", -1)
    amounts = state.select("node", last_vector.alias("amount"))
    for _ in range(_STEPS_PER_ITERATION):
        amounts = _sum_by_node(_propagate(edges, amounts))
    image = (last_vector - coalesce("amount", lit(0.0))).alias("image")
    return materialize(
        state.join(amounts, "node", "left").select("node", "value", "basis", image)
    )


def _inner_products(state: DataFrame) -> np.ndarray:
    """Return each basis vector's inner product with the last basis vector (row 0) and with ``image`` (row 1)."""
    exploded_df = state.select(
        element_at("basis", -1).alias("last"),
        "image",
        posexplode("basis").alias("no", "part"),
    )
    products = exploded_df.groupBy("no").agg(
        expr("sum(part * last)"), expr("sum(part * image)")
    )
    return np.array(sorted(products.collect()) or [(0, 0.0, 0.0)]).T[1:]


def _linear_combination(coeffs: np.ndarray) -> Column:
    """Return the sum of the leading basis vectors weighted by ``coeffs``."""
    scaled = zip_with(
        F.slice("basis", 1, len(coeffs)),
        lit(coeffs.tolist()),
        lambda x, coeff: x * coeff,
    )
    return aggregate(scaled, lit(0.0), lambda acc, x: acc + x)


def _refine_solution(
    edges: DataFrame, state: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Run one GMRES cycle. Return the updated ``value`` and ``residual`` per node, and whether it converged."""
    solution_norm = state.agg(sqrt(F.sum(expr("value * value")))).first()[0] or 0.0
    state = state.select("node", "value", array("residual").alias("basis"))
    gram = np.zeros((_RESTART_AFTER, _RESTART_AFTER))
    hessenberg = np.zeros((_RESTART_AFTER + 1, _RESTART_AFTER))
    for j in range(_RESTART_AFTER):
        state = _with_image(edges, state)
        basis_size = j + 1
        basis_products, image_products = _inner_products(state)
        gram[j, :basis_size] = gram[:basis_size, j] = basis_products
        if not gram[0, 0]:
            return state.select("node", "value", lit(0.0).alias("residual")), True
        norms = np.sqrt(gram.diagonal()[:basis_size])
        if j:
            # ``hessenberg`` expresses the image of each basis vector in terms of the orthogonal basis.
            matrix = norms[:, None] * hessenberg[:basis_size, :j] / norms[:j]
            rhs = norms * np.eye(basis_size)[0]
            coeffs, _, _, singular_values = np.linalg.lstsq(matrix, rhs, rcond=0)
            # Project onto the left null space to get the residual, so rounding error does not stall convergence.
            null_vector = np.linalg.qr(matrix, "complete").Q[:, -1]
            residual_coeffs = null_vector * (null_vector @ rhs)
            converged = np.linalg.norm(residual_coeffs) / singular_values[
                -1
            ] <= tolerance * max(np.linalg.norm(coeffs), solution_norm)
            if converged or basis_size == _RESTART_AFTER:
                value = col("value") + _linear_combination(coeffs / norms[:j])
                residual = (
                    lit(0.0)
                    if converged
                    else _linear_combination(residual_coeffs / norms)
                )
                return (
                    state.select(
                        "node", value.alias("value"), residual.alias("residual")
                    ),
                    converged,
                )
        projection = (
            np.linalg.solve(
                gram[:basis_size, :basis_size] / np.outer(norms, norms),
                image_products / norms,
            )
            / norms
        )
        hessenberg[: basis_size + 1, j] = [*projection, norms[j]]
        state = state.withColumn(
            "basis",
            array_append(
                "basis", (col("image") - _linear_combination(projection)) / norms[j]
            ),
        )


def solve_walk(
    terms: DataFrame, *, tolerance: float = 1e-14, max_restarts: int = 50
) -> DataFrame:
    """Solve ``value(node) = sum of weight * value(source)`` over ``terms`` (node, source, weight).

    A term with a null source is a constant. Weights must be non-negative, and every walk must decay to zero. Returns
    ``node`` and ``value`` for each node that has a term; nodes unreachable from any constant get exactly 0. Iteration
    stops once the error, estimated from the residual and the smallest singular value, is at most ``tolerance``
    relative to the solution's norm.
    """
    terms = materialize(
        _eliminate_self_loops(
            terms.select("node", "source", col("weight").cast("double"))
        )
    )
    edges = terms.filter("source IS NOT NULL AND weight > 0")
    constants = rhs_terms = terms.selectExpr(
        "node", "if(source IS NULL, weight, 0D) AS amount"
    )
    for _ in range(_STEPS_PER_ITERATION - 1):
        rhs_terms = constants.union(_propagate(edges, _sum_by_node(rhs_terms)))
    state = _sum_by_node(rhs_terms).selectExpr(
        "node", "0D AS value", "amount AS residual"
    )
    for _ in range(max_restarts + 1):
        state, converged = _refine_solution(edges, materialize(state), tolerance)
        if converged:
            return state.selectExpr("node", "greatest(value, 0D) AS value")
    raise ArithmeticError(f"no convergence within {max_restarts} restarts")

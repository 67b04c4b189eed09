"""Solve x = b + A x for a sparse, non-negative A whose powers converge to zero, as in absorbing Markov chains.

The system is built by aggregating events, and its size is measured first. Small systems are solved on the
driver. Large systems are solved with joins: each cycle runs a few fixed-point iterations and takes their best
linear combination (reduced rank extrapolation), which also handles chains with long absorption times.

The residual r = b + A x - x is updated incrementally between cycles. If recomputed from scratch, it would never
fall below the rounding error of a node with millions of links.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, zeroifnull

from funnelmill.scaling.frames import get_shuffle_partitions, union_all
from funnelmill.scaling.hot_keys import estimate_salt_counts
from funnelmill.scaling.lookups import fits_in_memory
from funnelmill.settings import MAX_LOCAL_BYTES
from funnelmill.sources.scratch import materialize

_TOLERANCE = 1e-13
_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 5_000
_MAX_DENSE_NODES = 1_500
_VARIABLE_KEYS = ("node", "system")


def solve(links: DataFrame, constants: DataFrame) -> DataFrame:
    """Solve one or more linear systems that share a coefficient matrix. Both inputs are read more than once.

    ``links`` has columns ``node``, ``neighbour`` and ``weight``; ``constants`` and the result have ``node``,
    ``system`` and ``value``. In each system, a node's value is its constant plus the weighted sum of its
    neighbours' values. Missing rows mean 0, and a node with no path to a constant is exactly 0.
    """
    if fits_in_memory(links, constants):
        edges, rhs = links.toArrow(), constants.toArrow()
        node_chunks = [
            *edges["node"].chunks,
            *edges["neighbour"].chunks,
            *rhs["node"].chunks,
        ]
        nodes = pc.unique(pa.chunked_array(node_chunks, rhs["node"].type))
        systems = pc.unique(rhs["system"])
        result_bytes = len(systems) * nodes.nbytes + len(nodes) * systems.nbytes
        if result_bytes <= MAX_LOCAL_BYTES.of(links.sparkSession):
            return links.sparkSession.createDataFrame(
                _solve_in_memory(edges, rhs, nodes, systems)
            )
    return _solve_with_joins(links, constants)


def _compute_step_sizes(gram: np.ndarray) -> np.ndarray:
    """Compute the weights of the residuals r, Ar, AAr, ... in the update to x, given their Gram matrix.

    Fixed-point iteration weights each by 1. Extrapolated weights are used only if they give a much smaller residual.
    """
    size = len(gram)
    diff = np.eye(size, size - 1) - np.eye(size, size - 1, -1)
    normal_matrix = diff.T @ gram @ diff
    scale = np.sqrt(np.maximum(normal_matrix.diagonal(), np.finfo(float).tiny))
    step_sizes = (
        np.linalg.lstsq(
            normal_matrix / scale / scale[:, None],
            diff.T @ gram[0] / scale,
            rcond=1e-14,
        )[0]
        / scale
    )
    residual = np.eye(size)[0] - diff @ step_sizes
    return (
        np.append(step_sizes, 0) + residual
        if residual @ gram @ residual < gram[-1, -1] / 4
        else np.ones(size)
    )


def _convergence_error() -> ArithmeticError:
    return ArithmeticError(
        f"no convergence after {_MAX_CYCLES * _STEPS_PER_CYCLE} steps"
    )


def _solve_in_memory(
    edges: pa.Table, rhs: pa.Table, nodes: pa.Array, systems: pa.Array
) -> pa.Table:
    row, column = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "neighbour")
    )
    weight = edges["weight"].to_numpy()
    constants = np.zeros((len(nodes), len(systems)))
    indices = (
        pc.index_in(rhs["node"], nodes).to_numpy(),
        pc.index_in(rhs["system"], systems).to_numpy(),
    )
    np.add.at(constants, indices, rhs["value"].to_numpy())

    if len(nodes) <= _MAX_DENSE_NODES:
        matrix = np.zeros((len(nodes), len(nodes)))
        np.add.at(matrix, (row, column), weight)
        values = _solve_by_squaring(matrix, constants)
    else:
        values = np.column_stack(
            [
                _solve_iteratively(
                    lambda x: np.bincount(row, weight * x[column], len(nodes)), b
                )
                for b in constants.T
            ]
        )
    node_idx, system_idx = np.nonzero(values)
    return pa.table(
        {
            "node": nodes.take(node_idx),
            "system": systems.take(system_idx),
            "value": values[node_idx, system_idx],
        }
    )


def _solve_by_squaring(power: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the Neumann series b + Ab + AAb + ... by repeated squaring. There is no subtraction, so zeros stay exact."""
    for _ in range(64):
        if power.sum() < _TOLERANCE**2:
            return values
        values = values + power @ values
        power = power @ power
    raise ArithmeticError("the system has no solution: some walks never end")


def _solve_iteratively(
    matvec: Callable[[np.ndarray], np.ndarray], constants: np.ndarray
) -> np.ndarray:
    """Run the ``_solve_with_joins`` algorithm on NumPy arrays."""
    values = np.zeros_like(constants)
    residual = constants
    for _ in range(_MAX_CYCLES):
        residuals = [residual]
        while len(residuals) < _STEPS_PER_CYCLE:
            residuals.append(matvec(residuals[-1]))
        residual_matrix = np.array(residuals)
        update = (
            _compute_step_sizes(residual_matrix @ residual_matrix.T) @ residual_matrix
        )
        values = values + update
        residual = residual + matvec(update) - update
        if np.linalg.norm(residual) <= _TOLERANCE * np.linalg.norm(values):
            return values
    raise _convergence_error()


def salt_and_partition_links(links: DataFrame) -> tuple[DataFrame, Column]:
    """Partition links by ``neighbour`` and a ``salt`` that distributes high-degree nodes across tasks.

    Also returns the number of salts, as an expression over ``neighbour``.
    """
    salt_count = estimate_salt_counts(links, ["neighbour"])
    salt_count = lit(1) if salt_count is None else salt_count
    salted_links = links.withColumn("salt", pmod(F.hash("node"), salt_count))
    return (
        salted_links.repartition(get_shuffle_partitions(links), "neighbour", "salt"),
        salt_count,
    )


def _solve_with_joins(links: DataFrame, constants: DataFrame) -> DataFrame:
    """Solve with one join and aggregation per step. Links are shuffled once, and state is materialized once per cycle."""
    residual_cols = [f"r{index}" for index in range(_STEPS_PER_CYCLE)]
    # A null-weight self-loop on each node carries earlier vectors forward, so each step reads its input only once.
    nodes = links.select("node").union(constants.select("node")).distinct()
    salted_links, salt_count = salt_and_partition_links(
        materialize(union_all([links, nodes.withColumn("neighbour", col("node"))]))
    )
    salted_links = salted_links.sortWithinPartitions("neighbour", "salt").persist()

    def with_matvec(df: DataFrame, vector_col: str, name: str) -> DataFrame:
        is_passthrough = col("weight").isNull()
        passthrough_aggs = [
            F.sum(when(is_passthrough, col(c)).otherwise(0.0)).alias(c)
            for c in df.drop(*_VARIABLE_KEYS).columns
        ]
        exploded_salt = explode(sequence(lit(0), salt_count - 1))
        replicated_df = df.withColumnRenamed("node", "neighbour").withColumn(
            "salt", exploded_salt
        )
        joined_df = salted_links.join(
            replicated_df.hint("merge"), ["neighbour", "salt"]
        )
        return joined_df.groupBy(*_VARIABLE_KEYS).agg(
            *passthrough_aggs,
            zeroifnull(F.sum(col(vector_col) * col("weight"))).alias(name),
        )

    # The state holds the current solution in ``value`` and its residual in ``r0``.
    state = constants.selectExpr(*_VARIABLE_KEYS, "0D AS value", "value AS r0")
    try:
        for _ in range(_MAX_CYCLES):
            for prev_col, next_col in pairwise(residual_cols):
                state = with_matvec(state, prev_col, next_col)
            state = materialize(state)
            inner_products = [
                f"sum({min(a, b)} * {max(a, b)})"
                for a in residual_cols
                for b in residual_cols
            ]
            squared_norm, *gram = state.selectExpr(
                "sum(value * value)", *inner_products
            ).first()
            if squared_norm is None or gram[0] <= _TOLERANCE**2 * squared_norm:
                return state.drop(*residual_cols)
            step_sizes = _compute_step_sizes(
                np.reshape(gram, (len(residual_cols), len(residual_cols)))
            )
            update = sum(
                col(name) * step_size
                for name, step_size in zip(residual_cols, step_sizes.tolist())
            )
            update_df = with_matvec(
                state.withColumn("jump", update).drop(*residual_cols[1:]),
                "jump",
                "echo",
            )
            state = update_df.selectExpr(
                *_VARIABLE_KEYS, "value + jump AS value", "r0 + echo - jump AS r0"
            )
        raise _convergence_error()
    finally:
        salted_links.unpersist()

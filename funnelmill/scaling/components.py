"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic in the length of the longest path, and the edge count never grows. Each
step computes a minimum per node, with partial aggregation before the shuffle, and joins it back to the
edges. The join is salted across tasks if one node has most of the edges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from funnelmill.scaling.lookups import fits_in_memory, salted_join
from funnelmill.sources.scratch import materialize


def find_connected_components(edges: DataFrame, may_collect: bool = True) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and nulls are ignored.
    With ``may_collect``, the computation finishes on the driver once the graph fits in memory.
    """
    left, right = (col(name) for name in edges.columns)
    edges = edges.where(left != right).select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    while not (may_collect and fits_in_memory(edges)):
        edges = materialize(_small_star(materialize(_large_star(edges))))
        if _is_star_forest(edges):
            return edges
    return _find_components_in_memory(edges)


def _get_min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = salted_join(edges, min_roots, ["root"], spread_by=["node"], how="left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_join(
        edges, _get_min_root_per_node(edges), ["node"], spread_by=["root"]
    )
    return joined_df.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a parent."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, is_leaf)")
    return (
        endpoints.groupBy("name")
        .agg((F.max("is_leaf") & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def _find_components_in_memory(edges: DataFrame) -> DataFrame:
    """Run vectorized union-find with path compression on the driver. ``edges`` must fit in memory."""
    table = edges.toArrow()
    nodes = pc.unique(
        pa.chunked_array(
            [*table["node"].chunks, *table["root"].chunks], table["node"].type
        )
    ).sort()
    endpoints = np.array(
        [pc.index_in(table[column], nodes).to_numpy() for column in ("node", "root")]
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return edges.sparkSession.createDataFrame(
        pa.table({"node": nodes.take(leaves), "root": nodes.take(parent[leaves])})
    )

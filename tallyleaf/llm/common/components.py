"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is one aggregation and one salted join, and never increases the edge count. Neither a
component nor a node's adjacency list has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyleaf.llm.common.frames import (
    MAX_BROADCAST_ROWS,
    SaltedAggregator,
    Materializer,
)


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    oriented = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_stars(materialize(_large_stars(edges))))
    return edges


def update_components(
    roots: DataFrame, new_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Incrementally update a ``connected_components`` result with new, materialized edges.

    Only the roots connected by the new edges take part in the recomputation.
    """
    merged = connected_components(
        map_to_roots(map_to_roots(new_edges, "a", roots), "b", roots), materialize
    )
    return materialize(map_to_roots(roots, "root", merged).union(merged))


def map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, using a skew-tolerant join."""
    lookup = roots.toDF(node_col, "_root")
    if roots.count() <= MAX_BROADCAST_ROWS:
        joined = df.join(F.broadcast(lookup), node_col, "left")
    else:
        by_node = SaltedAggregator(df, [node_col], F.struct(*df.columns))
        joined = by_node.join(by_node.agg().join(lookup, node_col), "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return (
        node_stats.filter((F.col("least") < F.col("node")) & (F.col("n") > 1)).count()
        == 0
    )


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    by_node = SaltedAggregator(_symmetrize_edges(edges), ["node"], "other")
    larger = by_node.join(by_node.agg(least=F.min("other"))).filter(
        F.col("other") > F.col("node")
    )
    return larger.select(
        F.col("other").alias("node"), F.least("node", "least").alias("root")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    by_node = SaltedAggregator(edges, ["node"], "root")
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = by_node.join(by_node.agg(least=F.min("root")))
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()

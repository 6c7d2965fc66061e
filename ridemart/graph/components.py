"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes needs about log n iterations. Each step is a per-node min aggregation
and a join, so the neighbours of a high-degree node can be distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.storage import materialize


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to ``root``, the smallest node in its component.

    Roots have no output row. The non-null ``within`` columns partition edges into separate graphs.
    """
    oriented_edges = edges.selectExpr(
        *within, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(current_edges, within):
        current_edges = materialize(
            _small_star(_large_star(current_edges, within), within)
        )
    return current_edges.withColumnsRenamed({"high": "node", "low": "root"})


def _min_neighbours(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node.

    The result is rebalanced because Spark cannot split a skewed join directly on an aggregate.
    """
    return (
        edges.groupBy("high", *within)
        .agg(F.min("low").alias("least"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, within).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, ["low", *within], "left")
    return joined.selectExpr(*within, "high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, within), ["high", *within])
    updated_edges = joined.selectExpr(
        *within, "if(low = least, high, low) AS high", "least AS low"
    )
    return updated_edges.distinct()


def _is_star_forest(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.selectExpr(*within, "stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node", *within)
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )

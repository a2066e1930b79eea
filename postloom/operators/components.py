"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, the edge count never
grows, and a node's neighbours are only aggregated to their minimum, never collected. The edges of
high-degree nodes are salted across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.storage import ScratchTable


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `node_pairs` is an edge list with two non-null columns. Roots have no output row of their own.
    """
    edges = node_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current = ScratchTable(edges.where("high != low").distinct())
    while not _has_converged(current.rows):
        for step in (_large_star, _small_star):
            previous = current
            current = ScratchTable(step(current.rows))
            previous.release()
    return current.leave_to_scope().toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, ["low"], salt_by="high")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        lookup_join(edges, min_neighbours, ["high"], salt_by="low")
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    is_unconverged = F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).where("unsettled").isEmpty()

"""Assign each row to a duplicate cluster, given edges between distinct contents.

Rows have a unique `row` number, an `id` that may be null or duplicated, and a content `digest`.
Rows with the same digest share one `node`, so exact duplicates are never compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.corpus import Store
from postloom.operators.components import find_connected_components
from postloom.operators.joins import lookup_join


def distinct_nodes(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one `node` per `digest`, with its `first` row, `copies` count and `content_cols`."""
    first_row = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias(
        "first"
    )
    content_aggs = (F.any_value(column).alias(column) for column in content_cols)
    nodes = df.groupBy("digest").agg(
        first_row, F.count("*").alias("copies"), *content_aggs
    )
    return nodes.withColumn("node", F.col("first.row"))


def with_connected_components(
    df: DataFrame, nodes: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Join node columns onto `df` and add `component_id` and `leads`.

    `component_id` is the smallest id in the row's connected component. `leads` flags exactly one
    row with that id as the representative. A row without a node forms its own component.
    """
    components = nodes.join(find_connected_components(edges), "node", "left")
    components = store(components.withColumn("root", F.coalesce("root", "node")))
    leaders = components.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("n")
    )
    nodes_with_leader = lookup_join(
        components, store(leaders.where("n > 1").drop("n")), ["root"], salt_by="node"
    )
    return (
        lookup_join(df, nodes_with_leader, ["digest"], salt_by="row")
        .withColumn("component_id", F.coalesce("leader.id", "first.id", "id"))
        .withColumn(
            "leads", F.coalesce("leader.row", "first.row", "row") == F.col("row")
        )
        .drop("node", "root", "first", "leader")
    )

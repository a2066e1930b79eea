"""Compare bucket members pairwise within tasks, without materializing the pairs.

A bucket within the weight limit is a single *tile*: one task compares all of its members. A skewed
bucket is split into blocks, and each pair of blocks is a tile, which bounds the load per task while
still comparing every pair once. Members may be marked `settled` if they need not be compared with
each other; the cost of a skewed bucket is then its size times the number of unsettled members.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import repartition_by_keys


def find_skewed_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the buckets of `members` (`bucket`, `weight`, `settled`) above `block_weight`."""
    return (
        members.groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.expr("sum(IF(settled, weight, 0)) AS settled"),
        )
        .where(F.col("total") > block_weight)
        .selectExpr(
            "bucket",
            f"ceil((total - settled) / {block_weight}) AS open_blocks",
            f"ceil(settled / {block_weight}) AS settled_blocks",
        )
    )


def assign_tiles(members: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Replicate each member, identified by `node`, once for each `tile` it belongs to.

    A tile compares its `left` members with its `right` members. In a single-block tile, every
    member is on both sides.
    """
    block_expr = """
        CASE WHEN open_blocks IS NULL THEN 0
             WHEN settled THEN open_blocks + pmod(xxhash64(node), settled_blocks)
             ELSE pmod(xxhash64(node), open_blocks) END"""
    num_partners = "coalesce(open_blocks + IF(settled, 0, settled_blocks), 1)"
    return (
        lookup_join(members, skewed_buckets, ["bucket"], salt_by="node")
        .where(f"{num_partners} > 0")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(sequence(0, {num_partners} - 1)) AS partner",
        )
        .selectExpr(
            *members.columns,
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "block <= partner AS `left`",
            "block >= partner AS `right`",
        )
        .drop("bucket", "weight", "settled")
    )


def map_tiles(
    tiled_members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply `compare` to the rows of each tile, sorted by `node`."""

    def sort_and_compare(tile: pa.Table) -> pa.Table:
        return compare(tile.sort_by("node"))

    return (
        repartition_by_keys(tiled_members, "tile")
        .groupBy("tile")
        .applyInArrow(sort_and_compare, from_arrow_schema(schema))
    )

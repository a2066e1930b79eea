"""Running totals, ranks and medians for groups of any size.

A plain window processes each group in a single task. These functions instead split a group into
ordered blocks, aggregate each block independently, and then add the totals of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.storage import materialize

ROW_BLOCK_BITS = 14
BLOCKS_PER_LOG_UNIT = 50


def with_running_total(
    df: DataFrame,
    amount_col: str,
    output_col: str,
    group: Sequence[str],
    block_levels: Sequence[Sequence[str]],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`: the cumulative sum of `amount_col` per group, including the current row.

    `block_levels` lists the block columns of each level, from coarsest to finest. Rows are ordered
    by those columns and then by `order`. The amount, group and block columns must not be null.
    """
    block_keys = [*group, *(column for level in block_levels for column in level)]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = df.withColumn(output_col, F.sum(amount_col).over(running_window))
    if not block_levels:
        return local_totals
    block_sums = df.groupBy(*block_keys).agg(F.sum(amount_col).alias(amount_col))
    if len(block_levels) > 1:
        block_sums = materialize(block_sums)
    prefix_sums = with_running_total(
        block_sums,
        amount_col,
        output_col,
        group,
        block_levels[:-1],
        order=block_levels[-1],
    )
    offsets = prefix_sums.selectExpr(
        *block_keys, f"{output_col} - {amount_col} AS before_block"
    )
    # The window already partitioned and sorted the rows by block, so a sort-merge join does not
    # reshuffle them.
    return (
        local_totals.join(offsets.hint("merge"), block_keys)
        .withColumn(output_col, F.expr(f"{output_col} + before_block"))
        .drop("before_block")
    )


def with_running_sheet_total(
    df: DataFrame,
    amount_col: str,
    output_col: str,
    group: Sequence[str],
    sheet: Sequence[str],
) -> DataFrame:
    """Apply `with_running_total` in delivery order: by the `sheet` columns, then by `row_no`.

    Row numbers are unique within a sheet, so their high bits define blocks of bounded size: at most
    2 ** ROW_BLOCK_BITS rows per `page`, and the same number of pages per `volume`.
    """
    block_cols = {
        "volume": F.shiftright("row_no", 2 * ROW_BLOCK_BITS),
        "page": F.shiftright("row_no", ROW_BLOCK_BITS),
    }
    block_levels = [[*sheet, "volume"], ["page"]]
    result = with_running_total(
        df.withColumns(block_cols),
        amount_col,
        output_col,
        group,
        block_levels,
        ["row_no"],
    )
    return result.drop(*block_cols)


def with_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by `order`, of any type, and add the partition ID as `block`.

    Range boundaries are sampled, so the result is materialized to keep the blocks consistent across
    consumers and task retries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_rank(
    df: DataFrame, output_col: str, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `output_col`: the 1-based row number within each group."""
    partitioned = with_range_blocks(df, [*group, *order]).withColumn("one", F.lit(1))
    return with_running_total(
        partitioned, "one", output_col, group, [["block"]], order
    ).drop("block", "one")


def lower_median(
    counts: DataFrame, value_col: str, output_col: str, group: Sequence[str]
) -> DataFrame:
    """Compute each group's exact lower median from a frequency table of `value_col` and `count`.

    Values must be non-negative. A log-scale histogram locates the block that contains the median,
    and only that block is sorted.
    """
    counts = counts.withColumn(
        "block", F.floor(F.log1p(value_col) * BLOCKS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*group)
    position_cols = {
        "before_block": F.sum("count").over(group_window.orderBy("block"))
        - F.col("count"),
        "middle": F.shiftright(F.sum("count").over(group_window) + 1, 1),
    }
    median_blocks = (
        counts.groupBy(*group, "block")
        .agg(F.sum("count").alias("count"))
        .withColumns(position_cols)
        .where("before_block < middle AND middle <= before_block + count")
        .drop("count")
    )
    block_window = Window.partitionBy(*group, "block").orderBy(value_col)
    return (
        counts.join(median_blocks, [*group, "block"])
        .withColumn("through", F.sum("count").over(block_window))
        .where("before_block + through >= middle")
        .groupBy(*group)
        .agg(F.min(value_col).alias(output_col))
    )

"""Number each invoice's charges, splitting large invoices across tasks to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.invoice_blocks import (
    InvoiceBlocks,
    invoice_sort_key,
    line_order,
)
from postloom.operators.joins import lookup_join

INVOICE_AGGREGATE_COLUMNS = ("first_customer", "charge_rows", "residual")


def number_lines(charges: DataFrame, blocks: InvoiceBlocks) -> DataFrame:
    """Add `line_no` and the `INVOICE_AGGREGATE_COLUMNS` to charges that have a `net` column.

    One window partitioned by invoice and block numbers all charges; an unsplit invoice is a single
    block. If `blocks` groups all deliveries of an invoice together, only the latest is kept.
    Charges already assigned to blocks must have `block`, and `is_cut` set where it is not null.
    """
    if blocks.cuts is None:
        numbered = _number_charges(charges, blocks.keys)
    else:
        if "block" in charges.columns:
            assigned = charges.drop("is_cut")
            split_charges = charges.where("is_cut")
        else:
            assigned = blocks.assign(charges)
            split_charges = blocks.assign(charges, "inner")
        numbered = _combine_block_aggregates(
            _number_charges(assigned, [*blocks.keys, "block"]),
            split_charges,
            blocks.keys,
        )
    return numbered.withColumn("line_no", F.expr("int(rows_before + 1)")).drop(
        "rows_before"
    )


def repartition_for_numbering(
    df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Repartition by the numbering window's keys, so that the window needs no further shuffle.

    `feed` is excluded: Spark drops constant columns from a window's keys and would shuffle again.
    """
    return df.repartition(*(name for name in partition_keys if name != "feed"))


def _number_charges(charges: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add group offsets, treating each charge as a one-row partial aggregate.

    The sort key is built after the shuffle.
    """
    partials = repartition_for_numbering(charges, partition_keys).withColumns(
        {
            "line_order": line_order(),
            "part_rows": F.lit(1),
            "part_residual": F.expr("billed_net - net"),
        }
    )
    return _with_group_offsets(partials, partition_keys, "line_order").drop(
        "line_order"
    )


def _combine_block_aggregates(
    numbered: DataFrame, split_charges: DataFrame, invoice_keys: Sequence[str]
) -> DataFrame:
    """Convert the block-level offsets and aggregates of split invoices to invoice-level ones.

    The block aggregation reuses the shuffle that summed the charges, so nothing is materialized or
    rescanned. The broadcast table has one row per block, and the number of splits is bounded.
    """
    block_keys = [*invoice_sort_key(split_charges), "block"]
    partials = split_charges.groupBy(*block_keys).agg(
        F.count("*").alias("part_rows"),
        F.expr("sum(billed_net - net) AS part_residual"),
        F.min_by("customer_no", line_order()).alias("customer_no"),
    )
    invoice_stats = F.struct("rows_before", *INVOICE_AGGREGATE_COLUMNS).alias("whole")
    offsets = _with_group_offsets(partials, invoice_keys, "block").select(
        *block_keys, invoice_stats
    )
    aggregates = {
        name: F.coalesce(f"whole.{name}", name) for name in INVOICE_AGGREGATE_COLUMNS
    }
    aggregates["rows_before"] = F.expr("rows_before + coalesce(whole.rows_before, 0)")
    return (
        lookup_join(numbered, F.broadcast(offsets), block_keys)
        .where("block IS NULL OR whole IS NOT NULL")
        .withColumns(aggregates)
        .drop("block", "whole")
    )


def _with_group_offsets(
    partials: DataFrame, partition_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add each partial aggregate's row offset within its group, and the group-level aggregates.

    A group that spans several snapshots is first filtered to the latest one.
    """
    group_window = Window.partitionBy(*partition_keys)
    if "snapshot" not in partition_keys:
        partials = partials.withColumn("last", F.max("snapshot").over(group_window))
        partials = partials.where("snapshot = last").drop("last")
    ordered_window = group_window.orderBy(order_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partials.withColumns(
        {
            "rows_before": F.sum("part_rows").over(running_window) - F.col("part_rows"),
            "first_customer": F.first("customer_no").over(full_window),
            "charge_rows": F.sum("part_rows").over(full_window),
            "residual": F.sum("part_residual").over(full_window),
        }
    ).drop("part_rows", "part_residual")

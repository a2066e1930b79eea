"""Incrementally update ledger units and their billed totals as voucher rows and lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON, in_feed
from postloom.functions.amounts import total, totals
from postloom.operators.snapshots import list_snapshot_names
from postloom.sinks.keyed_table import KeyedTable
from postloom.streaming.batches import process_available_batches, upsert_stream_to_table


def maintain_cost_center_map(voucher_df: DataFrame, output_dir: str) -> DataFrame:
    """Maintain `cost_centers` with the first voucher row from each key's latest snapshot."""
    precedence = F.struct("snapshot", F.bitwise_not("row_no"))
    latest_df = (
        voucher_df.groupBy("cost_center_key")
        .agg(
            F.max_by(F.struct("unit_no", "snapshot", "row_no"), precedence).alias(
                "winner"
            )
        )
        .select("cost_center_key", "winner.*")
    )
    return upsert_stream_to_table(
        latest_df, ["cost_center_key"], output_dir, "cost_centers"
    )


def maintain_unit_spend(
    lines_df: DataFrame, voucher_df: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain `unit_spend` with billed totals per snapshot and unit. The unit is null until known.

    Both streams update one small state row per cost centre, so lines are never buffered waiting for
    their voucher row. When that row arrives, the cost centre's total is reassigned to its unit.
    """
    spark = lines_df.sparkSession
    group_keys = ["snapshot", "cost_center_key"]
    events_df = lines_df.select(*group_keys, "feed", "billed_net").unionByName(
        voucher_df.select(*group_keys, "row_no", "unit_no"), allowMissingColumns=True
    )
    totals_df = events_df.groupBy(*group_keys).agg(
        F.min_by("unit_no", "row_no").alias("unit_no"),
        F.count("feed").alias("line_count"),
        total("billed_net", where=in_feed(LEASE)).alias("lease_net"),
        total("billed_net", where=in_feed(PASS_ON)).alias("pass_on_net"),
    )
    cost_center_spend = KeyedTable(
        spark, f"{output_dir}/cost_center_spend", totals_df.schema, group_keys
    )
    unit_spend = KeyedTable(
        spark,
        f"{output_dir}/unit_spend",
        _aggregate_by_unit(totals_df).schema,
        ["snapshot"],
    )

    def update_unit_spend(batch_df: DataFrame, _: str) -> None:
        affected_snapshots = list_snapshot_names(cost_center_spend.upsert(batch_df))
        unit_spend.upsert(
            _aggregate_by_unit(cost_center_spend.read_snapshots(affected_snapshots))
        )

    process_available_batches(totals_df, output_dir, update_unit_spend)
    return unit_spend.read()


def _aggregate_by_unit(cost_centers: DataFrame) -> DataFrame:
    return (
        cost_centers.where("line_count > 0")
        .groupBy("snapshot", "unit_no")
        .agg(
            F.sum("line_count").alias("line_count"), *totals("lease_net", "pass_on_net")
        )
    )

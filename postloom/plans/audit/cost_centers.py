"""Audit cost centres whose amounts go unposted or may be posted to the wrong unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON, in_feed
from postloom.functions.amounts import coalesce_zero, totals
from postloom.operators.charges import summarize_lines
from postloom.operators.cost_centers import attach_unit, propose_units
from postloom.operators.joins import lookup_join
from postloom.sources.tables import InputTables
from postloom.storage import materialize

COST_CENTER_KEY = ("snapshot", "cost_center_key")


def unmatched_cost_centers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the billed cost centres that have no ledger unit, with the affected amounts."""
    tables = InputTables(spark, input_dir)
    lines = tables.all_lines()
    invoice_totals = lines.groupBy(*COST_CENTER_KEY, "feed", "invoice_no").agg(
        F.count_if(in_feed(LEASE)).alias("lease_lines"),
        F.count_if(in_feed(PASS_ON)).alias("pass_on_lines"),
        *totals("billed_net"),
    )
    billed_totals = invoice_totals.groupBy(*COST_CENTER_KEY).agg(
        F.sum("lease_lines").alias("lease_lines"),
        F.sum("pass_on_lines").alias("pass_on_lines"),
        F.count("invoice_no").alias("invoice_count"),
        *totals("billed_net"),
    )
    reason = F.when(F.isnull("row_no"), "not_in_voucher").otherwise("blank_unit")
    return (
        lookup_join(billed_totals, tables.cost_centers(), COST_CENTER_KEY)
        .where("unit_no IS NULL")
        .select(
            *COST_CENTER_KEY,
            reason.alias("reason"),
            *billed_totals.columns[len(COST_CENTER_KEY) :],
        )
    )


def voucher_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cost centres with conflicting voucher rows, whose unit therefore depends on row order."""
    tables = InputTables(spark, input_dir)
    voucher = tables.voucher()
    unit_counts = voucher.groupBy(*COST_CENTER_KEY, "unit_no").agg(
        F.count("*").alias("votes"), F.min("row_no").alias("row_no")
    )
    majority_sort_key = F.when(
        F.isnotnull("unit_no"), F.struct(-F.col("votes"), "unit_no")
    )
    cost_centers = unit_counts.groupBy(*COST_CENTER_KEY).agg(
        F.sum("votes").alias("voucher_rows"),
        F.count("*").alias("distinct_units"),
        F.min_by("unit_no", "row_no").alias("unit_no"),
        F.min(majority_sort_key)["unit_no"].alias("majority_unit"),
    )
    billed_totals = (
        tables.all_lines().groupBy(*COST_CENTER_KEY).agg(*totals("billed_net"))
    )
    conflicts = lookup_join(
        cost_centers.where("distinct_units > 1"), billed_totals, COST_CENTER_KEY
    )
    return conflicts.withColumn("billed_net", coalesce_zero("billed_net"))


def missing_unit_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose a unit for each line without one, from the latest voucher that contains its key."""
    tables = InputTables(spark, input_dir)
    keyed_lines = tables.all_lines().where("cost_center_key IS NOT NULL")
    summary = summarize_lines(keyed_lines)
    unmatched_lines = materialize(
        attach_unit(keyed_lines, tables.cost_centers(), summary)
        .where("unit_no IS NULL")
        .select("snapshot", "feed", "row_no", "cost_center_key", "billed_net")
    )
    return propose_units(unmatched_lines, tables.voucher(), summary)

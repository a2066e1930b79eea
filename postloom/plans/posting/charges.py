"""Intermediate stages between invoice lines and postings, exposed for detailed analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON, Feed
from postloom.functions.periods import billing_month
from postloom.operators.charges import (
    sum_charges_by_account,
    flag_prepaid,
    enrich_lines,
    sum_lines,
)
from postloom.operators.cost_centers import attach_unit
from postloom.operators.postings import build_numbered_charges, compute_residuals
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sources.tables import InputTables

INVOICE_UNIT_KEY = ("snapshot", "invoice_no", "unit_no")


def lines_with_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich every line of both feeds with its ledger unit, billing month and `prepaid` flag.

    No lines are filtered out, which makes this the base table for ad hoc analysis.
    """
    return enrich_lines(InputTables(spark, input_dir).books()).select(
        "snapshot",
        "feed",
        "row_no",
        *LEASE.sheet.names,
        "unit_no",
        billing_month(F.col("period")).alias("billing_month"),
        "prepaid",
    )


def lease_by_charge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum billed lease amounts per invoice, unit and charge code, separating prepaid charges."""
    tables = InputTables(spark, input_dir)
    lines = flag_prepaid(tables.lines(LEASE), tables.listing())
    return sum_lines(
        attach_unit(lines, tables.cost_centers()),
        keys=[*INVOICE_UNIT_KEY, "charge_code", "prepaid", "vat_code", "customer_no"],
        amounts=["billed_net", "vat", "billed_gross"],
    )


def pass_on_by_charge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum billed pass-on amounts per invoice, unit and charge code, with or without a vehicle."""
    return _sum_pass_on_lines(InputTables(spark, input_dir), "charge_code")


def pass_on_by_vehicle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum billed pass-on amounts per invoice, unit, charge code and vehicle (which postings omit)."""
    return _sum_pass_on_lines(InputTables(spark, input_dir), "charge_code", "vehicle")


def lease_by_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the billed amounts for each lease posting line, with account names and customer."""
    return _billed_per_posting_line(InputTables(spark, input_dir), LEASE)


def pass_on_by_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the billed amounts for each pass-on posting line, with account names and customer."""
    return _billed_per_posting_line(InputTables(spark, input_dir), PASS_ON)


def invoice_residuals(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """List every posted invoice with its billed net, its recomputed net and their difference."""
    return compute_residuals(
        sum_charges_by_account(InputTables(spark, input_dir).books()), rules
    )


def _sum_pass_on_lines(tables: InputTables, *extra_keys: str) -> DataFrame:
    return sum_lines(
        attach_unit(tables.lines(PASS_ON), tables.cost_centers()),
        keys=[*INVOICE_UNIT_KEY, "customer_no", *extra_keys, "vat_code"],
        amounts=["billed_net", "vat"],
    )


def _billed_per_posting_line(tables: InputTables, feed: Feed) -> DataFrame:
    charges = build_numbered_charges(tables.books([feed]))
    line_keys = ["snapshot", "invoice_no", "line_no"]
    return charges.select(*line_keys, *feed.line_order, "billed_net", "vat")

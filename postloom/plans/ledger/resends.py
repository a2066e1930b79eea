"""Handle invoices resent by the supplier: ledger upserts, diffs and correction postings."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.books import Books
from postloom.functions.amounts import total, totals
from postloom.operators.joins import lookup_join
from postloom.operators.postings import REPORT_COLUMNS, ledger, post
from postloom.operators.snapshots import (
    DELIVERY_KEY,
    INVOICE_KEY,
    align_with_previous_delivery,
    find_resent_rows,
    list_snapshot_names,
)
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import LEASE_SHEET, POSTINGS_SCHEMA
from postloom.sinks.keyed_table import KeyedTable
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder, scratch_scope

# Columns compared when diffing lines. Lease-only columns are null for pass-on lines.
LINE_CONTENT_COLUMNS = [name for name in LEASE_SHEET.names if name != "invoice_no"]
CODING_COLUMNS = ("segment", "account", "unit_no", "process", "tax_code")
# An invoice can be resent in any snapshot, so the ledger is stored as a single section. Its loads
# are large, and this many may accumulate before compaction.
LOADS_PER_COMPACTION = 36


def postings_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    snapshots: Sequence[str] | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert workbooks into the stored ledger, replacing the earlier postings of resent invoices.

    Applies `snapshots` (by default, all listed snapshots not yet applied) in name order, split into
    `loads` batches, and returns the whole ledger. It is safe to apply a workbook twice or out of
    order.
    """
    books = InputTables(spark, input_dir).books()
    table = open_ledger_table(spark, resolve_output_folder(spark, output_dir, "ledger"))
    if snapshots is None:
        applied = table.sources()
        snapshots = [
            name for name in list_snapshot_names(books.listing) if name not in applied
        ]
    for batch in batched(sorted(snapshots), max(math.ceil(len(snapshots) / loads), 1)):
        with scratch_scope():
            _upsert_invoices(table, books, batch, rules)
    return table.read()


def open_ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ledger table that `postings_upsert` maintains in `folder`."""
    return KeyedTable(
        spark, folder, POSTINGS_SCHEMA, INVOICE_KEY, "line_no", LOADS_PER_COMPACTION
    )


def resent_invoice_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each resend's unchanged, added and removed lines to tell duplicates from corrections."""
    diff_keys = [*DELIVERY_KEY, "previous_snapshot"]
    return (
        align_with_previous_delivery(InputTables(spark, input_dir).all_lines())
        .groupBy(*diff_keys, *LINE_CONTENT_COLUMNS)
        .agg(
            F.expr("count_if(sign > 0) AS now"),
            F.expr("count_if(sign < 0) AS before"),
            total(F.expr("billed_net * sign")).alias("net_change"),
        )
        .groupBy(*diff_keys)
        .agg(
            F.expr("sum(least(now, before)) AS unchanged_lines"),
            F.expr("sum(greatest(now - before, 0)) AS added_lines"),
            F.expr("sum(greatest(before - now, 0)) AS removed_lines"),
            *totals("net_change"),
            F.expr("bool_and(now = before) AS identical"),
        )
    )


def correction_postings(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the entries that adjust an invoice's previous postings to match its resend.

    Postings are computed only for invoices that were delivered more than once.
    """
    books = InputTables(spark, input_dir).books()
    postings = post(
        replace(books, lines=materialize(find_resent_rows(books.lines))), rules
    )
    versions = materialize(
        postings.select(*DELIVERY_KEY, "line_no", *CODING_COLUMNS, "net", "vat")
    )
    return (
        align_with_previous_delivery(versions, "line_no")
        .groupBy(*DELIVERY_KEY, *CODING_COLUMNS, "previous_snapshot")
        .agg(
            total(F.expr("net * sign")).alias("net_change"),
            total(F.expr("vat * sign")).alias("vat_change"),
        )
        .where("net_change != 0 OR vat_change != 0")
    )


def _upsert_invoices(
    table: KeyedTable, books: Books, names: Sequence[str], rules: PostingRules
) -> None:
    """Upsert the named workbooks' invoices, skipping any that have a newer stored version."""
    incoming = ledger(books.only(names), rules).drop(*REPORT_COLUMNS)
    read_version = table.version()
    # An invoice's stored snapshot never decreases, so this filter cannot return a superseded version.
    newer_invoices = table.read(
        (F.col("line_no") == 1) & (F.col("snapshot") > min(names))
    )
    if not newer_invoices.isEmpty():
        stored_versions = newer_invoices.selectExpr(*INVOICE_KEY, "snapshot AS stored")
        joined = lookup_join(
            materialize(incoming), stored_versions, INVOICE_KEY, salt_by="line_no"
        )
        incoming = joined.where("stored IS NULL OR stored <= snapshot").drop("stored")
    table.upsert(incoming, sources=names, read_at=read_version)

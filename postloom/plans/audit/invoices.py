"""Invoice-level audits that reconcile billed amounts with postings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON, in_feed
from postloom.functions.amounts import is_large_residual, coalesce_zero, total, totals
from postloom.functions.labels import balancing_segment
from postloom.operators.accounts import with_account_keys
from postloom.operators.charges import (
    sum_charges_by_account,
    charge_key,
    coded_lines,
    cut_invoices,
    enrich_lines,
    get_rejected_lines,
    sum_by_code,
    sum_charges,
    summarize_lines,
    with_rejection_reason,
)
from postloom.operators.code_classes import merge_equivalent_codes
from postloom.operators.invoice_blocks import line_order
from postloom.operators.joins import lookup_join
from postloom.operators.numbering import number_lines
from postloom.operators.postings import compute_residuals, with_net
from postloom.operators.screening import prefilter_reject_candidates
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder

INVOICE_KEY = ("snapshot", "feed", "invoice_no")
LINE_KEY = ("snapshot", "feed", "row_no", "invoice_no")


def rejected_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines excluded from posting, each with its first rejection reason.

    Publishes them with all source columns to the `rejected` table for correction.
    """
    books = InputTables(spark, input_dir).books()
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "rejected_lines")
    ) as edition:
        books, summary = prefilter_reject_candidates(books)
        lines = edition.write(
            "rejected", get_rejected_lines(enrich_lines(books, summary), books.mapping)
        )
    return lines.select(*LINE_KEY, "cost_center_key", "billed_net", "vat", "reason")


def large_residuals(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices whose rounding residual is large enough to indicate wrong or missing VAT."""
    invoices = compute_residuals(
        sum_charges_by_account(InputTables(spark, input_dir).books()), rules
    )
    return invoices.where(is_large_residual("residual", rules))


def invoice_reconciliation(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each invoice's billed net with its posted and rejected amounts.

    `excess_net` is the amount posted more than once because a code matches multiple mapping rows.
    """
    books = InputTables(spark, input_dir).books()
    lines, mapping = merge_equivalent_codes(books.lines, books.mapping)
    enriched_lines = enrich_lines(
        replace(books, lines=lines, mapping=mapping), in_lots=True
    )
    code_totals = materialize(
        with_rejection_reason(sum_by_code(enriched_lines), mapping).drop("row_no")
    )
    billed_totals = code_totals.groupBy(*INVOICE_KEY).agg(
        F.sum("line_count").alias("line_count"),
        total("billed_net").alias("billed_net"),
        F.expr("sum(IF(reason IS NULL, 0, line_count)) AS rejected_count"),
        total("billed_net", where=F.isnotnull("reason")).alias("rejected_net"),
    )
    posted_totals = compute_residuals(
        sum_charges(coded_lines(code_totals, mapping)), rules
    ).selectExpr(
        *INVOICE_KEY,
        "charge_rows + 1 AS posting_rows",
        "posted_net + residual AS posted_net",
    )
    status = (
        F.when(F.col("posting_rows") == 0, "not_posted")
        .when(F.col("rejected_count") > 0, "partial")
        .otherwise("complete")
    )
    return (
        billed_totals.join(posted_totals, list(INVOICE_KEY), "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("posting_rows", "posted_net")}
        )
        .withColumn("excess_net", F.expr("posted_net + rejected_net - billed_net"))
        .withColumn("status", status)
    )


def posting_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each invoice line to its posting lines, with `times` counting how often it is included.

    Regular invoices are ranked with a single window. In a large invoice, all lines may belong to
    one charge, so its charges are numbered first and joined back to the lines.
    """
    books = InputTables(spark, input_dir).books()
    summary = summarize_lines(books.lines)
    blocks = cut_invoices(books, summary)
    mapping_cols = ["feed", "charge_code", "account_key", "account"]
    mapping_counts = (
        with_account_keys(books.mapping)
        .groupBy(*mapping_cols)
        .agg(F.count("*").alias("times"))
    )
    mapped_lines = coded_lines(enrich_lines(books, summary), mapping_counts)
    key_cols = charge_key(mapped_lines)
    lines = mapped_lines.select(
        *key_cols, "account", "row_no", "vehicle", "billed_net", "vat", "times"
    )

    rank = F.dense_rank().over(Window.partitionBy(*blocks.keys).orderBy(line_order()))
    if blocks.cuts is None:
        numbered_lines = lines.withColumn("line_no", rank)
    else:
        lines = materialize(lines)
        large_invoice_lines = lookup_join(lines, blocks.cuts, blocks.keys, "left_semi")
        charges = number_lines(
            with_net(sum_charges(large_invoice_lines)), blocks
        ).select(*key_cols, "line_no")
        numbered_lines = (
            lookup_join(lines, blocks.cuts, blocks.keys, "left_anti")
            .withColumn("line_no", rank)
            .unionByName(
                lookup_join(large_invoice_lines, charges, key_cols, salt_by="row_no")
            )
        )
    return numbered_lines.selectExpr(
        *LINE_KEY,
        "line_no",
        "CAST(account AS string) AS account",
        "unit_no",
        "vehicle",
        "billed_net",
        "times",
    )


def mixed_segment_invoices(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices where the first line's segment is wrong for the customers on other lines."""
    charges = with_net(
        sum_charges_by_account(InputTables(spark, input_dir).books()), rules
    )
    customer_totals = (
        charges.groupBy(*INVOICE_KEY, "customer_no")
        .agg(
            F.count("*").alias("rows"),
            *totals("net", "vat"),
            F.min(line_order()).alias("first"),
        )
        .withColumn("own_segment", balancing_segment(F.col("customer_no"), rules))
    )
    invoice_segment = F.min_by("own_segment", "first")
    is_separate = F.col("own_segment") == rules.separate_segment

    def sum_misplaced(col_name: str) -> Column:
        is_posted_separately = invoice_segment == rules.separate_segment
        other_segment_total = F.when(
            is_posted_separately, total(col_name, where=~is_separate)
        )
        return other_segment_total.otherwise(total(col_name, where=is_separate))

    invoices = customer_totals.groupBy(*INVOICE_KEY).agg(
        invoice_segment.alias("segment"),
        F.count("*").alias("customer_count"),
        F.sum("rows").alias("charge_rows"),
        sum_misplaced("rows").cast("bigint").alias("misplaced_rows"),
        sum_misplaced("net").alias("misplaced_net"),
        sum_misplaced("vat").alias("misplaced_vat"),
    )
    return invoices.where("misplaced_rows > 0")


def invoice_number_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invoice numbers that appear in both feeds and are therefore ambiguous as a key."""
    count_cols = ["lease_lines", "pass_on_lines"]
    amount_cols = ["lease_net", "pass_on_net"]
    lines = InputTables(spark, input_dir).all_lines().where("invoice_no IS NOT NULL")
    partial_totals = lines.groupBy("invoice_no", "snapshot", "customer_no").agg(
        F.count_if(in_feed(LEASE)).alias("lease_lines"),
        F.count_if(in_feed(PASS_ON)).alias("pass_on_lines"),
        total("billed_net", where=in_feed(LEASE)).alias("lease_net"),
        total("billed_net", where=in_feed(PASS_ON)).alias("pass_on_net"),
    )
    # Aggregate each invoice number by snapshot and by customer (null snapshot) in one pass.
    grouping_sets = [["invoice_no", "snapshot"], ["invoice_no", "customer_no"]]
    subtotals = partial_totals.groupingSets(
        grouping_sets, "invoice_no", "snapshot", "customer_no"
    ).agg(*[F.sum(name).alias(name) for name in count_cols + amount_cols])
    is_snapshot_total = F.isnotnull("snapshot")
    in_both_feeds = F.expr("lease_lines > 0 AND pass_on_lines > 0")
    invoice_totals = subtotals.groupBy("invoice_no").agg(
        *[
            F.sum(F.when(is_snapshot_total, F.col(name))).alias(name)
            for name in count_cols + amount_cols
        ],
        F.count_if(is_snapshot_total & in_both_feeds).alias("shared_snapshots"),
        F.bool_or(F.isnotnull("customer_no") & in_both_feeds).alias("shared_customer"),
    )
    return invoice_totals.where(in_both_feeds)

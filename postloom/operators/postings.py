"""Convert aggregated charges into numbered postings that sum to each invoice's billed net."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.books import Books, invoice_key_columns
from postloom.functions.amounts import (
    gross_amount,
    is_large_residual,
    net_from_vat,
    tax_code,
    total,
)
from postloom.functions.labels import balancing_segment, line_comment, rounding_comment
from postloom.functions.periods import accrual_fields
from postloom.operators.accounts import attach_accounts, with_account_keys
from postloom.operators.charges import (
    coded_lines,
    cut_invoices,
    enrich_lines,
    sum_charges,
    summarize_lines,
)
from postloom.operators.heavy_keys import KeySample
from postloom.operators.invoice_blocks import InvoiceBlocks, line_order
from postloom.operators.joins import SALT_BUCKET_COLUMN, lookup_join
from postloom.operators.narrowing import reorder_columns_for_compression
from postloom.operators.numbering import repartition_for_numbering, number_lines
from postloom.operators.partitioning import coalesce_if_small
from postloom.rules import DEFAULT_RULES, PostingRules

# Output columns of a posting, following the invoice key columns.
POSTING_COLUMNS = (
    "line_no",
    "segment",
    "account",
    "unit_no",
    "process",
    "comment",
    "net",
    "vat",
    "gross",
    "tax_code",
    "accrual_start",
    "accrual_periods",
)
# Additional posting columns required by reports.
REPORT_COLUMNS = ("run_date", "customer_no", "first_customer", "is_rounding")


def with_net(charges: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Add `net`, the net amount to post for each charge."""
    net = net_from_vat(F.col("billed_net"), F.col("vat"), F.col("vat_code"), rules)
    return charges.withColumn("net", net)


def compute_residuals(
    charges: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each invoice's totals, and the amount, segment and unit of its rounding line."""
    invoice_keys = invoice_key_columns(charges)
    return (
        with_net(charges, rules)
        .withColumn("line_order", line_order())
        .groupBy(*invoice_keys)
        .agg(
            F.min_by(F.struct("customer_no", "unit_no"), "line_order").alias("first"),
            F.count("*").alias("charge_rows"),
            total("billed_net").alias("billed_net"),
            total("net").alias("posted_net"),
        )
        .select(
            *invoice_keys,
            balancing_segment(F.col("first.customer_no"), rules).alias("segment"),
            "first.unit_no",
            "charge_rows",
            "billed_net",
            "posted_net",
            F.expr("billed_net - posted_net AS residual"),
        )
    )


def append_rounding_lines(
    lines: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Format numbered charges as postings and append a rounding line to each invoice.

    The whole invoice uses the segment of line 1's customer. The rounding line also uses line 1's
    unit, so line 1 is duplicated and the copy, flagged by `is_rounding`, becomes the rounding line.
    """
    is_rounding = F.col("is_rounding")
    run_date = F.col("run_date")
    is_prepaid = F.col("prepaid") & ~is_rounding
    rounding_or_charge = {
        "line_no": (F.expr("CAST(charge_rows + 1 AS int)"), F.col("line_no")),
        "account": (rules.rounding_account, F.col("account").cast("string")),
        "process": (rules.rounding_process, F.col("process").cast("string")),
        "comment": (
            rounding_comment(run_date, rules),
            line_comment(F.col("account_text"), is_prepaid, run_date),
        ),
        "net": (F.col("residual"), F.col("net")),
        "vat": (0, F.col("vat")),
        "tax_code": (rules.untaxed_code, tax_code(F.col("vat_code"), rules)),
    }
    posting_cols = {
        name: F.when(is_rounding, rounding_value).otherwise(charge_value)
        for name, (rounding_value, charge_value) in rounding_or_charge.items()
    }
    posting_cols["segment"] = balancing_segment(F.col("first_customer"), rules)
    rounding_flags = F.expr(
        "explode(IF(line_no = 1, array(false, true), array(false)))"
    )
    return (
        lines.withColumn("is_rounding", rounding_flags)
        .withColumns({**posting_cols, **accrual_fields(is_prepaid, run_date)})
        .withColumn("gross", gross_amount(F.col("net"), F.col("vat")))
        .selectExpr(*invoice_key_columns(lines), *POSTING_COLUMNS, *REPORT_COLUMNS)
    )


def build_balanced_postings(
    charges: DataFrame,
    mapping: DataFrame,
    blocks: InvoiceBlocks,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build postings from aggregated charges, which must include every charge of each invoice."""
    numbered = _number_and_attach_accounts(charges, mapping, blocks, rules)
    return append_rounding_lines(numbered, rules).drop(*REPORT_COLUMNS)


def post_enriched_lines(
    enriched_lines: DataFrame, mapping: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Build postings from materialized enriched lines, or from their `sum_by_code` aggregate.

    A regular invoice is shuffled once, then aggregated and numbered in the same task. The rows of a
    large invoice may all belong to a single charge, so they are pre-aggregated before the shuffle.
    """
    mapping = with_account_keys(mapping)
    apply_mapping = partial(coded_lines, mapping=mapping)
    blocks = InvoiceBlocks.of(
        KeySample(coalesce_if_small(enriched_lines), "row_no"), apply_mapping
    )

    def post_unsplit_invoices(mapped_lines: DataFrame) -> DataFrame:
        repartitioned = repartition_for_numbering(
            reorder_columns_for_compression(mapped_lines), blocks.keys
        )
        return build_balanced_postings(
            sum_charges(repartitioned), mapping, InvoiceBlocks(blocks.keys), rules
        )

    if blocks.cuts is None:
        return post_unsplit_invoices(apply_mapping(enriched_lines))
    regular_lines, skewed_lines = (
        apply_mapping(lookup_join(enriched_lines, blocks.cuts, blocks.keys, how))
        for how in ("left_anti", "left_semi")
    )
    return post_unsplit_invoices(regular_lines).union(
        build_balanced_postings(sum_charges(skewed_lines), mapping, blocks, rules)
    )


def build_numbered_charges(
    books: Books, rules: PostingRules = DEFAULT_RULES, latest_only: bool = False
) -> DataFrame:
    """Build the charges for `books`, each with its accounts, `net` and invoice line number.

    The lines are scanned twice, first reading only the key columns for the summary, and no charges
    are materialized. With `latest_only`, each invoice is kept only from its latest snapshot.
    """
    books = replace(books, mapping=with_account_keys(books.mapping))
    summary = summarize_lines(books.lines)
    blocks = cut_invoices(books, summary, latest_only)
    mapped_lines = coded_lines(
        enrich_lines(books, summary, in_lots=True), books.mapping
    )
    charges = (
        _sum_salted_charges(mapped_lines, blocks)
        if SALT_BUCKET_COLUMN in mapped_lines.columns
        else sum_charges(mapped_lines)
    )
    return _number_and_attach_accounts(charges, books.mapping, blocks, rules)


def entries(books: Books, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Return the postings of every listed workbook, including the `REPORT_COLUMNS`."""
    return append_rounding_lines(build_numbered_charges(books, rules), rules)


def ledger(books: Books, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Return the current `entries`: each invoice from the latest snapshot that posts it."""
    return append_rounding_lines(
        build_numbered_charges(books, rules, latest_only=True), rules
    )


def post(books: Books, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Return the postings of every listed workbook and every feed in `books`."""
    return entries(books, rules).drop(*REPORT_COLUMNS)


def find_residual_warnings(
    postings: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the invoices in the final postings whose residual exceeds the rounding tolerance."""
    return postings.where(_is_large_rounding_line(rules)).selectExpr(
        *invoice_key_columns(postings), "segment", "unit_no", "net AS residual"
    )


def control_total_aggregates(rules: PostingRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the aggregate expressions used to validate the final postings, keyed by name."""
    return {
        "posting_rows": F.count("*"),
        "invoices": F.expr("count_if(line_no = 1)"),
        "large_residuals": F.count_if(_is_large_rounding_line(rules)),
        "net": total("net"),
        "vat": total("vat"),
    }


def _sum_salted_charges(mapped_lines: DataFrame, blocks: InvoiceBlocks) -> DataFrame:
    """Aggregate charges per salt bucket, then per numbering partition, with no extra shuffle."""
    partials = reorder_columns_for_compression(
        sum_charges(mapped_lines, [SALT_BUCKET_COLUMN]).drop(SALT_BUCKET_COLUMN)
    )
    if blocks.cuts is None:
        return sum_charges(repartition_for_numbering(partials, blocks.keys))
    repartitioned = repartition_for_numbering(
        blocks.assign(partials), [*blocks.keys, "block"]
    )
    # A filter on `block` itself would be pushed below the shuffle and prevent exchange reuse.
    return sum_charges(repartitioned, ["block"], F.expr("count(block) > 0 AS is_cut"))


def _number_and_attach_accounts(
    charges: DataFrame, mapping: DataFrame, blocks: InvoiceBlocks, rules: PostingRules
) -> DataFrame:
    return attach_accounts(number_lines(with_net(charges, rules), blocks), mapping)


def _is_large_rounding_line(rules: PostingRules) -> Column:
    return (
        (F.col("account") == rules.rounding_account)
        & (F.col("process") == rules.rounding_process)
        & F.col("comment").endswith(rules.rounding_text)
        & is_large_residual("net", rules)
    )

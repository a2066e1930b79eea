"""Aggregate invoice lines into charges. Lines with a null grouping key are excluded."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.books import Books, workbook_key_columns
from postloom.functions.amounts import totals
from postloom.functions.periods import prepaid_prefix
from postloom.operators.accounts import (
    attach_account_keys,
    charge_code_key,
    is_complete_mapping,
    line_count_aggregates,
)
from postloom.operators.cost_centers import (
    attach_unit,
    attach_unit_to_small_input,
    units_fit_broadcast,
)
from postloom.operators.heavy_keys import KeySample
from postloom.operators.invoice_blocks import InvoiceBlocks
from postloom.operators.joins import SALT_BUCKET_COLUMN, lookup_join
from postloom.operators.narrowing import apply_with_encoded_codes
from postloom.operators.partitioning import fits_broadcast, coalesce_if_small
from postloom.operators.projections import all_not_null

# Columns required to post a line, each mapped to the rejection reason used when it is null.
NULL_REJECTION_REASONS = {
    "unit_no": "no_unit",
    "invoice_no": "no_invoice",
    "charge_code": "no_code",
    "vat_code": "no_vat_code",
    "customer_no": "no_customer",
}
# With the workbook key, these determine a line's charge and that charge's position in the invoice.
ENRICHMENT_INPUT_COLUMNS = (
    "feed",
    "invoice_no",
    "cost_center_key",
    "charge_code",
    "period",
    "vat_code",
    "customer_no",
)


def charge_key(df: DataFrame) -> list[str]:
    """Return the key columns of a charge, which becomes one posting line of its invoice."""
    id_columns = ["invoice_no", "unit_no", "customer_no", "vat_code"]
    return [
        *id_columns,
        "prepaid",
        "run_date",
        *workbook_key_columns(df),
        "feed",
        "account_key",
    ]


def attach_run_date(
    lines: DataFrame, listing: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `run_date` of each line's workbook. By default, unlisted workbooks are dropped."""
    join_keys = workbook_key_columns(listing)
    return lines.join(listing.select(*join_keys, "run_date"), join_keys, how)


def flag_prepaid(lines: DataFrame, listing: DataFrame, how: str = "inner") -> DataFrame:
    """Like `attach_run_date`, but also add `prepaid`: whether the line bills the following month.

    The flag is false if the period or run date is null. The following month is computed once per
    workbook, not per line.
    """
    join_keys = workbook_key_columns(listing)
    runs = listing.select(
        *join_keys, "run_date", prepaid_prefix(F.col("run_date")).alias("prefix")
    )
    is_prepaid = F.coalesce(F.startswith("period", "prefix"), F.lit(False))
    return (
        lines.join(runs, join_keys, how)
        .withColumn("prepaid", is_prepaid)
        .drop("prefix")
    )


def sum_lines(
    lines: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum `amounts` by `keys`, excluding lines with a null in any key."""
    return lines.where(all_not_null(keys)).groupBy(*keys).agg(*totals(*amounts))


def summarize_lines(lines: DataFrame) -> KeySample:
    """Build a shared key sample for detecting both hot cost centres and large invoices."""
    return KeySample(
        lines,
        "row_no",
        [*workbook_key_columns(lines), *ENRICHMENT_INPUT_COLUMNS],
        probes_per_key=200,
    )


def cut_invoices(
    books: Books, summary: KeySample, across_deliveries: bool = False
) -> InvoiceBlocks:
    """Compute block boundaries for the large invoices in `books` from the sample in `summary`."""

    def enrich_sample(sample: DataFrame) -> DataFrame:
        enriched = flag_prepaid(
            attach_unit_to_small_input(sample, books.cost_centers), books.listing
        )
        return coded_lines(enriched, books.mapping)

    return InvoiceBlocks.of(summary, enrich_sample, across_deliveries)


def enrich_lines(
    books: Books, summary: KeySample | None = None, in_lots: bool = False
) -> DataFrame:
    """Add `run_date`, the `prepaid` flag and `unit_no` to every line; unmatched lookups give null.

    This is the only join between the lines and an unbounded table. Jobs that reuse the result
    materialize `compute_line_outcomes` or `sum_by_code`. For the latter, set `in_lots`: if the join
    shuffles the lines, the aggregation then reuses its partitioning.
    """
    dated_lines = flag_prepaid(books.lines, books.listing, "left")
    join_units = partial(attach_unit, cost_centers=books.cost_centers, summary=summary)
    if units_fit_broadcast(books.cost_centers):
        return join_units(dated_lines)
    # Joining a mapping that is too large to broadcast would reshuffle the salt buckets.
    in_lots = in_lots and fits_broadcast(books.mapping)
    return apply_with_encoded_codes(
        dated_lines, books.mapping, partial(join_units, in_lots=in_lots)
    )


def sum_by_code(placed: DataFrame) -> DataFrame:
    """Pre-aggregate enriched lines, or partial sums, that are equivalent under any mapping.

    Each group includes its `line_count` and minimum `row_no`. Lines with a salt bucket are summed
    within each bucket, which avoids a shuffle and leaves the final aggregation to `sum_charges`.
    """
    keys = [
        *NULL_REJECTION_REASONS,
        "prepaid",
        "run_date",
        *workbook_key_columns(placed),
        "feed",
    ]
    if SALT_BUCKET_COLUMN in placed.columns:
        keys.append(SALT_BUCKET_COLUMN)
    return (
        placed.groupBy(*keys)
        .agg(*line_count_aggregates(placed), *totals("billed_net", "vat"))
        .drop(SALT_BUCKET_COLUMN)
    )


def coded_lines(placed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the enriched lines that can be posted, each with its `account_key`."""
    required_columns = ["run_date", "unit_no", "invoice_no", "vat_code", "customer_no"]
    return attach_account_keys(placed.where(all_not_null(required_columns)), mapping)


def sum_charges(
    lines: DataFrame, extra_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Sum billed net and VAT per `charge_key`, from `coded_lines` output or partial sums of it.

    `extra_keys` are additional grouping columns, and `extra_aggs` are additional aggregates.
    """
    return lines.groupBy(*charge_key(lines), *extra_keys).agg(
        *totals("billed_net", "vat"), *extra_aggs
    )


def sum_charges_by_account(books: Books) -> DataFrame:
    """Aggregate the charges in `books`, merging charge codes with the same account columns."""
    return sum_charges(coded_lines(enrich_lines(books), books.mapping))


def with_rejection_reason(
    placed: DataFrame, mapping: DataFrame, *mapping_aggs: Column
) -> DataFrame:
    """Return each enriched line once, with its first rejection `reason`; null if it is posted.

    `mapping_aggs` are additional aggregates over each code's mapping rows, joined onto the lines.
    """
    keys = charge_code_key(mapping)
    is_usable = F.bool_or(is_complete_mapping()).alias("usable")
    lines = lookup_join(
        placed,
        coalesce_if_small(mapping).groupBy(*keys).agg(is_usable, *mapping_aggs),
        keys,
    )

    reason = F.when(F.isnull("run_date"), "unlisted")
    for column, label in NULL_REJECTION_REASONS.items():
        reason = reason.when(F.isnull(column), label)
    reason = reason.when(F.isnull("usable"), "unmapped_code")
    reason = reason.when(~F.col("usable"), "incomplete_mapping")
    return lines.withColumn("reason", reason).drop("usable")


def get_rejected_lines(placed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the enriched lines that cannot be posted, with all their columns and a `reason`."""
    return with_rejection_reason(placed, mapping).where("reason IS NOT NULL")

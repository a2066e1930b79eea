"""Incrementally update postings, control totals and unmapped codes as invoice lines arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.books import Books, invoice_key_columns
from postloom.functions.amounts import is_large_residual, total, totals, vat_rate
from postloom.operators.accounts import filter_unmapped_rows
from postloom.operators.charges import NULL_REJECTION_REASONS, enrich_lines, sum_by_code
from postloom.operators.postings import post_enriched_lines
from postloom.operators.projections import all_not_null
from postloom.operators.sieve import bloom_semi_join
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import POSTINGS_SCHEMA, TOTAL_TYPE
from postloom.sinks.keyed_table import KeyedTable, PartialSumTable
from postloom.storage import materialize, observe_totals
from postloom.streaming.batches import process_available_batches, upsert_stream_to_table


def maintain_postings(
    books: Books, output_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain a balanced `postings` table from the stream `books.lines`.

    A late line can change its invoice's sums, numbering, segment and rounding line, so each batch
    appends its partial sums per charge code to `batch_sums` and reposts the affected invoices.
    The sums are stored in a table rather than in streaming state because reposting needs all of an
    invoice's sums, and so that a batch only joins against the vouchers of its own snapshots. Any
    legacy running totals left in `sums` by an earlier version are still included.
    """
    spark = books.lines.sparkSession
    invoice_key = invoice_key_columns(books.lines)
    schema = sum_by_code(enrich_lines(books)).schema
    legacy_sums = KeyedTable(spark, f"{output_dir}/sums", schema, invoice_key, "row_no")
    batch_sums = PartialSumTable(
        spark, f"{output_dir}/batch_sums", schema, invoice_key, add_up=sum_by_code
    )
    postings = KeyedTable(
        spark, f"{output_dir}/postings", POSTINGS_SCHEMA, invoice_key, "line_no"
    )

    def repost_invoices(batch_df: DataFrame, idempotency_key: str) -> None:
        invoices_df, observation = observe_totals(
            batch_df.select(*invoice_key).distinct(), names=F.collect_set("snapshot")
        )
        invoices_df = materialize(invoices_df)
        snapshots = sorted(observation.get["names"])
        enriched_df = enrich_lines(
            replace(books, lines=batch_df).only(snapshots), in_lots=True
        )
        batch_sums.upsert(
            sum_by_code(
                enriched_df.where(all_not_null(["run_date", *NULL_REJECTION_REASONS]))
            ),
            idempotency_key,
        )
        sums_df = batch_sums.read_snapshots(snapshots).union(
            legacy_sums.read_snapshots(snapshots)
        )
        affected_sums_df = bloom_semi_join(sums_df, invoices_df, invoice_key, "row_no")
        postings.upsert(post_enriched_lines(affected_sums_df, books.mapping, rules))

    process_available_batches(books.lines, output_dir, repost_invoices)
    return postings.read()


def maintain_control_totals(
    lines_df: DataFrame, output_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain the `control_totals` table with the VAT-implied net per invoice for one feed.

    No units or mappings are required, so `warning` flags large residuals before any posting run.
    """
    vat_code = F.col("vat_code")
    implied_net = total("billed_net", where=vat_rate(vat_code, rules).isNull())
    for vat_class in rules.vat_classes:
        implied_net += (
            total("vat", where=vat_code == vat_class.vat_code) / vat_class.rate
        ).cast(TOTAL_TYPE)

    invoice_key = ["snapshot", "invoice_no"]
    totals_df = (
        lines_df.where("invoice_no IS NOT NULL")
        .groupBy(*invoice_key)
        .agg(
            F.count("*").alias("line_count"),
            *totals("billed_net", "vat"),
            implied_net.alias("implied_net"),
        )
        .withColumn("residual", F.expr("billed_net - implied_net"))
        .withColumn("warning", is_large_residual("residual", rules))
    )
    return upsert_stream_to_table(totals_df, invoice_key, output_dir, "control_totals")


def maintain_unmapped_codes(
    lines_df: DataFrame, mapping: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain the `worklist` table of incoming charge codes that are missing from the mapping.

    Codes that have been mapped since an earlier run are excluded from the result.
    """
    code_key = ["feed", "charge_code"]
    unmapped_df = filter_unmapped_rows(lines_df, mapping)
    usage_df = unmapped_df.groupBy(*code_key).agg(
        F.count("*").alias("line_count"),
        *totals("billed_net"),
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
    )
    return filter_unmapped_rows(
        upsert_stream_to_table(usage_df, code_key, output_dir, "worklist"), mapping
    )

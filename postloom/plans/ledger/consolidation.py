"""Consolidate head office tables and site workbooks into a company-wide ledger."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.amounts import totals
from postloom.functions.periods import month_of
from postloom.operators.postings import REPORT_COLUMNS, ledger
from postloom.plans.sites.intake import READY, Intake
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder


def consolidated_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the head office and site ledgers, deduplicating resent invoices.

    Each site workbook is validated as if it were the site's latest, and is posted in the month it
    was last modified. Within a site, each invoice is taken from the latest workbook that posts it.
    Publishes the posting rows as `ledger`, with a null `site_id` for the head office, and the
    workbooks that failed validation as `skipped_files`, along with the error detail tables.
    """
    tables = InputTables(spark, input_dir)
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "consolidated_ledger")
    ) as edition:
        intake = Intake.of_every_file(tables.site_files())
        files = materialize(intake.status())
        is_ready = F.col("status") == READY
        listing = files.where(is_ready).withColumnRenamed("file_name", "snapshot")
        entries = ledger(replace(intake.books, listing=listing), rules).unionByName(
            ledger(tables.books(), rules), allowMissingColumns=True
        )
        written_tables = edition.write_all(
            ledger=entries.withColumn("run_month", month_of("run_date")).drop(
                *REPORT_COLUMNS
            ),
            skipped_files=files.where(~is_ready),
            **intake.faults,
        )
    return (
        written_tables["ledger"]
        .groupBy("site_id", "run_month", "segment", "account", "unit_no")
        .agg(
            *totals("net", "vat", "gross"),
            F.count("*").alias("posting_rows"),
            F.count_distinct("feed", "invoice_no").alias("invoice_count"),
        )
    )

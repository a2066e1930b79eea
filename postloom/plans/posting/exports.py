"""Export the latest workbook's postings for the accounting system, as one file per invoice."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import FEEDS
from postloom.functions.amounts import totals
from postloom.operators.postings import post
from postloom.plans.posting.checks import RunRefused
from postloom.plans.posting.monthly import handle_rejected_run, get_latest_books
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import POSTINGS_SCHEMA, TOTAL_TYPE
from postloom.sinks.editions import new_edition, roll_forward
from postloom.sinks.invoice_sheets import (
    with_rendered_values,
    read_invoice_csv,
    sheet_path,
    write_invoice_csv,
    write_invoice_workbooks,
)
from postloom.sources.tables import InputTables
from postloom.storage import (
    Location,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

FILE_LIST_SCHEMA = (
    "feed string, invoice_no bigint, path string, data_rows bigint, segment string, "
    f"first_account string, net {TOTAL_TYPE}, vat {TOTAL_TYPE}, gross {TOTAL_TYPE}, rounding_net {TOTAL_TYPE}"
)
# The output folder contains only import files, so run metadata is stored in a sibling folder.
RUN_METADATA_FOLDER = ".runs"
FEED_FOLDERS = [feed.name for feed in FEEDS]
CSV_RESULT_EXCLUDED_COLUMNS = (
    "snapshot",
    "tax_code",
    "accrual_start",
    "accrual_periods",
)


def invoice_workbook_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Write one import workbook per invoice in the latest workbook and return per-file totals.

    Files are written to `<output_dir>/<feed>/<invoice number>.xlsx`, and files from a previous run
    are moved out of the output folder. Charge codes are not validated.
    """
    folder = _prepare_output_folder(spark, output_dir, "invoice_workbooks")
    try:
        books = get_latest_books(InputTables(spark, input_dir)).dated(run_date)
    except RunRefused as error:
        return handle_rejected_run(spark, FILE_LIST_SCHEMA, error, strict)
    postings = materialize(post(books, rules))
    manifest, invoice_totals = run_concurrently(
        spark,
        lambda: _export(folder, write_invoice_workbooks, postings),
        lambda: materialize(_compute_invoice_totals(with_rendered_values(postings))),
    )
    record_counts = manifest.groupBy("path").agg(F.sum("records").alias("records"))
    return invoice_totals.join(
        record_counts, sheet_path(invoice_totals, "xlsx") == F.col("path")
    ).selectExpr(
        "feed",
        "invoice_no",
        "path",
        "records AS data_rows",
        *invoice_totals.columns[2:],
    )


def invoice_csv_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Write one CSV import file per invoice in the latest workbook and read the records back.

    Files are written to `<output_dir>/<feed>/<invoice number>.csv`, and files from a previous run
    are moved out of the output folder. Charge codes are not validated.
    """
    folder = _prepare_output_folder(spark, output_dir, "invoice_csv")
    try:
        books = get_latest_books(InputTables(spark, input_dir)).dated(run_date)
    except RunRefused as error:
        return handle_rejected_run(spark, POSTINGS_SCHEMA, error, strict).drop(
            *CSV_RESULT_EXCLUDED_COLUMNS
        )
    manifest = _export(folder, write_invoice_csv, post(books, rules))
    return read_invoice_csv(folder, manifest).drop(*CSV_RESULT_EXCLUDED_COLUMNS)


def _prepare_output_folder(
    spark: SparkSession, output_dir: str | None, job: str
) -> Location:
    """Return the output folder after rolling forward any interrupted export."""
    folder = Location(spark, resolve_output_folder(spark, output_dir, job))
    roll_forward(spark, folder.uri + RUN_METADATA_FOLDER, files_dir=folder.uri)
    return folder


def _export(
    folder: Location,
    write: Callable[[Location, DataFrame], DataFrame],
    postings: DataFrame,
) -> DataFrame:
    """Replace both feeds' files in one commit and return the manifest of the new file parts."""
    with new_edition(
        folder.spark, folder.uri + RUN_METADATA_FOLDER, files_dir=folder.uri
    ) as edition:
        return edition.hand_over(write(edition.staging, postings), FEED_FOLDERS)


def _compute_invoice_totals(postings: DataFrame) -> DataFrame:
    return postings.groupBy("feed", "invoice_no").agg(
        F.min_by("segment", "line_no").alias("segment"),
        F.min_by("account", "line_no").alias("first_account"),
        *totals("net", "vat", "gross"),
        F.max_by("net", "line_no").alias("rounding_net"),
    )

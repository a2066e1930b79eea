"""Backfill an archive of workbooks in resumable batches, validating and posting each separately."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.books import Books
from postloom.functions.amounts import totals
from postloom.operators.accounts import faulty_codes
from postloom.operators.postings import post
from postloom.operators.snapshots import list_snapshot_names, exclude_lock_files
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import POSTINGS_SCHEMA, TOTAL_TYPE
from postloom.sinks.editions import (
    DraftEdition,
    get_current_edition,
    get_current_version,
    new_edition,
    read_appended,
)
from postloom.sources.tables import InputTables
from postloom.storage import empty_dataframe, resolve_output_folder

STATUS_SCHEMA = (
    "snapshot string, status string, bad_codes bigint, invoice_count bigint, "
    f"posting_rows bigint, net {TOTAL_TYPE}, vat {TOTAL_TYPE}"
)


def posting_backfill_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    workbooks_per_step: int = 1,
    retry_refused: bool = False,
) -> DataFrame:
    """Post every workbook that is not yet archived, and return each workbook's status.

    A workbook with an invalid charge code is rejected without stopping the others, and is retried
    only with `retry_refused`. Each batch publishes its postings together with the status of all
    workbooks so far, so an interruption loses at most the current batch (one workbook by default).
    If another run appends to the archive concurrently, this one raises `RunOvertaken` without
    creating duplicates.
    """
    books = InputTables(spark, input_dir).books()
    archive = resolve_output_folder(spark, output_dir, "posting_archive")

    version = get_current_version(spark, archive)
    processed = read_archive_status(spark, archive)
    if retry_refused:
        processed = processed.where("status = 'posted'")
    pending = exclude_lock_files(books.listing).join(processed, "snapshot", "left_anti")

    for names in batched(list_snapshot_names(pending), workbooks_per_step):
        previous_status = read_archive_status(spark, archive)
        with new_edition(spark, archive) as edition:
            edition.must_follow(version)
            _archive_batch(edition, previous_status, books, names, rules)
        version = edition.name
    return read_archive_status(spark, archive)


def read_archive_status(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive's status table, which has one row per posted or rejected workbook."""
    edition = get_current_edition(spark, archive)
    return (
        edition.read("status", STATUS_SCHEMA)
        if edition
        else empty_dataframe(spark, STATUS_SCHEMA)
    )


def read_archived_postings(spark: SparkSession, archive: str) -> DataFrame:
    """Read the postings of all workbooks in the archive."""
    return read_appended(spark, archive, "postings", POSTINGS_SCHEMA)


def _archive_batch(
    edition: DraftEdition,
    earlier: DataFrame,
    books: Books,
    names: Sequence[str],
    rules: PostingRules,
) -> None:
    batch = books.only(names)
    unchanged_status = earlier.where(~F.col("snapshot").isin(list(names)))
    invalid_codes = edition.write(
        "faulty_codes", faulty_codes(batch.lines, batch.mapping)
    )
    rejected = list_snapshot_names(invalid_codes)
    postings = post(books.only([name for name in names if name not in rejected]), rules)
    by_workbook = postings.withColumn("workbook", F.url_encode("snapshot"))
    stored = edition.write("postings", by_workbook, partition_by=["workbook"])
    edition.write(
        "status",
        unchanged_status.unionByName(
            _build_workbook_status(batch.listing, invalid_codes, stored)
        ),
    )


def _build_workbook_status(
    listing: DataFrame, invalid_codes: DataFrame, postings: DataFrame
) -> DataFrame:
    combined = (
        postings.select("snapshot", "line_no", "net", "vat")
        .unionByName(
            invalid_codes.select("snapshot", "mapping_rows"), allowMissingColumns=True
        )
        .unionByName(listing.select("snapshot"), allowMissingColumns=True)
    )
    return combined.groupBy("snapshot").agg(
        F.expr("IF(count(mapping_rows) > 0, 'refused', 'posted') AS status"),
        F.count("mapping_rows").alias("bad_codes"),
        F.expr("count_if(line_no = 1) AS invoice_count"),
        F.count("line_no").alias("posting_rows"),
        *totals("net", "vat"),
    )

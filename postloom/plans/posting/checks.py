"""Data quality checks: validate charge codes before posting and report residuals afterwards."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.books import workbook_key_columns
from postloom.feeds import LEASE, PASS_ON, Feed
from postloom.functions.labels import json_quote
from postloom.operators.accounts import faulty_codes, find_unmapped_codes
from postloom.operators.partitioning import max_rows_per_key
from postloom.operators.postings import find_residual_warnings
from postloom.rules import PostingRules
from postloom.sinks.editions import DraftEdition, new_edition
from postloom.sources.tables import InputTables
from postloom.storage import resolve_output_folder

log = logging.getLogger(__name__)

WARNING_TEXT = "warning_text"


class RunRefused(LookupError):
    """Raised when the input cannot be posted as is. Existing output is left unchanged.

    `details` is a DataFrame of additional message lines, which may be too large to collect at once.
    """

    def __init__(self, heading: str, details: DataFrame | None = None):
        super().__init__(heading)
        self._details = details

    def lines(self) -> Iterator[str]:
        """Yield every line of the message, fetching the details one partition at a time."""
        yield self.args[0]
        if self._details is not None:
            yield from (line for (line,) in self._details.toLocalIterator())

    def write_to(self, logger: logging.Logger) -> None:
        for line in self.lines():
            logger.error("%s", line)

    def __str__(self) -> str:
        return "\n".join(self.lines())


def lease_mapping_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the unmapped lease charge codes in each workbook.

    Publishes them as `unmapped_codes`, and in `messages` as one text file per failing workbook.
    """
    return _report_unmapped(InputTables(spark, input_dir), LEASE, output_dir)


def pass_on_mapping_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the unmapped pass-on charge codes in each workbook.

    Publishes them as `unmapped_codes`, and in `messages` as one text file per failing workbook.
    """
    return _report_unmapped(InputTables(spark, input_dir), PASS_ON, output_dir)


def validate_charge_codes(
    lines: DataFrame, mapping: DataFrame, report_dir: str
) -> None:
    """Raise `RunRefused` unless every raw or aggregated line matches exactly one mapping row.

    A line with no match would be dropped, and one with several would be posted more than once. On
    failure, every invalid code is listed in the error and published in `report_dir` as the table
    `faulty_codes` and the text output `message`.
    """
    invalid_codes = faulty_codes(lines, mapping)
    if invalid_codes.isEmpty():
        return
    error_line = F.format_string(
        "%s code %s has %d mapping rows",
        "feed",
        json_quote(F.col("charge_code")),
        "mapping_rows",
    )
    with new_edition(invalid_codes.sparkSession, report_dir) as edition:
        invalid_codes = edition.write("faulty_codes", invalid_codes)
        message = invalid_codes.orderBy("feed", "charge_code").select(error_line)
        message.write.text(edition.path("message"))
    heading = f"{invalid_codes.count()} charge code(s) stop the run; see {edition.path('message')}"
    raise RunRefused(heading, message)


def report_residuals(
    edition: DraftEdition, postings: DataFrame, rules: PostingRules
) -> None:
    """Store the invoices with a large residual as `warnings`, and name each in `WARNING_TEXT`.

    Their number grows with the input, so tasks write the text and the log only points to it. That
    number is among the `control_totals` of the stored `postings`, which are not read if it is 0.
    """
    warning_count = edition.totals("postings")["large_residuals"]
    candidates = postings if warning_count else postings.limit(0)
    warnings = edition.write("warnings", find_residual_warnings(candidates, rules))
    workbook_label = F.concat_ws("/", *workbook_key_columns(warnings))
    warning_line = F.format_string(
        "%s: %s invoice %s has a residual of %s",
        workbook_label,
        "feed",
        "invoice_no",
        "residual",
    )
    text_path = edition.path(WARNING_TEXT)
    warnings.select(warning_line).coalesce(
        warning_count // max_rows_per_key(warnings) + 1
    ).write.text(text_path)
    if warning_count:
        log.warning(
            "%d invoice(s) have a large residual; they are named in %s",
            warning_count,
            text_path,
        )


def _report_unmapped(
    tables: InputTables, feed: Feed, output_dir: str | None
) -> DataFrame:
    unmapped = find_unmapped_codes(tables.lines(feed), tables.mapping(feed)).drop(
        "feed"
    )
    folder = resolve_output_folder(
        tables.spark, output_dir, f"{feed.name}_mapping_check"
    )
    with new_edition(tables.spark, folder) as edition:
        unmapped = edition.write("unmapped_codes", unmapped)
        _build_error_messages(unmapped, feed).write.partitionBy("workbook").text(
            edition.path("messages")
        )
    return unmapped


def _build_error_messages(unmapped: DataFrame, feed: Feed) -> DataFrame:
    """Build each failing workbook's message: a heading, then its codes in order of first use."""
    template = f"%s has charge codes that are missing in the {feed.name} mapping:"
    headings = unmapped.select(
        "snapshot", F.format_string(template, "snapshot").alias("line")
    )
    codes = unmapped.select(
        "snapshot", "first_row_no", json_quote(F.col("charge_code")).alias("line")
    )
    return (
        codes.unionByName(headings.distinct(), allowMissingColumns=True)
        .withColumn("workbook", F.url_encode("snapshot"))
        .repartition("workbook")
        .sortWithinPartitions("workbook", "first_row_no")
        .select("workbook", "line")
    )

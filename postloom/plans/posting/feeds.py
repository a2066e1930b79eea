"""Post every workbook in the archive without validating the mappings first."""

from pyspark.sql import DataFrame, SparkSession

from postloom.feeds import LEASE, PASS_ON, Feed
from postloom.operators.layout import to_import_layout
from postloom.operators.postings import control_total_aggregates, post
from postloom.plans.posting.checks import report_residuals
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import resolve_output_folder


def lease_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert all lease lines into balanced postings, accruing the charges for the next month.

    Publishes the returned `postings` with their control totals, and `warnings` for invoices with a
    large residual.
    """
    return _post_feed(InputTables(spark, input_dir), LEASE, output_dir, rules)


def pass_on_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert all pass-on expenses, such as fuel and tolls, into balanced postings.

    Publishes the returned `postings` with their control totals, and `warnings` for invoices with a
    large residual.
    """
    return _post_feed(InputTables(spark, input_dir), PASS_ON, output_dir, rules)


def posting_sheet_layout(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the postings of both feeds in the accounting system's 37-column import layout."""
    return to_import_layout(post(InputTables(spark, input_dir).books(), rules))


def _post_feed(
    tables: InputTables, feed: Feed, output_dir: str | None, rules: PostingRules
) -> DataFrame:
    folder = resolve_output_folder(tables.spark, output_dir, f"{feed.name}_postings")
    with new_edition(tables.spark, folder) as edition:
        postings = post(tables.books([feed]), rules)
        postings = edition.write(
            "postings", postings, totals=control_total_aggregates(rules)
        )
        report_residuals(edition, postings, rules)
    return postings

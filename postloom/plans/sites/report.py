"""Report the issues that each site's accountant must fix or review, as a table and as text."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import FEEDS, case_by_feed
from postloom.functions.amounts import is_large_residual
from postloom.functions.labels import json_quote
from postloom.operators.charges import sum_charges_by_account
from postloom.operators.joins import lookup_join
from postloom.operators.ordering import with_rank
from postloom.operators.partitioning import max_rows_per_key
from postloom.operators.postings import compute_residuals
from postloom.plans.sites.intake import READY, Intake
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import VOUCHER_SHEET
from postloom.sinks.editions import DraftEdition, new_edition
from postloom.sinks.files import write_files
from postloom.sinks.formats import text_format
from postloom.sources import workbooks
from postloom.sources.folders import site_input
from postloom.storage import materialize, resolve_output_folder

# A run's input sheets, as (table name, display name in the report, feed name).
SOURCES = (
    *((feed.sheet.table, feed.sheet.tab, feed.name) for feed in FEEDS),
    (VOUCHER_SHEET.table, VOUCHER_SHEET.tab, ""),
    *((feed.mapping.table, feed.mapping_file, feed.name) for feed in FEEDS),
)
FINDING_HEADINGS = {
    "no_file": "there is no file.",
    "unreadable": "the file cannot be read as a workbook.",
    "missing_sheet": "the workbook has no such sheet.",
    "missing_header": (
        "these headers are missing in row 1. To accept another spelling, set "
        f'{workbooks.HEADER_ALIASES_SETTING} to {{"your header": "missing header"}}.'
    ),
    "bad_cell": "these columns have cells that should be numbers and are not.",
    "unmapped_code": "these charge codes have no row in the mapping.",
    "ambiguous_code": "these charge codes have several rows in the mapping.",
    "large_residual": "these invoices have a rounding line too large to be rounding.",
}


def site_run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Name for each site every missing header, faulty code and large residual of its next run.

    Publishes the returned table as `findings`, one text `reports/<site>.txt` for every site, and as
    `stray_entries` whatever lies among the sites' folders without being one. Nothing is posted.
    """
    files, unrecognized_entries = site_input(spark, input_dir)
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "site_run_report")
    ) as edition:
        intake = Intake.of(files)
        sites = edition.write_all(
            sites=intake.status(), stray_entries=unrecognized_entries
        )["sites"]
        books = intake.books_of(sites.where(F.col("status") == READY))
        large_residuals = compute_residuals(sum_charges_by_account(books), rules).where(
            is_large_residual("residual", rules)
        )
        findings = edition.write(
            "findings", build_site_findings(intake, large_residuals)
        )
        write_reports(edition, sites, findings)
    return findings


def build_site_findings(intake: Intake, large_residuals: DataFrame) -> DataFrame:
    """Return one row per site, `source`, `finding` and `subject` (such as a header or a code).

    A feed's invalid codes are reported only if both its sheet and its mapping are fully readable.
    `large_residuals` holds the invoices from ready sites that have a large `residual`.
    """
    source_errors = materialize(_find_source_errors(intake))
    source_col = case_by_feed(lambda feed: F.lit(feed.sheet.tab)).alias("source")
    failed_feeds = source_errors.select("site_id", "feed")
    code_findings = lookup_join(
        intake.faults["faulty_codes"], failed_feeds, failed_feeds.columns, "left_anti"
    ).select(
        "site_id",
        source_col,
        F.expr("IF(mapping_rows = 0, 'unmapped_code', 'ambiguous_code') AS finding"),
        F.col("charge_code").alias("subject"),
        F.col("line_count").alias("occurrences"),
    )
    residual_findings = large_residuals.select(
        "site_id",
        source_col,
        F.lit("large_residual").alias("finding"),
        F.col("invoice_no").cast("string").alias("subject"),
        "residual",
    )
    return (
        source_errors.drop("feed")
        .unionByName(code_findings)
        .unionByName(residual_findings, allowMissingColumns=True)
    )


def write_reports(
    edition: DraftEdition, sites: DataFrame, findings: DataFrame
) -> DataFrame:
    """Write `reports/<site>.txt` and return each `line` with its `site_id` and `position`.

    Subjects are JSON-quoted so that each stays on one line and blank values are visible.
    """
    source = F.col("source")
    file_name = F.coalesce("file_name", F.lit("the input workbook"))
    source_label = F.when(source.isin(*workbooks.MAPPING_SHEETS), source).otherwise(
        F.format_string("Sheet %s of %s", source, file_name)
    )
    heading_map = F.map_from_arrays(
        F.lit(list(FINDING_HEADINGS)), F.lit(list(FINDING_HEADINGS.values()))
    )
    heading = F.format_string("%n%s: %s", source_label, heading_map[F.col("finding")])
    sections = sites.select(*workbooks.FILE_KEY).join(
        findings.select("site_id", "source", "finding").distinct(), "site_id", "left"
    )
    detail = F.concat_ws(
        ", ",
        json_quote(F.col("subject")),
        F.concat("occurrences", F.lit(" time(s)")),
        F.concat(F.lit("residual "), "residual"),
    )
    lines_by_level = (
        sites.select(
            "site_id",
            F.format_string("Site %d, %s", "site_id", file_name).alias("line"),
        ),
        sections.withColumn(
            "line", F.when(source.isNull(), "All is in order.").otherwise(heading)
        ),
        findings.where("subject IS NOT NULL OR occurrences IS NOT NULL").withColumn(
            "line", F.concat(F.lit("  "), detail)
        ),
    )
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.withColumn("level", F.lit(level))
            for level, df in enumerate(lines_by_level)
        ),
    )
    lines = with_rank(
        lines, "position", ["site_id"], ["source", "finding", "level", "subject"]
    )
    lines = edition.write("report_lines", lines.select("site_id", "position", "line"))
    file_format = text_format(F.col("line"), max_rows_per_key(lines))
    write_files(
        edition.folder / "reports",
        lines,
        F.expr("site_id || '.txt'"),
        "position",
        file_format,
    )
    return lines


def _find_source_errors(intake: Intake) -> DataFrame:
    """Return the findings that prevent a source from being fully read, each with its `feed`."""
    source_tuples = ", ".join(
        f"('{table}', '{source}', '{feed}')" for table, source, feed in SOURCES
    )
    expected_sources = intake.runs.selectExpr(
        "site_id", f"inline(array({source_tuples})) AS (table, source, feed)"
    )
    statuses = intake.scan.where("row_no IS NULL").selectExpr(
        "site_id",
        "table",
        "status",
        "explode_outer(split(missing_headers, '[|]')) AS subject",
    )
    bad_cells = (
        intake.scan.select(
            "site_id", "table", F.explode("bad_cells.header").alias("subject")
        )
        .groupBy("site_id", "table", "subject")
        .agg(F.count("*").alias("occurrences"), F.lit("bad_cell").alias("status"))
    )
    scan_results = statuses.unionByName(bad_cells, allowMissingColumns=True)
    return (
        expected_sources.join(scan_results, ["site_id", "table"], "left")
        .withColumn("finding", F.coalesce("status", F.lit("no_file")))
        .where(F.col("finding") != workbooks.OK)
        .select("site_id", "source", "finding", "subject", "occurrences", "feed")
    )

"""The monthly run, which processes only the latest workbook (the one whose name sorts last)."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.books import Books
from postloom.feeds import LEASE, PASS_ON, in_feed
from postloom.operators.accounts import (
    charge_code_key,
    line_count_aggregates,
    with_account_keys,
)
from postloom.operators.charges import cut_invoices, enrich_lines, summarize_lines
from postloom.operators.heavy_keys import KeySample
from postloom.operators.outcomes import (
    compute_line_outcomes,
    outcome_columns,
    split_outcomes,
)
from postloom.operators.partitioning import coalesce_if_small
from postloom.operators.postings import (
    build_balanced_postings,
    control_total_aggregates,
)
from postloom.operators.snapshots import get_latest_snapshot, exclude_lock_files
from postloom.plans.posting.checks import (
    RunRefused,
    report_residuals,
    validate_charge_codes,
)
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import POSTINGS_SCHEMA
from postloom.sinks.editions import DraftEdition, new_edition, roll_forward
from postloom.sinks.fixed_paths import MANIFEST_SCHEMA
from postloom.sinks.invoice_sheets import SHEETS_FOLDER, write_invoice_workbooks
from postloom.sources.tables import InputTables
from postloom.storage import empty_dataframe, resolve_output_folder, run_concurrently

log = logging.getLogger(__name__)

REJECTED_RUNS_FOLDER = "refusals"
OUTCOMES = "outcomes"


def posting_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
    sheets: bool = False,
) -> DataFrame:
    """Validate and post the latest workbook, atomically replacing both feeds' stored postings.

    Publishes the tables from `write_run_tables` and, if `sheets` is set, one import workbook per
    invoice in the fixed folder `konteringsark`, all in one commit. Workbooks from a previous run
    are archived either way. `run_date` overrides the date in the listing. If there is no workbook
    or a charge code is invalid, none of these are published: the run raises `RunRefused` if
    `strict` is set (as in the CLI), and otherwise logs the reason and returns an empty DataFrame.
    """
    folder = resolve_output_folder(spark, output_dir, "posting_run")
    roll_forward(spark, folder)
    try:
        books = get_latest_books(InputTables(spark, input_dir)).dated(run_date)
        lines = books.lines
        summary, code_usage = summarize_lines(lines).while_grouping(
            charge_code_key(lines), *line_count_aggregates(lines)
        )
        validate_charge_codes(
            code_usage, books.mapping, f"{folder}/{REJECTED_RUNS_FOLDER}"
        )
    except RunRefused as error:
        return handle_rejected_run(spark, POSTINGS_SCHEMA, error, strict)
    with new_edition(spark, folder) as edition:
        if sheets:
            return write_run_tables(edition, books, summary, rules, _stage_sheets)
        if (edition.files_dir / SHEETS_FOLDER).exists():
            edition.hand_over(empty_dataframe(spark, MANIFEST_SCHEMA), [SHEETS_FOLDER])
        return write_run_tables(edition, books, summary, rules)


def cost_center_map_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the map from cost center key to ledger unit using the latest workbook's voucher.

    Publishes it as `cost_centers`. If there is no workbook, the stored map is left unchanged.
    """
    tables = InputTables(spark, input_dir)
    try:
        snapshot = last_snapshot(tables)
    except RunRefused as error:
        return handle_rejected_run(
            spark, "cost_center_key bigint, unit_no bigint", error, strict
        )
    cost_centers = tables.cost_centers().where(F.col("snapshot") == snapshot)
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "cost_center_map")
    ) as edition:
        return edition.write(
            "cost_centers", cost_centers.select("cost_center_key", "unit_no")
        )


def snapshot_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the delivered files with their line counts and flag the one a run would process."""
    tables = InputTables(spark, input_dir)
    line_counts = (
        tables.all_lines()
        .groupBy("snapshot")
        .agg(
            F.count_if(in_feed(LEASE)).alias("lease_lines"),
            F.count_if(in_feed(PASS_ON)).alias("pass_on_lines"),
        )
    )
    latest_snapshot = get_latest_snapshot(tables.listing()).withColumn(
        "chosen", F.lit(True)
    )
    return (
        exclude_lock_files(tables.listing())
        .select("snapshot", "run_date")
        .join(line_counts, "snapshot", "left")
        .join(latest_snapshot, "snapshot", "left")
        .fillna({"lease_lines": 0, "pass_on_lines": 0, "chosen": False})
    )


def last_snapshot(tables: InputTables) -> str:
    """Return the name of the workbook to post, or raise `RunRefused` if there is none."""
    latest = get_latest_snapshot(coalesce_if_small(tables.listing())).first()
    if latest is None:
        raise RunRefused(f"no input file is listed in {tables.folder}")
    return latest.snapshot


def get_latest_books(tables: InputTables) -> Books:
    """Return the `Books` for the latest workbook. The scans skip all other workbooks."""
    return tables.books().only([last_snapshot(tables)])


def write_run_tables(
    edition: DraftEdition,
    books: Books,
    summary: KeySample,
    rules: PostingRules,
    *exporters: Callable[[DraftEdition, DataFrame], None],
) -> DataFrame:
    """Write one run's tables, given the `summary` of its lines, and return its stored postings.

    `cost_centers` and `accounts` are the two lookup tables the run used. A single pass over the
    lines produces both the `charges`, which reference accounts by `account_key`, and the `rejected`
    lines. The `postings` are derived from the charges, and any `exporters` run on them concurrently
    with the `warnings` report.
    """
    books = replace(books, mapping=with_account_keys(books.mapping))
    cost_centers, accounts, invoice_blocks = run_concurrently(
        edition.folder.spark,
        partial(edition.write, "cost_centers", books.cost_centers),
        partial(edition.write, "accounts", books.mapping),
        partial(cut_invoices, books, summary),
    )
    enriched_lines = enrich_lines(replace(books, cost_centers=cost_centers), summary)
    outcomes = compute_line_outcomes(enriched_lines, accounts)
    metrics = {"rejected_lines": F.count("reason")}
    stored_outcomes = edition.write_routed(
        OUTCOMES, outcomes, "outcome", outcome_columns(outcomes), metrics
    )
    charges, _ = split_outcomes(stored_outcomes)
    if rejected_count := edition.totals(OUTCOMES)["rejected_lines"]:
        log.warning(
            "%d line(s) could not be posted; see %s",
            rejected_count,
            edition.path(OUTCOMES),
        )

    postings = build_balanced_postings(charges, accounts, invoice_blocks, rules)
    postings = edition.write(
        "postings", postings, totals=control_total_aggregates(rules)
    )
    run_concurrently(
        edition.folder.spark,
        partial(report_residuals, edition, postings, rules),
        *(partial(exporter, edition, postings) for exporter in exporters),
    )
    return postings


def handle_rejected_run(
    spark: SparkSession, schema: str, refusal: RunRefused, strict: bool
) -> DataFrame:
    """Raise the error if `strict` is set; otherwise log it and return an empty DataFrame."""
    if strict:
        raise refusal
    refusal.write_to(log)
    return empty_dataframe(spark, schema)


def _stage_sheets(edition: DraftEdition, postings: DataFrame) -> None:
    manifest = write_invoice_workbooks(edition.staging / SHEETS_FOLDER, postings)
    edition.hand_over(
        manifest.withColumn("path", F.expr(f"'{SHEETS_FOLDER}/' || path")),
        [SHEETS_FOLDER],
    )

"""Reprocess lines rejected for a missing unit by backfilling it from an earlier voucher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.charges import enrich_lines, with_rejection_reason
from postloom.operators.cost_centers import propose_units
from postloom.operators.joins import lookup_join
from postloom.operators.outcomes import compute_line_outcomes, split_outcomes
from postloom.operators.postings import post_enriched_lines, compute_residuals
from postloom.operators.screening import prefilter_reject_candidates
from postloom.operators.snapshots import DELIVERY_KEY
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder


def quarantine_replay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Post rejected lines whose unit can be backfilled as supplements to their invoices.

    Each supplement is balanced independently, so existing postings are unchanged. If its invoice
    has postings, it inherits their segment and continues their numbering. Publishes the returned
    `supplements`, the `released` lines with their unit and its `source_snapshot`, and all other
    rejected lines as `quarantined`, with their remaining rejection reason. Each run overwrites all
    three tables together, so replays are idempotent.
    """
    tables = InputTables(spark, input_dir)
    books = tables.books()
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "quarantine_replay")
    ) as edition:
        # Only invoices with a line missing its unit can get a supplement. Keep all of their lines.
        books, summary = prefilter_reject_candidates(books, together=DELIVERY_KEY)
        outcomes = compute_line_outcomes(enrich_lines(books, summary), books.mapping)
        charges, rejected_lines = split_outcomes(
            materialize(outcomes.sortWithinPartitions("outcome"))
        )
        unit_proposals = propose_units(rejected_lines, tables.voucher(), summary)
        backfill_cols = {
            "unit_no": F.expr("IF(reason = 'no_unit', proposed_unit, unit_no)"),
            "source_snapshot": F.expr("IF(reason = 'no_unit', source_snapshot, NULL)"),
        }
        retried_lines = unit_proposals.withColumns(backfill_cols).drop("proposed_unit")
        retried_lines = materialize(with_rejection_reason(retried_lines, books.mapping))
        released_lines = retried_lines.where("reason IS NULL").drop("reason")
        supplements = post_enriched_lines(released_lines, books.mapping, rules)
        return edition.write_all(
            supplements=_continue_line_numbering(
                supplements, compute_residuals(charges, rules)
            ),
            released=released_lines,
            quarantined=retried_lines.where("reason IS NOT NULL"),
        )["supplements"]


def _continue_line_numbering(supplements: DataFrame, earlier: DataFrame) -> DataFrame:
    """Number supplement lines after their invoice's `earlier` postings and reuse its segment."""
    posted_invoices = earlier.selectExpr(
        *DELIVERY_KEY, "segment AS earlier_segment", "charge_rows"
    )
    return (
        lookup_join(supplements, posted_invoices, DELIVERY_KEY, salt_by="line_no")
        .withColumn("line_no", F.expr("int(line_no + coalesce(charge_rows + 1, 0))"))
        .withColumn("segment", F.coalesce("earlier_segment", "segment"))
        .select(*supplements.columns)
    )

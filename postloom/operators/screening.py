"""Prefilter the input of jobs that analyze rejected lines, to avoid shuffling valid lines."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import functions as F

from postloom.books import Books, workbook_key_columns
from postloom.operators.charges import (
    attach_run_date,
    get_rejected_lines,
    summarize_lines,
)
from postloom.operators.cost_centers import attach_unit, units_fit_broadcast
from postloom.operators.heavy_keys import KeySample
from postloom.operators.sieve import flag_possible_matches
from postloom.storage import materialize


def prefilter_reject_candidates(
    books: Books, together: Sequence[str] = ()
) -> tuple[Books, KeySample]:
    """Return `books` filtered to the lines that posting may reject, and a summary of all lines.

    Every rejected line is kept, along with a few false positives. A line is also kept if it matches
    a line without a unit on the `together` columns.

    The summary pass also collects the billed cost centres. Only those are joined to the cost centre
    map, and a Bloom filter of the ones without a unit then filters the lines in the scan stage. If
    the map is small enough to broadcast, no lines would be shuffled, so all are kept.
    """
    summary = summarize_lines(books.lines)
    if units_fit_broadcast(books.cost_centers):
        return books, summary

    join_keys = ["cost_center_key", *workbook_key_columns(books.cost_centers)]
    together = list(together) or join_keys
    summary, billed_keys = summary.while_grouping(
        list(dict.fromkeys([*join_keys, *together])), F.min("row_no").alias("row_no")
    )
    unmatched_keys = attach_unit(billed_keys, books.cost_centers).where(
        "unit_no IS NULL"
    )
    unmatched_keys = materialize(unmatched_keys.select(together).distinct())
    # Validate with a placeholder unit if the line definitely has one, and a null unit otherwise.
    flagged_lines = attach_run_date(
        flag_possible_matches(books.lines, unmatched_keys, together),
        books.listing,
        "left",
    ).withColumn("unit_no", F.expr("IF(may_match, NULL, 0)"))
    candidates = get_rejected_lines(flagged_lines, books.mapping).select(
        books.lines.columns
    )
    return replace(books, lines=candidates), summary

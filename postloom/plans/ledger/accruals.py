"""Month-end accruals for recurring lease charges that have not been invoiced yet."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.books import Books
from postloom.feeds import LEASE
from postloom.functions.amounts import total
from postloom.functions.periods import billing_month, month_of
from postloom.operators.accounts import find_single_account_codes
from postloom.operators.charges import summarize_lines
from postloom.operators.cost_centers import attach_unit
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import coalesce_if_small, measured
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, observe_totals, resolve_output_folder

log = logging.getLogger(__name__)

DELIVERY_KEY = ("invoice_no", "snapshot")
ACCRUAL_KEY = ("close_month", "vehicle", "charge_code")
# A charge is recurring if it was billed for this many consecutive months just before the close.
RECURRING_MONTHS = 2
IS_UNCODED = "unit_no IS NULL OR account IS NULL"


def month_end_accrual_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Accrue uninvoiced recurring lease charges at each close, and settle them once invoiced.

    Publishes the result as `accruals`, and rows that cannot be posted due to a missing unit or
    account as `uncoded_accruals`. If `run_date` is given, later months are not closed. Each run
    overwrites both tables, so closing a month is idempotent.
    """
    books = InputTables(spark, input_dir).books([LEASE])
    metrics = {
        "uncoded": F.expr(f"count_if({IS_UNCODED})"),
        "accrued_net": total("accrued_net"),
        "open_net": total("accrued_net", where=F.isnull("settled_month")),
    }
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "month_end_accruals")
    ) as edition:
        written_accruals = edition.write(
            "accruals", accruals(books, run_date), totals=metrics
        )
        edition.write("uncoded_accruals", written_accruals.where(IS_UNCODED))
    if uncoded_count := edition.totals("accruals")["uncoded"]:
        uncoded_path = edition.path("uncoded_accruals")
        log.warning(
            "%d accrual(s) lack a unit or an account; see %s",
            uncoded_count,
            uncoded_path,
        )
    return written_accruals


def accruals(books: Books, cutoff_date: date | None = None) -> DataFrame:
    """Accrue vehicle charges billed for the two months before a close but not for the close month.

    Every run month with lines is closed using point-in-time data: the workbooks processed by then
    and, for each invoice, the delivery whose snapshot name sorts last. An accrual takes its amount
    and unit from the previous month's largest line, breaking ties by last snapshot, then last row.
    It is settled at the first later close that has a line for its month, using the largest one.

    All closes are computed in one pass. Each delivery is valid for a range of closes, and a line
    can affect only three: the close of its billing month and the next two.
    """
    runs = books.listing.select("snapshot", month_of("run_date").alias("known_from"))
    if cutoff_date is not None:
        runs = runs.where(F.col("known_from") <= cutoff_date)
    lines = books.lines.join(runs, "snapshot")
    summary = summarize_lines(books.lines)
    validity_ranges, observation = observe_totals(
        _compute_delivery_validity(lines), closes=F.collect_set("known_from")
    )
    superseded = materialize(
        validity_ranges.where("known_until IS NOT NULL").drop("known_from")
    )

    charge_lines = lines.where(
        "vehicle IS NOT NULL AND charge_code IS NOT NULL AND billed_net > 0"
    )
    lines_by_close = (
        lookup_join(charge_lines, superseded, DELIVERY_KEY, salt_by=summary)
        .where("known_until IS NULL OR known_from < known_until")
        .withColumn("billing_month", billing_month(F.col("period")))
        .withColumn("age", F.explode(F.lit(list(range(RECURRING_MONTHS + 1)))))
        .withColumn("close_month", F.add_months("billing_month", "age"))
        .where(F.col("close_month").isin(observation.get["closes"]))
    )
    accounts = measured(
        find_single_account_codes(coalesce_if_small(books.mapping)).drop("feed")
    )
    accruals_with_unit = attach_unit(
        _find_missing_charges(lines_by_close), books.cost_centers, summary
    )
    return lookup_join(accruals_with_unit, accounts, ["charge_code"]).select(
        *ACCRUAL_KEY,
        "unit_no",
        "account",
        "accrued_net",
        "settled_month",
        "settled_net",
    )


def _compute_delivery_validity(lines: DataFrame) -> DataFrame:
    """Compute `known_until` per delivery: the first close with a later-sorting snapshot of it."""
    snapshot_window = Window.partitionBy("invoice_no").orderBy(F.desc("snapshot"))
    superseded_at = F.min("known_from").over(
        snapshot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = lines.select(*DELIVERY_KEY, "known_from").distinct()
    return deliveries.withColumn(
        "known_until", F.when(F.isnotnull("invoice_no"), superseded_at)
    )


def _find_missing_charges(lines_by_close: DataFrame) -> DataFrame:
    """Derive each accrual and its source line from lines billed for `age` months before a close."""
    is_valid_at_close = "known_from <= close_month AND (known_until IS NULL OR close_month < known_until)"
    source_struct = (
        "struct(billed_net AS accrued_net, snapshot, row_no, cost_center_key)"
    )
    is_late = "known_from > close_month"
    arrival_struct = "struct(known_from, -billed_net AS minus_net)"
    prior_months_mask = sum(1 << age for age in range(1, RECURRING_MONTHS + 1))
    return (
        lines_by_close.groupBy(*ACCRUAL_KEY)
        .agg(
            F.expr(
                f"bit_or(shiftleft(1, age)) FILTER (WHERE {is_valid_at_close}) AS billed_months"
            ),
            F.expr(
                f"max({source_struct}) FILTER (WHERE age = 1 AND {is_valid_at_close}) AS source"
            ),
            F.expr(
                f"min({arrival_struct}) FILTER (WHERE age = 0 AND {is_late}) AS arrival"
            ),
        )
        .where(F.col("billed_months") == prior_months_mask)
        .selectExpr(
            *ACCRUAL_KEY,
            "source.*",
            "arrival.known_from AS settled_month",
            "-arrival.minus_net AS settled_net",
        )
    )

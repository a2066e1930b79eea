"""Reports for the month-end close. Only the latest version of a resent invoice is included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import FEEDS, LEASE, Feed
from postloom.functions.amounts import total, totals
from postloom.functions.periods import billing_month, month_index, month_of
from postloom.operators.charges import attach_run_date
from postloom.operators.postings import ledger
from postloom.operators.snapshots import INVOICE_KEY, filter_current_lines
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sources.tables import InputTables

ROLLUP_LEVELS = ("run_month", "segment", "account", "unit_no")


def ledger_rollup(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up the ledger by month, segment, account and unit, with a subtotal at every `depth`."""
    depth = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    measures = ["net", "vat", "gross", "posting_rows", "invoice_count"]
    return (
        _build_monthly_ledger(InputTables(spark, input_dir), FEEDS, rules)
        .rollup(*ROLLUP_LEVELS)
        .agg(
            depth.alias("depth"),
            *totals("net", "vat"),
            F.count("*").alias("posting_rows"),
            F.count_distinct(*INVOICE_KEY).alias("invoice_count"),
        )
        .withColumn("gross", F.expr("net + vat"))
        .select("depth", *ROLLUP_LEVELS, *measures)
    )


def vat_summary(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the tax base and input VAT by month, segment and tax code for the VAT return."""
    entries = _build_monthly_ledger(InputTables(spark, input_dir), FEEDS, rules)
    monthly_totals = entries.groupBy("run_month", "segment", "tax_code").agg(
        total("net").alias("tax_base"),
        total("vat").alias("vat"),
        total("vat", where=F.col("vat") < 0).alias("credited_vat"),
        F.count_distinct(*INVOICE_KEY).alias("invoice_count"),
    )
    ytd_window = Window.partitionBy("segment", "tax_code", F.year("run_month")).orderBy(
        "run_month"
    )
    return monthly_totals.withColumn("vat_year_to_date", F.sum("vat").over(ytd_window))


def prepaid_rollforward(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly lease expense per unit and account, deferring prepaid charges by a month."""
    entries = _build_monthly_ledger(InputTables(spark, input_dir), [LEASE], rules)
    month_offsets = F.expr("explode(array_compact(array(0, accrual_periods)))")
    is_deferred = F.isnotnull("accrual_periods")
    is_release = F.col("months_later") > 0
    return (
        entries.groupBy("unit_no", "account", "run_month", "accrual_periods")
        .agg(*totals("net"))
        .withColumn("months_later", month_offsets)
        .withColumn("ledger_month", F.add_months("run_month", "months_later"))
        .groupBy("unit_no", "account", "ledger_month")
        .agg(
            total("net", where=~is_release).alias("posted_net"),
            total("net", where=is_deferred & ~is_release).alias("deferred_net"),
            total("net", where=is_release).alias("released_net"),
        )
        .withColumn("expense_net", F.expr("posted_net - deferred_net + released_net"))
    )


def period_cutoff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much lease cost is posted outside its billing month."""
    tables = InputTables(spark, input_dir)
    lines = filter_current_lines(tables.lines(LEASE))
    period_totals = lines.groupBy("snapshot", "invoice_no", "period").agg(
        F.count("*").alias("line_count"), *totals("billed_net")
    )
    months_late = F.col("months_late")
    timing = (
        F.when(months_late > 0, "late")
        .when(months_late == 0, "on_time")
        .when(months_late == -1, "prepaid")
        .when(months_late < -1, "early")
        .otherwise("unknown")
    )
    return (
        attach_run_date(period_totals, tables.listing())
        .withColumn("run_month", month_of("run_date"))
        .withColumn("billing_month", billing_month(F.col("period")))
        .withColumn(
            "months_late", month_index("run_month") - month_index("billing_month")
        )
        .groupBy("run_month", "billing_month", "months_late", timing.alias("timing"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            *totals("billed_net"),
        )
    )


def _build_monthly_ledger(
    tables: InputTables, feeds: Sequence[Feed], rules: PostingRules
) -> DataFrame:
    return ledger(tables.books(feeds), rules).withColumn(
        "run_month", month_of("run_date")
    )

"""Line-level invoice checks and audit sampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON
from postloom.functions.amounts import coalesce_zero, vat_rate
from postloom.operators.joins import lookup_join
from postloom.operators.ordering import lower_median, with_running_sheet_total
from postloom.operators.partitioning import measured
from postloom.operators.projections import all_not_null
from postloom.operators.snapshots import filter_current_lines
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import AMOUNT_TYPE, TOTAL_TYPE
from postloom.sources.tables import InputTables
from postloom.storage import materialize

# Lease lines that match on these columns and on the amount represent the same charge.
CHARGE_KEY = ("vehicle", "charge_code", "period")


def line_amount_mismatches(
    spark: SparkSession,
    input_dir: str,
    rules: PostingRules = DEFAULT_RULES,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find lines whose VAT or gross is inconsistent with their net, which inflates residuals."""
    net = coalesce_zero("billed_net")
    vat = coalesce_zero("vat")

    def build_check(name: str, expected: Column, actual: Column) -> list[Column]:
        return [F.lit(name), expected.cast(TOTAL_TYPE), actual.cast(TOTAL_TYPE)]

    checks = F.stack(
        F.lit(2),
        *build_check("vat", F.round(net * vat_rate(F.col("vat_code"), rules), 2), vat),
        *build_check("gross", net + vat, F.col("billed_gross")),
    )
    line_key = ["snapshot", "feed", "row_no"]
    return (
        InputTables(spark, input_dir)
        .all_lines()
        .select(*line_key, "invoice_no", checks.alias("test", "expected", "found"))
        .select(*line_key, "test", "invoice_no", "expected", "found")
        .withColumn("difference", F.expr("found - expected"))
        .where(F.abs("difference") > tolerance)
    )


def duplicate_lease_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate lease charges per vehicle and period, ignoring superseded invoice versions."""
    lines = filter_current_lines(InputTables(spark, input_dir).lines(LEASE))
    first_line = F.min(F.struct("snapshot", "row_no"))
    return (
        lines.where(
            all_not_null(["vehicle", "billed_code", "period"])
            & (F.col("billed_net") > 0)
        )
        .groupBy(*CHARGE_KEY, "billed_net", "invoice_no", "snapshot")
        .agg(F.count("*").alias("line_count"), F.min("row_no").alias("row_no"))
        .groupBy(*CHARGE_KEY, "billed_net")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("invoice_no").alias("invoice_count"),
            first_line["snapshot"].alias("first_snapshot"),
            first_line["row_no"].alias("first_row_no"),
        )
        .where("line_count > 1")
        .withColumn(
            "excess_net", F.expr("billed_net * (line_count - 1)").cast(TOTAL_TYPE)
        )
    )


def credit_line_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each lease credit to the charge of equal amount that it cancels, if one is available.

    Identical charges and their credits are numbered separately in delivery order and matched by
    sequence number (FIFO). This uses each charge at most once and avoids a many-to-many join.
    """
    line_cols = ["snapshot", "row_no", "invoice_no"]
    match_key = [*CHARGE_KEY, "amount"]
    amount_exprs = [
        "billed_net",
        "abs(billed_net) AS amount",
        "billed_net < 0 AS is_credit",
    ]
    lines = (
        InputTables(spark, input_dir)
        .lines(LEASE)
        .selectExpr("feed", *line_cols, *CHARGE_KEY, *amount_exprs)
    )

    credits = lines.where("is_credit")
    charges = lines.where("billed_net > 0")
    credit_keys = measured(
        credits.where(all_not_null(CHARGE_KEY)).select(*match_key).distinct()
    )
    charges = lookup_join(
        charges, credit_keys, match_key, "left_semi", salt_by="row_no"
    )
    candidates = materialize(filter_current_lines(credits.unionByName(charges), lines))

    ranked_lines = candidates.where(all_not_null(CHARGE_KEY)).withColumn(
        "one", F.lit(1)
    )
    ranked_lines = with_running_sheet_total(
        ranked_lines, "one", "turn", [*match_key, "is_credit"], ["snapshot"]
    )
    charge_struct = F.struct(
        *[F.col(name).alias(f"charge_{name}") for name in line_cols]
    )
    pairs = ranked_lines.groupBy(*match_key, "turn").agg(
        F.max(F.when(F.col("is_credit"), F.struct(*line_cols, "billed_net"))).alias(
            "credit"
        ),
        F.max(F.when(~F.col("is_credit"), charge_struct)).alias("charge"),
    )
    null_key_credits = candidates.where(~all_not_null(CHARGE_KEY)).select(
        *line_cols, "billed_net"
    )
    return (
        pairs.where("credit IS NOT NULL")
        .select("credit.*", "charge.*")
        .unionByName(null_key_credits, allowMissingColumns=True)
    )


def pass_on_outliers(
    spark: SparkSession, input_dir: str, deviations: int = 10
) -> DataFrame:
    """Find pass-on lines more than `deviations` median absolute deviations above the median.

    Medians are exact and computed per charge code. Unlike means, they are robust to outliers.
    """
    group_cols = ["charge_code"]
    lines = (
        filter_current_lines(InputTables(spark, input_dir).lines(PASS_ON))
        .where("charge_code IS NOT NULL AND billed_net > 0")
        .select(
            "snapshot", "row_no", "invoice_no", "vehicle", "charge_code", "billed_net"
        )
    )
    amount_counts = materialize(lines.groupBy("charge_code", "billed_net").count())
    medians = materialize(
        lower_median(amount_counts, "billed_net", "median_net", group_cols)
    )
    abs_deviation = F.expr("abs(billed_net - median_net)").cast(AMOUNT_TYPE)
    amount_deviations = amount_counts.join(medians, group_cols).withColumn(
        "distance", abs_deviation
    )
    code_stats = lower_median(
        amount_deviations, "distance", "median_deviation", [*group_cols, "median_net"]
    )
    return lookup_join(
        lines, materialize(code_stats), group_cols, "inner", salt_by="row_no"
    ).where(
        F.col("billed_net")
        > F.col("median_net") + F.col("median_deviation") * deviations
    )


def monetary_unit_sample(
    spark: SparkSession, input_dir: str, interval: int = 100_000
) -> DataFrame:
    """Sample the lines where the cumulative absolute billed net crosses a multiple of `interval`.

    Lines with larger amounts are more likely to be selected. The sample is deterministic.
    """
    line_cols = ["snapshot", "feed", "row_no", "invoice_no", "billed_net"]
    lines = InputTables(spark, input_dir).all_lines().where("billed_net != 0")
    weighted_lines = lines.selectExpr(*line_cols, "abs(billed_net) AS weight")
    return (
        with_running_sheet_total(
            weighted_lines, "weight", "through", group=[], sheet=["snapshot", "feed"]
        )
        .selectExpr(
            *line_cols,
            f"CAST(through AS {TOTAL_TYPE}) AS cumulative_net",
            f"bigint(through) DIV {interval:d} - bigint(through - weight) DIV {interval:d} AS hits",
        )
        .where("hits > 0")
    )

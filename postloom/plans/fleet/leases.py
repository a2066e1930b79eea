"""Month-over-month analysis of each vehicle's lease.

Lines are aggregated to one row per vehicle and month before any window function, so window
partition size is bounded by the number of months, regardless of a vehicle's line count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON
from postloom.functions.amounts import totals
from postloom.functions.periods import billing_month, month_index, month_of
from postloom.operators.charges import attach_run_date
from postloom.operators.snapshots import filter_current_lines
from postloom.sources.tables import InputTables


def lease_billing_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unbilled months within each vehicle's lease so they can be accrued."""
    month_window = Window.partitionBy("vehicle").orderBy("billing_month")
    lag_cols = {
        "previous_month": F.lag("billing_month").over(month_window),
        "previous_net": F.lag("billed_net").over(month_window),
    }
    missing_months = month_index("billing_month") - month_index("previous_month") - 1
    return (
        _get_monthly_charges(InputTables(spark, input_dir))
        .groupBy("vehicle", "billing_month")
        .agg(*totals("billed_net"))
        .withColumns(lag_cols)
        .select(
            "vehicle",
            F.add_months("previous_month", 1).alias("gap_start"),
            F.add_months("billing_month", -1).alias("gap_end"),
            missing_months.alias("missing_months"),
            "previous_net",
        )
        .where("missing_months > 0")
    )


def lease_price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find month-over-month price changes per vehicle and charge code.

    The price is the month's maximum line amount, so duplicate lines and credits do not affect it.
    """
    key_cols = ["vehicle", "charge_code"]
    month_window = Window.partitionBy(*key_cols).orderBy("billing_month")
    is_consecutive = F.lag("billing_month").over(month_window) == F.add_months(
        "billing_month", -1
    )
    previous_price = F.when(is_consecutive, F.lag("price").over(month_window))
    return (
        _get_monthly_charges(InputTables(spark, input_dir))
        .where("billed_code IS NOT NULL")
        .groupBy(*key_cols, "billing_month")
        .agg(F.max("billed_net").alias("price"))
        .select(
            *key_cols, "billing_month", previous_price.alias("previous_price"), "price"
        )
        .where("price != previous_price")
        .withColumn("change_ratio", F.expr("double(price) / double(previous_price)"))
    )


def pass_on_without_lease(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pass-on charges for vehicles not leased that month, with the nearest leased months."""
    tables = InputTables(spark, input_dir)
    pass_on_lines = attach_run_date(
        filter_current_lines(tables.lines(PASS_ON)), tables.listing()
    )
    pass_on_lines = pass_on_lines.where("vehicle IS NOT NULL").select(
        "vehicle", month_of("run_date").alias("run_month"), "billed_net"
    )
    leased_months = _get_monthly_charges(tables).selectExpr(
        "vehicle", "billing_month AS run_month", "billing_month AS leased_month"
    )
    vehicle_window = Window.partitionBy("vehicle")
    nearest_lease_cols = {
        "last_leased_month": F.max("leased_month").over(
            vehicle_window.orderBy("run_month")
        ),
        "next_leased_month": F.min("leased_month").over(
            vehicle_window.orderBy(F.desc("run_month"))
        ),
    }
    return (
        pass_on_lines.unionByName(leased_months, allowMissingColumns=True)
        .groupBy("vehicle", "run_month")
        .agg(
            F.count("*").alias("line_count"),
            *totals("billed_net"),
            F.max("leased_month").alias("leased_month"),
        )
        .withColumns(nearest_lease_cols)
        .where("leased_month IS NULL")
        .drop("leased_month")
    )


def _get_monthly_charges(tables: InputTables) -> DataFrame:
    """Return current lease lines with a positive net and a non-null vehicle and `billing_month`."""
    return (
        filter_current_lines(tables.lines(LEASE))
        .withColumn("billing_month", billing_month(F.col("period")))
        .where("vehicle IS NOT NULL AND billed_net > 0 AND billing_month IS NOT NULL")
    )

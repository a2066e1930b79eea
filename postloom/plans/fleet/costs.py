"""Vehicle cost reports based on the current lines of both feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import LEASE, PASS_ON, in_feed
from postloom.functions.amounts import coalesce_zero, total, totals
from postloom.functions.labels import WHITE_SPACE
from postloom.functions.periods import billing_month, month_index, month_of
from postloom.operators.charges import attach_run_date
from postloom.operators.cost_centers import attach_unit
from postloom.operators.joins import lookup_join
from postloom.operators.snapshots import filter_current_lines
from postloom.sources.tables import InputTables
from postloom.storage import materialize

COST_CHANGE_CAUSES = (
    "added",
    "ended",
    "moved_in",
    "moved_out",
    "changed",
    "no_vehicle",
)


def vehicle_monthly_cost(
    spark: SparkSession, input_dir: str, trailing_months: int = 3
) -> DataFrame:
    """Compute each vehicle's monthly cost, with trailing and running totals.

    Lines are assigned to their billing month, falling back to the run month if it is missing.
    """
    tables = InputTables(spark, input_dir)
    cost_month = F.coalesce(billing_month(F.col("period")), month_of("run_date"))
    vehicle_window = Window.partitionBy("vehicle").orderBy("month_no")
    window_totals = {
        "trailing_net": F.sum("total_net").over(
            vehicle_window.rangeBetween(1 - trailing_months, 0)
        ),
        "running_net": F.sum("total_net").over(vehicle_window),
    }
    return (
        attach_run_date(filter_current_lines(tables.all_lines()), tables.listing())
        .where("vehicle IS NOT NULL")
        .groupBy("vehicle", cost_month.alias("cost_month"))
        .agg(
            total("billed_net", where=in_feed(LEASE)).alias("lease_net"),
            total("billed_net", where=in_feed(PASS_ON)).alias("pass_on_net"),
        )
        .withColumn("total_net", F.expr("lease_net + pass_on_net"))
        .withColumn("month_no", month_index("cost_month"))
        .withColumns(window_totals)
        .drop("month_no")
    )


def plate_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find plates that differ from a more common spelling only in case or whitespace.

    Each variant is treated as a separate vehicle elsewhere, which splits the actual vehicle's
    costs and creates false gaps in its lease.
    """
    spellings = materialize(
        filter_current_lines(InputTables(spark, input_dir).all_lines())
        .where("vehicle IS NOT NULL")
        .groupBy("vehicle")
        .agg(F.count("*").alias("line_count"), *totals("billed_net"))
        .withColumn("plate", F.upper(F.translate("vehicle", WHITE_SPACE, "")))
    )
    canonical_spelling = F.expr(
        "min_by(vehicle, struct(-line_count, vehicle)) AS usual_spelling"
    )
    return (
        lookup_join(
            spellings, spellings.groupBy("plate").agg(canonical_spelling), ["plate"]
        )
        .where("vehicle != usual_spelling")
        .select("vehicle", "usual_spelling", "line_count", "billed_net")
    )


def top_vehicles_per_unit(
    spark: SparkSession, input_dir: str, top: int = 3
) -> DataFrame:
    """Return the `top` most expensive vehicles per ledger unit, with totals for all its vehicles.

    Spark applies the rank limit before the shuffle, so even a large unit shuffles few rows.
    """
    tables = InputTables(spark, input_dir)
    lines = tables.all_lines()
    vehicle_totals = materialize(
        filter_current_lines(attach_unit(lines, tables.cost_centers()), lines)
        .where("unit_no IS NOT NULL AND vehicle IS NOT NULL")
        .groupBy("unit_no", "vehicle")
        .agg(*totals("billed_net"))
    )
    unit_totals = vehicle_totals.groupBy("unit_no").agg(
        total("billed_net").alias("unit_net"), F.count("*").alias("unit_vehicles")
    )
    cost_window = Window.partitionBy("unit_no").orderBy(F.desc("billed_net"), "vehicle")
    rank = F.row_number().over(cost_window).alias("cost_rank")
    ranked_vehicles = vehicle_totals.select("unit_no", rank, "vehicle", "billed_net")
    return ranked_vehicles.where(F.col("cost_rank") <= top).join(unit_totals, "unit_no")


def lease_cost_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each unit's monthly lease cost change by vehicles added, ended, moved or repriced.

    A vehicle belongs to every unit in which it has a line that month. Its cost change in each unit
    is attributed to one cause, so `previous_net` and the six causes sum to `net`.
    """
    tables = InputTables(spark, input_dir)
    lines = tables.lines(LEASE)
    # Emit each month's cost twice: as `now` for that month and as `before` for the next.
    stack_expr = "stack(2, month, cost, NULL, add_months(month, 1), NULL, cost)"
    monthly_costs = (
        filter_current_lines(attach_unit(lines, tables.cost_centers()), lines)
        .groupBy("vehicle", "unit_no", billing_month(F.col("period")).alias("month"))
        .agg(total("billed_net").alias("cost"))
        .where("unit_no IS NOT NULL AND month IS NOT NULL")
        .selectExpr(
            "vehicle", "unit_no", f"{stack_expr} AS (billing_month, now, before)"
        )
        .groupBy("vehicle", "billing_month", "unit_no")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    # Null plates are not compared across units, so partition them by unit as well to avoid skew.
    vehicle_window = Window.partitionBy(
        "vehicle", "billing_month", F.expr("nvl2(vehicle, 0, unit_no)")
    )
    cause = (
        F.when(F.isnull("vehicle"), "no_vehicle")
        .when(F.count("before").over(vehicle_window) == 0, "added")
        .when(F.count("now").over(vehicle_window) == 0, "ended")
        .when(F.isnull("before"), "moved_in")
        .when(F.isnull("now"), "moved_out")
        .otherwise("changed")
    )
    cost_delta = coalesce_zero("now") - coalesce_zero("before")
    return (
        monthly_costs.withColumn("cause", cause)
        .groupBy("unit_no", "billing_month")
        .agg(
            total("before").alias("previous_net"),
            *(
                total(cost_delta, where=F.col("cause") == name).alias(f"{name}_net")
                for name in COST_CHANGE_CAUSES
            ),
            total("now").alias("net"),
        )
    )

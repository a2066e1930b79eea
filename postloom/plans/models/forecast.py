"""Forecast each unit's pass-on costs so that they can be accrued before the invoice arrives."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import PASS_ON
from postloom.functions.amounts import total, totals
from postloom.functions.periods import month_index, month_of
from postloom.operators.charges import attach_run_date
from postloom.operators.cost_centers import attach_unit
from postloom.operators.snapshots import filter_current_lines
from postloom.schemas import TOTAL_TYPE
from postloom.sources.tables import InputTables
from postloom.storage import materialize

# Candidate decay rates: a month's weight relative to the following month. The model selects one by
# backtesting on the most recent months.
DECAY_RATES = (0.5, 0.6, 0.7, 0.8, 0.9)
BACKTEST_MONTHS = 4
# A month's age is counted backwards from the last observed month, so the coming month is -1.
LAST_MONTH, COMING_MONTH = 0, -1


def unit_cost_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each unit's pass-on cost for the coming month, and backtest on the last month.

    A single month is noisy, so the forecast is an exponentially weighted mean of all preceding
    calendar months. A month without lines counts as 0. The decay rate is fitted across all units;
    for the backtest, it is fitted only on the months before the last.
    """
    tables = InputTables(spark, input_dir)
    lines = tables.lines(PASS_ON)
    enriched = attach_run_date(
        attach_unit(lines, tables.cost_centers()), tables.listing()
    )
    costs = materialize(
        filter_current_lines(enriched, lines)
        .where("unit_no IS NOT NULL")
        .groupBy("unit_no", month_of("run_date").alias("month"))
        .agg(*totals("billed_net"))
    )
    # The time series starts at the first month in which anything was billed.
    first_month = F.min(F.when(F.col("billed_net") != 0, F.col("month")))
    month_span = month_index(F.max("month")) - month_index(first_month)
    max_month, max_age = costs.agg(
        F.max("month"), F.coalesce(month_span, F.lit(0))
    ).first()
    last_month = F.lit(max_month).cast("date")
    unit_history = (
        costs.withColumn("age", month_index(last_month) - month_index("month"))
        .groupBy("unit_no")
        .agg(
            total("billed_net", where=F.col("age") == 1).alias("previous_net"),
            total("billed_net", where=F.col("age") == 0).alias("actual_net"),
            F.expr(
                "sort_array(collect_list(struct(age, double(billed_net) AS cost))) AS months"
            ),
        )
        .where("array_max(months.age) > 0")
        .withColumn("oldest", F.lit(max_age))
    )

    errors = _compute_backtest_errors(unit_history)
    return unit_history.select(
        "unit_no",
        last_month.alias("last_month"),
        "previous_net",
        "actual_net",
        _predict_cost(LAST_MONTH, _select_best_decay(errors, LAST_MONTH)).alias(
            "backtest_net"
        ),
        _predict_cost(COMING_MONTH, _select_best_decay(errors, COMING_MONTH)).alias(
            "forecast_net"
        ),
    )


def _predict_cost(target_age: int | str, decay: float | str) -> Column:
    """Predict a unit's cost at `target_age` from all earlier months, or 0 if there are none."""
    weighted_sum = _weighted_cost_sum_sql(
        f"IF(m.age > {target_age}, pow({decay}, m.age - ({target_age}) - 1), 0)"
    )
    total_weight = f"(1 - pow({decay}, oldest - ({target_age}))) / (1 - {decay})"
    return F.expr(f"IF(oldest > {target_age}, {weighted_sum} / ({total_weight}), 0D)")


def _weighted_cost_sum_sql(weight: str) -> str:
    return f"aggregate(months, 0D, (sum, m) -> sum + m.cost * {weight})"


def _compute_backtest_errors(unit_history: DataFrame) -> dict[tuple[int, float], float]:
    """Sum the absolute error across all units for each recent target month and decay rate."""
    actual = F.expr(_weighted_cost_sum_sql("int(m.age = target)"))
    errors = (
        unit_history.withColumn(
            "target", F.explode(F.lit(list(range(BACKTEST_MONTHS + 1))))
        )
        .withColumn("decay", F.explode(F.lit(list(DECAY_RATES))))
        .groupBy("target", "decay")
        .agg(
            total(
                F.abs(_predict_cost("target", "decay") - actual).cast(TOTAL_TYPE)
            ).alias("error")
        )
    )
    return {(row.target, row.decay): float(row.error) for row in errors.collect()}


def _select_best_decay(
    errors: Mapping[tuple[int, float], float], target_age: int
) -> float:
    """Return the decay rate with the lowest backtest error in the months before the target."""
    backtest_ages = range(target_age + 1, target_age + 1 + BACKTEST_MONTHS)
    return min(
        DECAY_RATES,
        key=lambda decay: sum(errors.get((age, decay), 0) for age in backtest_ages),
    )

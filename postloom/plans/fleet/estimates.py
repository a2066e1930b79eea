"""Estimate fleet sizes and prices with mergeable sketches, in one pass and bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.schemas import AMOUNT_TYPE
from postloom.sources.tables import InputTables

# 2 ** 13 HLL registers give a standard error of about 1%; low cardinalities are nearly exact.
DISTINCT_SKETCH_BITS = 13
# This KLL sketch size keeps the normalised rank error within about 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_fleet_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct vehicles per snapshot and customer; a null in either marks a total row."""
    plate_sketch = F.hll_sketch_agg(F.xxhash64("vehicle"), DISTINCT_SKETCH_BITS)
    return (
        InputTables(spark, input_dir)
        .all_lines()
        .where("vehicle IS NOT NULL AND customer_no IS NOT NULL")
        .groupBy("snapshot", "customer_no")
        .agg(F.count("*").alias("line_count"), plate_sketch.alias("plates"))
        .cube("snapshot", "customer_no")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("vehicles"),
        )
    )


def approx_charge_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate billed net quantiles per charge code, as benchmarks for checking invoices.

    Amounts are sketched as integer millionths, so every estimate is an actual billed amount.
    The sketch is non-deterministic: for a frequent code, two runs may return neighbouring amounts.
    """
    net_micros = F.expr("CAST(billed_net * 1000000 AS bigint)")
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.000001 AS {AMOUNT_TYPE}) AS {name}"
        for name, rank in QUANTILES.items()
    ]
    return (
        InputTables(spark, input_dir)
        .all_lines()
        .where("billed_code IS NOT NULL AND billed_net > 0")
        .groupBy("feed", "charge_code")
        .agg(
            F.count("*").alias("line_count"),
            F.min("billed_net").alias("min_net"),
            F.max("billed_net").alias("max_net"),
            F.kll_sketch_agg_bigint(net_micros, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "feed", "charge_code", "line_count", "min_net", *quantile_exprs, "max_net"
        )
    )

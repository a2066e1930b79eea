"""Data quality reports for maintaining the account mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import LEASE
from postloom.functions.amounts import coalesce_zero, totals
from postloom.operators.accounts import (
    TARGET_COLUMNS,
    is_complete_mapping,
    filter_unmapped_rows,
)
from postloom.operators.joins import lookup_join
from postloom.operators.spelling import find_nearest_words
from postloom.sources.tables import InputTables
from postloom.storage import materialize

CHARGE_CODE_KEY = ("feed", "charge_code")


def mapping_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each mapped code is duplicated, conflicting, incomplete or unused."""
    tables = InputTables(spark, input_dir)
    mapping = tables.all_mappings()
    mapping_stats = mapping.groupBy(*CHARGE_CODE_KEY).agg(
        F.count("*").alias("mapping_rows"),
        F.count_distinct(F.struct(*TARGET_COLUMNS)).alias("distinct_targets"),
        F.count_if(~is_complete_mapping()).alias("incomplete_rows"),
    )
    # Pre-aggregate by snapshot: max(snapshot) on the raw lines would make Spark sort them all.
    usage_stats = (
        tables.all_lines()
        .groupBy(*CHARGE_CODE_KEY, "snapshot")
        .agg(F.count("*").alias("line_count"), *totals("billed_net"))
        .groupBy(*CHARGE_CODE_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            *totals("billed_net"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )
    zero_filled_cols = {
        name: coalesce_zero(name) for name in ("line_count", "billed_net")
    }
    return lookup_join(mapping_stats, usage_stats, CHARGE_CODE_KEY).withColumns(
        zero_filled_cols
    )


def nearest_mapped_codes(
    spark: SparkSession, input_dir: str, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each unmapped lease code to the closest mapped code to suggest a correction."""
    tables = InputTables(spark, input_dir)
    mapping = tables.mapping(LEASE)
    lines = tables.lines(LEASE).where("billed_code IS NOT NULL")
    code_counts = lines.groupBy(*CHARGE_CODE_KEY).agg(F.count("*").alias("line_count"))
    unmapped_codes = materialize(
        filter_unmapped_rows(code_counts, mapping).drop("feed")
    )

    mapped_codes = mapping.select("charge_code").where("charge_code IS NOT NULL")
    matches = find_nearest_words(
        unmapped_codes.select("charge_code"), mapped_codes, max_distance
    )
    suggestions = matches.toDF("charge_code", "nearest_code", "distance")
    return unmapped_codes.join(suggestions, "charge_code", "left")

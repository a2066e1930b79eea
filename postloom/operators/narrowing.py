"""Reduce the shuffle size of invoice lines with lossless encoding and column reordering."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.partitioning import fits_broadcast, coalesce_if_small
from postloom.schemas import TEXT_TYPE

# Columns that vary between lines of the same invoice and cost centre.
LINE_SPECIFIC_COLUMNS = {
    "vat_code",
    "charge_code",
    "code_no",
    "account_key",
    "row_no",
    "billed_net",
    "vat",
}


def reorder_columns_for_compression(lines: DataFrame) -> DataFrame:
    """Move line-specific columns last, so that shared values are adjacent and compress better."""
    return lines.select(
        sorted(lines.columns, key=lambda name: name in LINE_SPECIFIC_COLUMNS)
    )


def apply_with_encoded_codes(
    lines: DataFrame, mapping: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the lines, dictionary-encoding charge codes where possible.

    `transform` may shuffle the lines and add columns, but must not read the charge code, which is
    the widest column. If the mapping is small enough to broadcast, the codes it contains are
    encoded as integers for the shuffle and decoded afterwards.
    """
    if dict(lines.dtypes)["charge_code"] != TEXT_TYPE or not fits_broadcast(mapping):
        result = transform(reorder_columns_for_compression(lines))
    else:
        code_no = F.row_number().over(Window.partitionBy("feed").orderBy("charge_code"))
        codes = coalesce_if_small(mapping).selectExpr(
            "feed", "string(charge_code) AS charge_code"
        )
        codes = F.broadcast(codes.distinct().withColumn("code_no", code_no))
        joined = lines.join(codes, ["feed", "charge_code"], "left")
        unknown_code = F.when(F.isnull("code_no"), F.col("charge_code"))
        encoded = joined.withColumn("unknown_code", unknown_code).drop("charge_code")
        result = (
            transform(reorder_columns_for_compression(encoded))
            .join(codes, ["feed", "code_no"], "left")
            .withColumn("charge_code", F.coalesce("charge_code", "unknown_code"))
            .drop("code_no", "unknown_code")
        )
    return result.select(*dict.fromkeys([*lines.columns, *result.columns]))

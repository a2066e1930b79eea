"""Group identically mapped charge codes into equivalence classes to reduce key cardinality."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.books import workbook_key_columns
from postloom.operators.accounts import charge_code_key, with_account_keys
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import coalesce_if_small, measured
from postloom.storage import materialize

UNMAPPED_CLASS = 0


def merge_equivalent_codes(
    lines: DataFrame, *mappings: DataFrame
) -> tuple[DataFrame, ...]:
    """Return the lines followed by each mapping, with `charge_code` replaced by its class ID.

    Codes share a class if, in every mapping, they have the same multiset of accounts and the same
    number of incomplete rows. Codes absent from all mappings form one class, and null codes stay
    null. The lines therefore produce the same charges and rejection reasons as before encoding.
    """
    keyed_mappings = [with_account_keys(mapping) for mapping in mappings]
    keys = charge_code_key(keyed_mappings[0])
    worksheet_keys = [*workbook_key_columns(keyed_mappings[0]), "feed"]
    targets = (
        mapping.selectExpr(*keys, f"struct({index} AS mapping, account_key) AS target")
        for index, mapping in enumerate(keyed_mappings)
    )
    targets_window = Window.partitionBy(*worksheet_keys).orderBy("targets")
    classes = materialize(
        coalesce_if_small(
            reduce(DataFrame.union, targets).where("charge_code IS NOT NULL")
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("target")).alias("targets"))
        .withColumn("code_class", F.dense_rank().over(targets_window))
        .withColumn(
            "first_code", F.min("charge_code").over(targets_window.rangeBetween(0, 0))
        )
        .selectExpr(*keys, "code_class", "charge_code = first_code AS leads")
    )

    def encode_codes(df: DataFrame) -> DataFrame:
        class_id = F.when(
            F.isnotnull("charge_code"), F.coalesce("code_class", F.lit(UNMAPPED_CLASS))
        )
        return df.withColumn("charge_code", class_id).drop("code_class", "leads")

    representatives = (
        lookup_join(mapping, classes.where("leads"), keys, "inner")
        for mapping in keyed_mappings
    )
    return encode_codes(lookup_join(lines, classes, keys)), *map(
        measured, map(encode_codes, representatives)
    )

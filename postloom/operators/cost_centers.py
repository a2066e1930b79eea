"""Map supplier cost-centre keys to ledger units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.books import workbook_key_columns
from postloom.operators.heavy_keys import KeySample
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import fits_broadcast


def build_cost_center_map(voucher: DataFrame) -> DataFrame:
    """Return the unit from the first voucher row per workbook and key, even if it is null."""
    return voucher.groupBy(*workbook_key_columns(voucher), "cost_center_key").agg(
        F.min_by("unit_no", "row_no").alias("unit_no"), F.min("row_no").alias("row_no")
    )


def units_fit_broadcast(cost_centers: DataFrame) -> bool:
    """Return whether `attach_unit` can use a broadcast join and avoid shuffling the lines."""
    keys = ["cost_center_key", *workbook_key_columns(cost_centers)]
    return fits_broadcast(cost_centers.select(*keys, "unit_no"))


def attach_unit(
    lines: DataFrame,
    cost_centers: DataFrame,
    summary: KeySample | None = None,
    in_lots: bool = False,
) -> DataFrame:
    """Add `unit_no` with a null-safe join to the cost-centre map; null if the key is unmatched.

    If the map is too large to broadcast, the hot cost centres found in `summary` are salted.
    For `in_lots`, see `lookup_join`.
    """
    keys = ["cost_center_key", *workbook_key_columns(cost_centers)]
    units = cost_centers.select(*keys, "unit_no")
    return lookup_join(lines, units, keys, salt_by=summary or "row_no", in_lots=in_lots)


def attach_unit_to_small_input(lines: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Like `attach_unit`, for a small input. A semi join first prunes the map to its keys."""
    keys = ["cost_center_key", *workbook_key_columns(cost_centers)]
    pruned_map = lookup_join(
        cost_centers, F.broadcast(lines.select(*keys)), keys, "left_semi"
    )
    return lookup_join(lines, pruned_map.select(*keys, "unit_no"), keys)


def propose_units(
    lines: DataFrame, voucher: DataFrame, summary: KeySample | None = None
) -> DataFrame:
    """Add `proposed_unit` and `source_snapshot` from the key's latest unit as of each snapshot.

    Both are null if there is no such unit or the key is null. The forward fill runs over one row
    per key and snapshot rather than over the lines, which are scanned twice.
    """
    keys = ["snapshot", "cost_center_key"]
    non_null_rows = voucher.where("cost_center_key IS NOT NULL AND unit_no IS NOT NULL")
    known_units = build_cost_center_map(non_null_rows).selectExpr(
        *keys, "struct(unit_no AS proposed_unit, snapshot AS source_snapshot) AS source"
    )
    as_of_window = Window.partitionBy("cost_center_key").orderBy(
        "snapshot", F.isnull("source")
    )
    proposals = (
        known_units.unionByName(
            lines.select(*keys).distinct(), allowMissingColumns=True
        )
        .withColumn("latest", F.last("source", ignorenulls=True).over(as_of_window))
        .where("source IS NULL")
        .select(*keys, "latest.*")
    )
    return lookup_join(lines, proposals, keys, salt_by=summary or "row_no")

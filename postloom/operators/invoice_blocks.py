"""Range-partition large invoices into blocks by line order, before any charge is shuffled.

Block boundaries come from the `KeySample` of the lines. Sampling is safe because the boundaries
only affect how evenly the blocks are sized, never the resulting postings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.books import invoice_key_columns
from postloom.feeds import FEEDS
from postloom.operators.accounts import line_order_with_account_key
from postloom.operators.heavy_keys import KeySample
from postloom.operators.joins import lookup_join

# Maximum number of boundaries across all large invoices; beyond that, the block size grows.
MAX_BLOCK_BOUNDARIES = 20_000
SAMPLES_PER_BLOCK = 32


def line_order() -> Column:
    """Return the key that sorts an invoice's charges in posting order, prepaid before current."""
    sort_exprs = (
        f"IF(feed = '{feed.name}', {'NOT prepaid' if expr == 'prepaid' else expr}, NULL)"
        for feed in FEEDS
        for expr in line_order_with_account_key(feed)
    )
    return F.expr(f"struct({', '.join(sort_exprs)})")


def invoice_sort_key(df: DataFrame) -> list[str]:
    """Return `invoice_key_columns`, invoice number first: Spark sorts fastest on its first key."""
    return invoice_key_columns(df)[::-1]


@dataclass(frozen=True)
class InvoiceBlocks:
    """Block boundaries for the large invoices in an input.

    `keys` identify an invoice, and exclude `snapshot` if all deliveries of an invoice are combined.
    `cuts` holds those keys and a sorted array of at most `longest` boundaries (`line_order`
    values), or is None if no invoice is large.
    """

    keys: list[str]
    cuts: DataFrame | None = None
    longest: int = 0

    @classmethod
    def of(
        cls,
        summary: KeySample,
        enrich_sample: Callable[[DataFrame], DataFrame],
        across_deliveries: bool = False,
    ) -> "InvoiceBlocks":
        """Compute boundaries for the large invoices in `summary` without rescanning its input.

        `enrich_sample` adds the columns required by `line_order` to a bounded sample.
        """
        spark = summary.rows.sparkSession
        keys = invoice_sort_key(summary.rows)
        if across_deliveries:
            keys.remove("snapshot")
        large_invoices = (
            summary.heavy_keys(keys).where("invoice_no IS NOT NULL").toArrow()
        )
        if not len(large_invoices):
            return cls(keys)

        block_size = max(
            summary.limit,
            pc.sum(large_invoices["key_rows"]).as_py() * 2 // MAX_BLOCK_BOUNDARIES,
        )
        samples_per_block = min(SAMPLES_PER_BLOCK, isqrt(block_size))
        downsampled = summary.thinned(
            max(block_size // (samples_per_block * summary.weight), 1)
        )
        sample = lookup_join(
            downsampled,
            F.broadcast(spark.createDataFrame(large_invoices)),
            keys,
            "left_semi",
        )
        boundaries = (
            enrich_sample(sample.limit(samples_per_block * MAX_BLOCK_BOUNDARIES))
            .select(*keys, line_order().alias("cut"))
            .withColumn(
                "draw", F.row_number().over(Window.partitionBy(*keys).orderBy("cut"))
            )
            .where(f"draw % {samples_per_block} = 0")
            .limit(MAX_BLOCK_BOUNDARIES)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
            .toArrow()
        )
        if not len(boundaries):
            return cls(keys)
        max_length = pc.max(pc.list_value_length(boundaries["cuts"])).as_py()
        return cls(keys, F.broadcast(spark.createDataFrame(boundaries)), max_length)

    def assign(self, charges: DataFrame, how: str = "left") -> DataFrame:
        """Add `block`, the number of boundaries at or before the charge; null for unsplit invoices.

        With `how="inner"`, only charges of split invoices are kept. The binary search is unrolled
        so that generated code runs it on the broadcast array without copying the array.
        """
        df = lookup_join(charges, self.cuts, self.keys, how).withColumns(
            {"line_order": line_order(), "block": F.expr("IF(cuts IS NULL, NULL, 0)")}
        )
        for step in (1 << bit for bit in reversed(range(self.longest.bit_length()))):
            boundary_reached = f"get(cuts, block + {step - 1}) <= line_order"
            df = df.withColumn(
                "block", F.expr(f"block + IF({boundary_reached}, {step}, 0)")
            )
        return df.drop("cuts", "line_order")

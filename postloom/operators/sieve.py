"""Selective joins for many or wide rows, such as matching files against a list of file names.

If the materialized `lookup_df` is too large to broadcast, a fixed-size Bloom filter is broadcast
instead. Results are exact at any size. Beyond some tens of millions of keys the filter saturates,
and all rows are shuffled as in a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import fits_broadcast
from postloom.storage import materialize

# Maximum number of 64-bit words in the Bloom filter, regardless of the lookup table's size.
BLOOM_FILTER_WORDS = 1 << 20


def bloom_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Run a `lookup_join` that shuffles only the rows whose first join key may match."""
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df, keys[:1])
    joined = lookup_join(candidates, lookup_df, keys, how, salt_by)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str | None = None
) -> DataFrame:
    """Run a left semi `lookup_join` that avoids shuffling `df`.

    A first pass over just the keys finds the Bloom filter's false positives. Candidate rows are
    shuffled only if there are too many false positives to broadcast.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, "left_semi")
    candidates, _ = _split_by_bloom_filter(df, lookup_df, keys)
    false_positives = materialize(
        lookup_join(candidates.select(*keys).distinct(), lookup_df, keys, "left_anti")
    )
    return lookup_join(candidates, false_positives, keys, "left_anti", salt_by)


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`: true for all rows with keys in `lookup_df`, plus a few false positives."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({hash_expr}, {BLOOM_FILTER_WORDS}) AS word")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask}) AS filled")
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "word", "left")
    may_match = F.expr(f"(({bit_mask}) & ~coalesce(filled, 0)) = 0")
    return probed.select(*df.columns, may_match.alias("may_match"))


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `lookup_df` and rows that definitely do not."""
    probed = flag_possible_matches(df, lookup_df, keys)
    may_match = F.col("may_match")
    return probed.where(may_match).select(df.columns), probed.where(~may_match).select(
        df.columns
    )

"""Map supplier charge codes to ledger accounts.

Charges are aggregated and sorted by `account_key`, an order-preserving integer surrogate key for
the account columns. Those columns hold long strings, so they are joined back after the shuffles.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.books import workbook_key_columns
from postloom.feeds import ACCOUNT_COLUMNS, FEEDS, Feed, case_by_feed
from postloom.functions.amounts import coalesce_zero
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import coalesce_if_small
from postloom.operators.projections import all_not_null

# The columns that a charge code maps to. `charge_desc` is null for every lease code.
TARGET_COLUMNS = ("charge_desc", *ACCOUNT_COLUMNS)
RANK_BITS = 32


def charge_code_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a charge code in `df`."""
    return [*workbook_key_columns(df), "feed", "charge_code"]


def is_complete_mapping() -> Column:
    """Return a predicate for mapping rows with no nulls in their feed's account columns."""
    return case_by_feed(lambda feed: all_not_null(feed.account_columns))


def line_order_with_account_key(feed: Feed) -> list[str]:
    """Return the feed's SQL sort expressions, with `account_key` replacing the account columns.

    The account columns may form two contiguous groups. The key's high bits encode the first group.
    """
    key_exprs = iter([f"shiftright(account_key, {RANK_BITS})", "account_key"])
    groups = groupby(feed.line_order, lambda name: name in TARGET_COLUMNS)
    return [
        expr
        for is_target, group in groups
        for expr in ([next(key_exprs)] if is_target else group)
    ]


def with_account_keys(mapping: DataFrame) -> DataFrame:
    """Add `account_key` to each mapping row; null if the row is incomplete or has no code.

    The high bits hold the rank over the first group of account columns in the feed's line order,
    and the low bits the rank over all of them. Keys are only valid within one mapping of one feed,
    which is a single worksheet and so fits in a window partition. A mapping that already has keys
    is returned unchanged.
    """
    if "account_key" in mapping.columns:
        return mapping

    def build_rank_sql(num_groups: int) -> str:
        order_by = ", ".join(
            f"IF(feed = '{feed.name}', {name}, NULL)"
            for feed in FEEDS
            for group in _contiguous_account_columns(feed)[:num_groups]
            for name in group
        )
        partition_by = ", ".join([*workbook_key_columns(mapping), "feed"])
        return f"bigint(dense_rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))"

    key = F.expr(f"shiftleft({build_rank_sql(1)}, {RANK_BITS}) | {build_rank_sql(2)}")
    is_valid = is_complete_mapping() & F.isnotnull("charge_code")
    return coalesce_if_small(mapping).withColumn("account_key", F.when(is_valid, key))


def attach_account_keys(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add `account_key` by joining each line to every complete mapping row for its code.

    Lines with no match or a null code are dropped, and duplicate mapping rows duplicate the
    amounts. Use `faulty_codes` first to check that each line has exactly one mapping row.
    """
    valid_mapping = with_account_keys(mapping).where("account_key IS NOT NULL")
    return lookup_join(lines, valid_mapping, charge_code_key(mapping), "inner")


def attach_accounts(charges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the `TARGET_COLUMNS` by looking up each charge's `account_key` in `mapping`."""
    keys = ["account_key", *workbook_key_columns(mapping), "feed"]
    accounts = with_account_keys(mapping).selectExpr(*keys, *TARGET_COLUMNS).distinct()
    return lookup_join(charges, accounts, keys)


def filter_unmapped_rows(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the rows whose code has no mapping row, using a null-safe anti join."""
    keys = charge_code_key(mapping)
    return lookup_join(df, mapping.select(*keys), keys, "left_anti")


def line_count_aggregates(lines: DataFrame) -> list[Column]:
    """Return the `line_count` and minimum `row_no` aggregates for raw or pre-aggregated lines."""
    count = F.sum("line_count") if "line_count" in lines.columns else F.count("*")
    return [count.alias("line_count"), F.min("row_no").alias("row_no")]


def aggregate_code_usage(lines: DataFrame) -> DataFrame:
    """Return the line count and first row number per workbook, feed and charge code."""
    usage = lines.groupBy(*charge_code_key(lines)).agg(*line_count_aggregates(lines))
    return usage.withColumnRenamed("row_no", "first_row_no")


def find_unmapped_codes(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the `aggregate_code_usage` rows for codes missing from the mapping."""
    return filter_unmapped_rows(aggregate_code_usage(lines), mapping)


def faulty_codes(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the usage of codes that fail a run: those with zero or multiple `mapping_rows`."""
    keys = charge_code_key(mapping)
    mapping_counts = (
        coalesce_if_small(mapping)
        .groupBy(*keys)
        .agg(F.count("*").alias("mapping_rows"))
    )
    return (
        lookup_join(aggregate_code_usage(lines), mapping_counts, keys)
        .withColumn("mapping_rows", coalesce_zero("mapping_rows"))
        .where("mapping_rows != 1")
    )


def find_single_account_codes(mapping: DataFrame) -> DataFrame:
    """Return the codes that map to exactly one distinct account, with that `account`."""
    return (
        mapping.where(all_not_null(["charge_code", "account"]))
        .groupBy(*charge_code_key(mapping))
        .agg(F.min("account").alias("account"), F.max("account").alias("highest"))
        .where("account = highest")
        .drop("highest")
    )


def upsert_mapping(mapping: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed code with its latest change, and insert new codes."""
    keys = charge_code_key(mapping)
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("row_no"))
    latest_changes = (
        changes.where("charge_code IS NOT NULL")
        .withColumn("recency", F.row_number().over(latest_first))
        .where("recency = 1")
        .select(*mapping.columns)
    )
    return latest_changes.unionByName(
        mapping.join(changes.select(*keys), keys, "left_anti")
    )


def _contiguous_account_columns(feed: Feed) -> list[list[str]]:
    """Return the contiguous groups of account columns in the feed's line order."""
    groups = groupby(feed.line_order, lambda name: name in TARGET_COLUMNS)
    return [list(group) for is_target, group in groups if is_target]

"""Rename input columns to the library's names, and normalize both feeds to a common schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.feeds import Feed
from postloom.functions.labels import strip_code
from postloom.schemas import AMOUNT_TYPE, TEXT_TYPE, Sheet


def project_sheet(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Rename a stored sheet's columns and cast them to their declared types.

    Position columns (site, snapshot, row number) are kept and other undeclared columns are dropped.
    Under ANSI mode, Spark's default, casting non-numeric text to a number raises an error.
    """
    position_cols = [
        name for name in ("site_id", "snapshot", "row_no") if name in df.columns
    ]
    cast_exprs = [
        f"CAST({field.stored_name} AS {field.type}) AS {field.name}"
        for field in sheet.fields
    ]
    return df.selectExpr(*position_cols, *cast_exprs)


def to_stored_schema(df: DataFrame, sheet: Sheet, *position_cols: str) -> DataFrame:
    """Reverse `project_sheet`: select `position_cols`, then the fields under their stored names."""
    return df.selectExpr(
        *position_cols, *[f"{f.name} AS {f.stored_name}" for f in sheet.fields]
    )


def normalize_lines(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize one feed's invoice lines, preserving the raw charge code in `billed_code`."""
    raw_lines = df.withColumn("billed_code", F.col("charge_code").cast(TEXT_TYPE))
    return _to_common_schema(
        raw_lines, feed, {"period": TEXT_TYPE, "billed_gross": AMOUNT_TYPE}
    )


def normalize_mapping(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize one feed's account mapping."""
    return _to_common_schema(
        df, feed, {"charge_desc": TEXT_TYPE, "accrual_note": TEXT_TYPE}
    )


def _to_common_schema(
    df: DataFrame, feed: Feed, optional_types: dict[str, str]
) -> DataFrame:
    """Add `feed`, strip padded codes, and fill missing optional columns with null."""
    missing_cols = [name for name in optional_types if name not in df.columns]
    columns = {name: F.lit(None).cast(optional_types[name]) for name in missing_cols}
    if feed.padded_codes:
        columns["charge_code"] = strip_code("charge_code")
    return df.withColumns({**columns, "feed": F.lit(feed.name)})


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the lines, or the mappings, of several feeds, casting charge codes to text."""
    charge_code = F.col("charge_code").cast(TEXT_TYPE)
    cast_dfs = (df.withColumn("charge_code", charge_code) for df in dfs)
    return reduce(DataFrame.unionByName, cast_dfs)


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that no column is null, in a form that Spark pushes down through joins."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))

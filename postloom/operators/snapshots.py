"""Select and compare workbook snapshots. They are always ordered by name, never by timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import max_rows_per_key, measured

# Prefix of the lock file that a spreadsheet program creates for an open workbook.
LOCK_FILE_PREFIX = "~$"
INVOICE_KEY = ("feed", "invoice_no")
DELIVERY_KEY = (*INVOICE_KEY, "snapshot")
CHUNK_KEY = (*DELIVERY_KEY, "stretch")


def exclude_lock_files(files: DataFrame, name_col: str = "snapshot") -> DataFrame:
    """Filter out lock files. All other files are kept, regardless of extension."""
    return files.where(~F.col(name_col).startswith(LOCK_FILE_PREFIX))


def get_latest_snapshot(
    files: DataFrame, name_col: str = "snapshot", per: Sequence[str] = ()
) -> DataFrame:
    """Return the file name that sorts last in each non-empty `per` group, ignoring lock files."""
    latest = (
        exclude_lock_files(files, name_col)
        .groupBy(*per)
        .agg(F.max(name_col).alias(name_col))
    )
    return latest.where(F.col(name_col).isNotNull())


def list_snapshot_names(df: DataFrame) -> list[str]:
    """Return the sorted snapshot names. Collects one name per delivery, regardless of its size."""
    return sorted(row.snapshot for row in df.select("snapshot").distinct().collect())


def filter_current_lines(
    lines: DataFrame, all_lines: DataFrame | None = None
) -> DataFrame:
    """Keep each invoice's lines from its latest snapshot, and all lines without an invoice number.

    If the lines have been filtered or joined, pass the original ones as `all_lines`.
    """
    resent_chunks = _find_resent_chunks(
        _split_into_chunks(lines if all_lines is None else all_lines, "row_no")
    )
    superseded = resent_chunks.where("next_snapshot IS NOT NULL")
    return lookup_join(
        _split_into_chunks(lines, "row_no"), superseded, CHUNK_KEY, "left_anti"
    ).drop("stretch")


def find_resent_rows(df: DataFrame, position_col: str = "row_no") -> DataFrame:
    """Return all rows of resent invoices, with `previous_snapshot` and `next_snapshot`.

    `position_col` is a column that numbers the rows of a delivery.
    """
    df = _split_into_chunks(df, position_col)
    return lookup_join(df, _find_resent_chunks(df), CHUNK_KEY, "inner").drop("stretch")


def align_with_previous_delivery(
    df: DataFrame, position_col: str = "row_no"
) -> DataFrame:
    """Align each resent invoice with its previous delivery, so that a group-by can compare them.

    A row appears under its own `snapshot` with `sign` 1 if there is an earlier delivery, and under
    the next delivery's `snapshot` with `sign` -1. `previous_snapshot` names the older of the two.
    """
    comparison_pairs = """inline(array(
        named_struct('newer', snapshot, 'older', previous_snapshot, 'sign', 1),
        named_struct('newer', next_snapshot, 'older', snapshot, 'sign', -1)))"""
    return (
        find_resent_rows(df, position_col)
        .selectExpr("*", comparison_pairs)
        .where("newer IS NOT NULL AND older IS NOT NULL")
        .drop("snapshot", "previous_snapshot", "next_snapshot")
        .withColumnsRenamed({"newer": "snapshot", "older": "previous_snapshot"})
    )


def _split_into_chunks(df: DataFrame, position_col: str) -> DataFrame:
    """Split each delivery into chunks of consecutive rows (`stretch`) to avoid hot join keys."""
    return df.withColumn(
        "stretch", F.expr(f"{position_col} DIV {max_rows_per_key(df)}")
    )


def _find_resent_chunks(df: DataFrame) -> DataFrame:
    """Return the chunk keys of resent invoices, with their previous and next snapshots.

    The window runs over distinct chunk keys rather than rows, and collects one name per delivery.
    """
    return measured(
        df.where("invoice_no IS NOT NULL")
        .select(*CHUNK_KEY)
        .distinct()
        .withColumn(
            "snapshots",
            F.collect_set("snapshot").over(Window.partitionBy(*INVOICE_KEY)),
        )
        .where("size(snapshots) > 1")
        .selectExpr(
            *CHUNK_KEY,
            "array_max(filter(snapshots, other -> other < snapshot)) AS previous_snapshot",
            "array_min(filter(snapshots, other -> other > snapshot)) AS next_snapshot",
        )
    )

"""Input tables for a posting run, and the key columns that distinguish runs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def workbook_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row's workbook.

    Operators join and group on these keys, so the same code posts an archive of workbooks
    (`snapshot`) or many independent sites (`site_id` too). A mapping has at most `site_id`.
    """
    return [name for name in ("site_id", "snapshot") if name in df.columns]


def invoice_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a single delivery of an invoice."""
    return [*workbook_key_columns(df), "feed", "invoice_no"]


@dataclass(frozen=True)
class Books:
    """The input tables for posting, using the library's standard column names.

    `listing` holds each workbook's `run_date`; lines from unlisted workbooks are not posted.
    `lines` and `mapping` hold one or both feeds, in the schema produced by `operators.projections`.
    `cost_centers` maps each cost-centre key to its `unit_no`.
    """

    listing: DataFrame
    lines: DataFrame
    cost_centers: DataFrame
    mapping: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Books":
        """Apply the same transformation to all four tables."""
        return Books(
            *map(transform, (self.listing, self.lines, self.cost_centers, self.mapping))
        )

    def only(self, snapshots: Sequence[str]) -> "Books":
        """Filter to the given snapshots, with a predicate that is pushed down to the file scans."""
        snapshot_filter = F.col("snapshot").isin(list(snapshots))
        return replace(
            self,
            listing=self.listing.where(snapshot_filter),
            lines=self.lines.where(snapshot_filter),
            cost_centers=self.cost_centers.where(snapshot_filter),
        )

    def dated(self, run_date: date | None) -> "Books":
        """Override `run_date` for every workbook; None keeps the dates in `listing`."""
        if run_date is None:
            return self
        return replace(
            self, listing=self.listing.withColumn("run_date", F.lit(run_date))
        )

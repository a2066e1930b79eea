"""Readers for the head office's input tables, each stored as `<name>.parquet` in one folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postloom import schemas
from postloom.books import Books
from postloom.feeds import FEEDS, LEASE, Feed
from postloom.operators.cost_centers import build_cost_center_map
from postloom.operators.partitioning import coalesce_if_small
from postloom.operators.projections import (
    normalize_lines,
    normalize_mapping,
    project_sheet,
    union_feeds,
)


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables with their declared schemas and normalizes their column names."""

    spark: SparkSession
    folder: str

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a raw table without renaming its columns."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _sheet(self, sheet: schemas.Sheet, *position_fields: str) -> DataFrame:
        schema = ", ".join([*position_fields, sheet.stored_schema])
        return project_sheet(self.read(sheet.table, schema), sheet)

    def listing(self) -> DataFrame:
        """Read the listing of delivered files and their posting dates, including lock files."""
        return self.read("snapshot_files", schemas.LISTING_SCHEMA)

    def voucher(self) -> DataFrame:
        """Read the voucher rows from all workbooks."""
        return self._sheet(schemas.VOUCHER_SHEET, schemas.SHEET_POSITION_SCHEMA)

    def cost_centers(self) -> DataFrame:
        """Build the cost-centre map for every workbook."""
        return build_cost_center_map(coalesce_if_small(self.voucher()))

    def lines(self, feed: Feed) -> DataFrame:
        """Read one feed's invoice lines from all workbooks."""
        return normalize_lines(
            self._sheet(feed.sheet, schemas.SHEET_POSITION_SCHEMA), feed
        )

    def all_lines(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Union the invoice lines of the given feeds, with charge codes as strings."""
        return union_feeds(map(self.lines, feeds))

    def mapping(self, feed: Feed) -> DataFrame:
        """Read one feed's account mapping."""
        return normalize_mapping(self._sheet(feed.mapping), feed)

    def all_mappings(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Union the account mappings of the given feeds, with charge codes as strings."""
        return union_feeds(map(self.mapping, feeds))

    def mapping_changes(self) -> DataFrame:
        """Read pending changes to the lease mapping. `row_no` gives their order of entry."""
        return normalize_mapping(
            self._sheet(schemas.LEASE_ACCOUNT_CHANGES, "row_no bigint"), LEASE
        )

    def site_files(self) -> DataFrame:
        """Read the raw, undecoded files of all sites."""
        return self.read("site_files", schemas.SITE_FILES_SCHEMA)

    def books(self, feeds: Sequence[Feed] = FEEDS) -> Books:
        """Read all inputs required to post the given feeds."""
        lines_df = self.all_lines(feeds)
        mapping_df = self.all_mappings(feeds)
        return Books(self.listing(), lines_df, self.cost_centers(), mapping_df)


@dataclass(frozen=True)
class StreamingInputTables(InputTables):
    """Reads each input table as a stream from a folder that receives new Parquet files."""

    files_per_batch: int = 1000

    def read(self, table: str, schema: str) -> DataFrame:
        # Use a glob that matches only this path so that the table can also be a single file.
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(f"{self.folder}/{table}[.]parquet")
        )

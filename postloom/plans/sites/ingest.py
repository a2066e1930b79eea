"""Load the sites' workbooks into typed tables.

In addition to its result, each job publishes rows with an invalid cell as `quarantined_rows`, and
unreadable files and sheets as `unusable_sheets`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import FEEDS
from postloom.functions.periods import utc_date
from postloom.operators.cost_centers import build_cost_center_map
from postloom.operators.projections import to_stored_schema
from postloom.schemas import (
    DELIVERED_SHEETS,
    LEASE_SHEET,
    PASS_ON_SHEET,
    VOUCHER_SHEET,
    Sheet,
)
from postloom.sinks.editions import DraftEdition, new_edition
from postloom.sinks.files import write_files
from postloom.sinks.formats import workbook_format
from postloom.sources import workbooks
from postloom.sources.folders import office_files, site_files
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Maps each header in a cost center workbook to its source column.
COST_CENTER_SHEET = {
    "Kostsenternummer": "cost_center_key",
    "Kostsenter, beskrivelse": "unit_no",
}


def lease_sheet_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lease lines of every delivered workbook into the table `lease_sheet`."""
    return _ingest_sheet(spark, input_dir, output_dir, LEASE_SHEET)


def pass_on_sheet_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pass-on lines of every delivered workbook into the table `pass_on_sheet`."""
    return _ingest_sheet(spark, input_dir, output_dir, PASS_ON_SHEET)


def voucher_sheet_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the voucher rows of every delivered workbook into the table `voucher_sheet`."""
    return _ingest_sheet(spark, input_dir, output_dir, VOUCHER_SHEET)


def mapping_workbook_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both manually maintained account mappings of every site into the table `mappings`."""
    scan = workbooks.scan_workbooks(
        workbooks.mapping_files(site_files(spark, input_dir))
    )
    return _ingest(scan, "mappings", workbooks.mapping_rows, output_dir)


def site_cost_center_maps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each site's cost center map from the voucher in its latest workbook.

    Publishes the table `cost_centers` and replaces each site's `<output_dir>/maps/<site>.xlsx`. A
    voucher with an invalid cell produces no map, because the quarantined row could be the one that
    determines a key's unit. Such sites, and those without a readable voucher, keep their previous
    workbook and are listed in `sites_without_map`.
    """
    files = site_files(spark, input_dir)
    latest_files = workbooks.get_latest_delivered_files(files)
    scan = materialize(workbooks.scan_workbooks(latest_files, [VOUCHER_SHEET]))
    is_valid = (F.col("status") == workbooks.OK) & (F.col("bad_rows") == 0)
    valid_files = (
        workbooks.summarize_sheets(scan).where(is_valid).select(*workbooks.FILE_KEY)
    )
    cost_centers = build_cost_center_map(
        workbooks.get_valid_sheet_rows(scan, VOUCHER_SHEET)
    )

    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "site_cost_centers")
    ) as edition:
        cost_centers = edition.write_all(
            cost_centers=cost_centers.join(valid_files, "site_id"),
            sites_without_map=files.select("site_id")
            .distinct()
            .join(valid_files, "site_id", "anti"),
            **workbooks.build_error_tables(scan),
        )["cost_centers"]
        _write_map_workbooks(
            edition, valid_files.select("site_id").join(cost_centers, "site_id", "left")
        )
    return cost_centers


def office_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all of one office's workbooks into the Parquet tables that the other jobs read.

    The published edition can be used directly as the input folder for those jobs. Each workbook's
    run date is its last-modified date in UTC. Unreadable input is skipped with a warning. Returns
    the workbook listing.
    """
    files = office_files(spark, input_dir)
    delivered_files = workbooks.filter_delivered_files(files)
    files_to_scan = delivered_files.unionByName(workbooks.mapping_files(files))
    scan = materialize(workbooks.scan_workbooks(files_to_scan))

    def build_table(sheet: Sheet, *position_exprs: str) -> DataFrame:
        return to_stored_schema(
            workbooks.get_valid_sheet_rows(scan, sheet), sheet, *position_exprs
        )

    snapshot_expr = "file_name AS snapshot"
    tables = {
        sheet.table: build_table(sheet, snapshot_expr, "row_no")
        for sheet in DELIVERED_SHEETS
    }
    tables |= {feed.mapping.table: build_table(feed.mapping) for feed in FEEDS}
    dated_files = delivered_files.withColumn("run_date", utc_date("modified_at"))
    tables["snapshot_files"] = dated_files.selectExpr(
        snapshot_expr, "run_date", "modified_at"
    )
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "office_tables")
    ) as edition:
        edition.write_all(**{f"{name}.parquet": df for name, df in tables.items()})
        for name, errors in edition.write_all(
            **workbooks.build_error_tables(scan)
        ).items():
            if not errors.isEmpty():
                log.warning("some input was left out; see %s", edition.path(name))
    return InputTables(spark, edition.folder.uri).listing()


def _ingest_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None, sheet: Sheet
) -> DataFrame:
    files = workbooks.filter_delivered_files(site_files(spark, input_dir))
    scan = workbooks.scan_workbooks(files, [sheet])
    return _ingest(
        scan,
        sheet.table,
        lambda df: workbooks.get_valid_sheet_rows(df, sheet),
        output_dir,
    )


def _ingest(
    scan: DataFrame,
    table: str,
    extract_rows: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    """Publish the typed rows and the error tables, parsing the workbooks only once."""
    spark, scan = scan.sparkSession, materialize(scan)
    with new_edition(spark, resolve_output_folder(spark, output_dir, table)) as edition:
        return edition.write_all(
            **{table: extract_rows(scan)}, **workbooks.build_error_tables(scan)
        )[table]


def _write_map_workbooks(edition: DraftEdition, cost_centers: DataFrame) -> None:
    # Each map comes from a single worksheet, so it fits in one window partition and one output sheet.
    position = F.row_number().over(Window.partitionBy("site_id").orderBy("row_no"))
    rows = cost_centers.withColumn("position", position)
    file_format = workbook_format(COST_CENTER_SHEET, rows, "position")
    path = F.expr("concat('maps/', site_id, '.xlsx')")
    manifest = write_files(edition.staging, rows, path, "position", file_format)
    edition.hand_over(manifest, replaced=manifest.where("part = 0").select("path"))

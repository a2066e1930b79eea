"""Inspect the sites' delivered files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.operators.ordering import with_rank
from postloom.sources.folders import site_files
from postloom.sources.workbooks import (
    FILE_KEY,
    OK,
    filter_delivered_files,
    scan_workbooks,
    summarize_sheets,
)
from postloom.storage import materialize


def site_file_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each site's files by name, flagging the one a run selects and any newer ones it skips.

    A newer file that is skipped usually has an unpadded month in its name or is an accidental copy.
    """
    delivered_files = filter_delivered_files(site_files(spark, input_dir))
    files = materialize(delivered_files.select(*FILE_KEY, "modified_at", "size_bytes"))

    selected_mtimes = files.groupBy("site_id").agg(
        F.max_by("modified_at", "file_name").alias("chosen_at")
    )
    joined = lookup_join(files, selected_mtimes, ["site_id"], salt_by="file_name")
    return with_rank(
        joined, "name_rank", ["site_id"], [F.desc("file_name")]
    ).selectExpr(
        *files.columns,
        "CAST(name_rank AS int) AS name_rank",
        "name_rank = 1 AS chosen",
        "modified_at > chosen_at AS newer_than_chosen",
    )


def workbook_structure_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the read status and row counts for each delivered file and sheet."""
    summary = summarize_sheets(
        scan_workbooks(filter_delivered_files(site_files(spark, input_dir)))
    )
    is_readable = F.col("status") == OK
    return summary.withColumns(
        {name: F.when(is_readable, F.col(name)) for name in ("data_rows", "bad_rows")}
    )


def bad_number_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the location of each invalid cell in a numeric column so that it can be corrected."""
    scan = scan_workbooks(filter_delivered_files(site_files(spark, input_dir)))
    return scan.select(*FILE_KEY, "sheet", "row_no", F.inline("bad_cells"))

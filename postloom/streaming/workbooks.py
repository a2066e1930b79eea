"""Ingest the sites' workbooks as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.feeds import FEEDS
from postloom.functions.amounts import total
from postloom.schemas import DELIVERED_SHEETS, TOTAL_TYPE, VOUCHER_SHEET
from postloom.sinks.editions import is_already_published, new_edition, read_appended
from postloom.sources import workbooks
from postloom.storage import materialized
from postloom.streaming.batches import process_available_batches

LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = (
    "site_id bigint, file_name string, sheet string, loaded boolean, loaded_rows bigint, "
    f"quarantined_rows bigint, billed_net {TOTAL_TYPE}"
)


def load_workbooks(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Append each incoming workbook's three sheets to their tables and return the load log.

    Rows with an invalid cell go to `quarantined_rows`, and files with an unusable sheet are stored
    in full in `quarantined_files`. Each batch publishes all its tables as one edition with an
    idempotency key, so replays of a published batch are skipped. Read the tables with
    `sinks.editions.read_appended`. Small parts are compacted as they accumulate.
    """
    spark = files_df.sparkSession

    def append_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        if is_already_published(spark, output_dir, idempotency_key):
            return
        with materialized(workbooks.scan_workbooks(batch_df)) as scan:
            tables = {
                sheet.table: workbooks.get_valid_sheet_rows(scan, sheet)
                for sheet in DELIVERED_SHEETS
            }
            tables |= {
                LOAD_LOG: _build_load_log(scan),
                **workbooks.build_error_tables(scan),
            }
            bad_files_df = batch_df.join(
                tables["unusable_sheets"], list(workbooks.FILE_KEY), "left_semi"
            )
            with new_edition(spark, output_dir, idempotency_key) as edition:
                edition.append_all(**tables, quarantined_files=bad_files_df)

    process_available_batches(
        workbooks.filter_delivered_files(files_df), output_dir, append_batch
    )
    return read_appended(spark, output_dir, LOAD_LOG, LOAD_LOG_SCHEMA)


def _build_load_log(scan: DataFrame) -> DataFrame:
    """Build one log row per file and sheet, with the loaded billed net as a control total."""
    billed_net_exprs = [
        F.when(
            F.col("sheet") == sheet.tab,
            F.get("numbers", sheet.names.index("billed_net")),
        )
        for sheet in (feed.sheet for feed in FEEDS)
    ]
    loaded_net = total(F.coalesce(*billed_net_exprs), where=~workbooks.has_bad_cell())
    return workbooks.summarize_sheets(scan, loaded_net.alias("billed_net")).select(
        *workbooks.FILE_KEY,
        "sheet",
        (F.col("status") == workbooks.OK).alias("loaded"),
        F.expr("data_rows - bad_rows AS loaded_rows"),
        F.col("bad_rows").alias("quarantined_rows"),
        F.when(F.col("sheet") != VOUCHER_SHEET.tab, F.col("billed_net")).alias(
            "billed_net"
        ),
    )

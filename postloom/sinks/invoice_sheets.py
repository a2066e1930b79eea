"""One import file per invoice, at `[<site>/konteringsark/]<feed>/<invoice number>.<extension>`.

Each feed has a folder of its own because both feeds may use the same invoice number.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.layout import IMPORT_SHEET
from postloom.operators.partitioning import max_rows_per_key, repartition_by_keys
from postloom.schemas import POSTINGS_SCHEMA
from postloom.sinks.files import write_files
from postloom.sinks.formats import (
    csv_format,
    csv_header,
    extract_cell_text,
    workbook_format,
)
from postloom.storage import Location, empty_dataframe, python_file_system

# The directory that the accounting system imports from.
SHEETS_FOLDER = "konteringsark"
LEFTMOST_HEADERS = {
    source: header for header, source in reversed(IMPORT_SHEET.items()) if source
}


def site_sheets_folder() -> Column:
    """Return the directory that holds each site's import files."""
    return F.concat_ws("/", "site_id", F.lit(SHEETS_FOLDER))


def sheet_path(invoices: DataFrame, extension: str) -> Column:
    """Return each invoice's file path, relative to the output directory."""
    folders = (
        [site_sheets_folder(), "feed"] if "site_id" in invoices.columns else ["feed"]
    )
    return F.concat(
        F.concat_ws("/", *folders, F.url_encode("invoice_no")), F.lit(f".{extension}")
    )


def write_invoice_workbooks(folder: Location, postings: DataFrame) -> DataFrame:
    """Write postings from one snapshot (or one per site) as workbooks and return part metadata."""
    file_format = workbook_format(IMPORT_SHEET, postings, "line_no")
    return write_files(
        folder, postings, sheet_path(postings, "xlsx"), "line_no", file_format
    )


def with_rendered_values(postings: DataFrame) -> DataFrame:
    """Replace segment, account and amounts with the values parsed from rendered workbook rows."""
    dtypes = dict(postings.dtypes)
    parsed_columns = {
        source: extract_cell_text(F.col("record"), IMPORT_SHEET, source).cast(
            dtypes[source]
        )
        for source in ("segment", "account", "net", "vat", "gross")
    }
    record = workbook_format(IMPORT_SHEET, postings, "line_no").record
    return (
        postings.withColumn("record", record).withColumns(parsed_columns).drop("record")
    )


def write_invoice_csv(folder: Location, postings: DataFrame) -> DataFrame:
    """Write postings from one snapshot (or one per site) as CSV files and return part metadata."""
    file_format = csv_format(IMPORT_SHEET, part_rows=max_rows_per_key(postings))
    return write_files(
        folder, postings, sheet_path(postings, "csv"), "line_no", file_format
    )


def read_invoice_csv(folder: Location, parts_df: DataFrame) -> DataFrame:
    """Read CSV files back as postings, numbering each record by its position in the file.

    Fields may contain newlines, so files can only be split at the part boundaries in `parts_df`.
    """
    cumulative_window = Window.partitionBy("path").orderBy("part")
    splits_df = (
        parts_df.withColumn("length", F.col("bytes") - len(csv_header(IMPORT_SHEET)))
        .withColumn(
            "skipped_bytes", F.sum("length").over(cumulative_window) - F.col("length")
        )
        .withColumn(
            "skipped_records",
            F.sum("records").over(cumulative_window) - F.col("records"),
        )
    )
    fields = ", ".join(f"{name} string" for name in (*LEFTMOST_HEADERS, "path"))
    records_df = repartition_by_keys(splits_df, "path", "part").mapInArrow(
        partial(_read_csv_splits, folder.uri), f"{fields}, line_no bigint"
    )
    template_df = empty_dataframe(parts_df.sparkSession, POSTINGS_SCHEMA).drop(
        "snapshot"
    )
    return (
        records_df.withColumn("feed", F.expr("split_part(path, '/', -2)"))
        .withColumn(
            "invoice_no", F.expr("split_part(split_part(path, '/', -1), '.', 1)")
        )
        .selectExpr(*(f"CAST({name} AS {dtype})" for name, dtype in template_df.dtypes))
    )


def _read_csv_splits(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each split using its file's header row, which must contain every expected column."""
    filesystem, folder = python_file_system(uri)
    headers = list(LEFTMOST_HEADERS.values())
    header_bytes = len(csv_header(IMPORT_SHEET))
    options = {
        "read_options": csv.ReadOptions(use_threads=False),
        "parse_options": csv.ParseOptions(newlines_in_values=True),
        "convert_options": csv.ConvertOptions(
            include_columns=headers,
            column_types=dict.fromkeys(headers, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    }
    for split in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{split['path']}") as stream:
            content = stream.read(header_bytes)
            content += stream.read_at(
                split["length"], header_bytes + split["skipped_bytes"]
            )
        records = csv.read_csv(pa.BufferReader(content), **options)
        first_line_no = split["skipped_records"] + 1
        yield from (
            records.rename_columns(list(LEFTMOST_HEADERS))
            .append_column("path", pa.repeat(split["path"], len(records)))
            .append_column(
                "line_no", pa.array(range(first_line_no, first_line_no + len(records)))
            )
            .to_batches()
        )

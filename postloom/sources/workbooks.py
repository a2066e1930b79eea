"""Decode workbooks into rows in parallel, one file at a time per executor core.

Python only extracts cell text. Numbers are parsed, validated and cast by Spark expressions.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postloom.feeds import FEEDS
from postloom.functions.numbers import parse_number, plain_number_sql
from postloom.listing import get_filesystem
from postloom.operators.accounts import TARGET_COLUMNS
from postloom.operators.partitioning import (
    has_split_per_core,
    measured,
    repartition_by_keys,
)
from postloom.operators.projections import normalize_mapping, union_feeds
from postloom.operators.sieve import bloom_semi_join
from postloom.operators.snapshots import get_latest_snapshot, exclude_lock_files
from postloom.schemas import (
    DATA_FOLDER,
    DELIVERED_SHEETS,
    MAPPING_FOLDER,
    TEXT_TYPE,
    Field,
    Sheet,
)
from postloom.sources import xlsx
from postloom.storage import python_file_system

FILE_KEY = ("site_id", "file_name")
MAPPING_SHEETS = {feed.mapping_file: feed.mapping for feed in FEEDS}

# Headers must match exactly. This Spark conf is a JSON object mapping aliases to expected headers.
HEADER_ALIASES_SETTING = "spark.postloom.headerAliases"

# Sheet statuses reported by a scan.
OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_HEADER = "missing_header"

ROWS_PER_BATCH = 10_000
SCAN_RECORD_TYPE = pa.struct(
    {
        "site_id": pa.int64(),
        "file_name": pa.string(),
        "table": pa.string(),
        "sheet": pa.string(),
        "status": pa.string(),
        "missing_headers": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def filter_delivered_files(files_df: DataFrame) -> DataFrame:
    """Keep the files in the sites' data folders, excluding lock files."""
    return exclude_lock_files(
        files_df.where(F.col("folder") == DATA_FOLDER), "file_name"
    )


def get_latest_delivered_files(files_df: DataFrame) -> DataFrame:
    """Return each site's latest delivered file by name, which is the input to its next run."""
    delivered_df = filter_delivered_files(files_df)
    latest_df = measured(
        get_latest_snapshot(delivered_df, "file_name", per=["site_id"])
    )
    return bloom_semi_join(delivered_df, latest_df, FILE_KEY)


def mapping_files(files_df: DataFrame) -> DataFrame:
    """Return the two account mapping files in each site's mapping folder."""
    is_mapping = F.col("file_name").isin(*MAPPING_SHEETS)
    return files_df.where((F.col("folder") == MAPPING_FOLDER) & is_mapping)


def scan_workbooks(
    files_df: DataFrame, sheets: Sequence[Sheet] = DELIVERED_SHEETS
) -> DataFrame:
    """Decode `sheets` from every data file, and the first tab from every mapping file.

    Emits one record per file and sheet, with a `status` and a null `row_no`. If the status is `ok`,
    also emits one record per data row, with its `cells` as strings in field order, the parsed
    `numbers`, and the `bad_cells` that failed numeric parsing. `table` identifies the sheet type.
    Corrupt files do not fail the scan; the reader's exception is recorded in `error`.

    Files are decoded in the tasks that read them. Only URIs are shuffled beforehand, unless the
    input is too small to use all cores, in which case the file contents are repartitioned.
    """
    aliases = json.loads(files_df.sparkSession.conf.get(HEADER_ALIASES_SETTING, "{}"))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_struct_array():
                yield from _decode_file(file.as_py(), sheets, aliases)

    source_col = "content" if "content" in files_df.columns else "uri"
    files_df = files_df.select(*FILE_KEY, "folder", source_col)
    if source_col == "uri" or not has_split_per_core(files_df):
        files_df = repartition_by_keys(files_df, *FILE_KEY)
    decoded_df = files_df.mapInArrow(
        decode_partition, from_arrow_type(SCAN_RECORD_TYPE)
    )
    return _parse_numeric_cells(decoded_df, [*sheets, *MAPPING_SHEETS.values()])


def get_valid_sheet_rows(scan: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the typed data rows for one sheet type, excluding rows with an invalid cell."""
    cast_exprs = [
        f"CAST({'cells' if field.type == TEXT_TYPE else 'numbers'}[{i}] AS {field.type}) AS {field.name}"
        for i, field in enumerate(sheet.fields)
    ]
    valid_df = scan.where(F.col("table") == sheet.table).where(
        "array_size(bad_cells) = 0"
    )
    return valid_df.selectExpr(*FILE_KEY, "row_no", *cast_exprs)


def mapping_rows(scan: DataFrame) -> DataFrame:
    """Union the typed rows from both feeds' mapping workbooks."""
    mappings_df = union_feeds(
        normalize_mapping(get_valid_sheet_rows(scan, feed.mapping), feed)
        for feed in FEEDS
    )
    return mappings_df.select(
        "site_id", "feed", "row_no", "charge_code", *TARGET_COLUMNS
    )


def has_bad_cell() -> Column:
    """Return a predicate matching data rows with a cell that failed to parse."""
    return F.array_size("bad_cells") > 0


def build_error_tables(scan: DataFrame) -> dict[str, DataFrame]:
    """Build the two error tables for a scan, keyed by table name.

    `quarantined_rows` contains data rows with an invalid cell, with the raw text of all cells.
    `unusable_sheets` lists sheets that produced no rows because the sheet or file cannot be read.
    """
    sheet_key = [*FILE_KEY, "table"]
    bad_rows_df = scan.where(has_bad_cell())
    bad_sheets_df = scan.where(F.col("status") != OK)
    return {
        "quarantined_rows": bad_rows_df.select(
            *sheet_key, "row_no", "cells", "bad_cells"
        ),
        "unusable_sheets": bad_sheets_df.select(
            *sheet_key, "status", "missing_headers", "error"
        ),
    }


def summarize_sheets(scan: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file and sheet with its status, row counts and any `extra_aggs`."""
    return scan.groupBy(*FILE_KEY, "sheet", "status", "missing_headers").agg(
        F.count("row_no").alias("data_rows"),
        F.count_if(has_bad_cell()).alias("bad_rows"),
        *extra_aggs,
    )


def _parse_numeric_cells(decoded_df: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Add `numbers` and `bad_cells` by parsing each numeric cell as its field's type.

    Plain number formats take a codegen fast path. Only rows with other formats use the full parser.
    """

    def field_array_sql(field_sql: Callable[[str, Field], str]) -> str:
        def when_clause(sheet: Sheet) -> str:
            exprs = (
                field_sql(f"cells[{i}]", field) for i, field in enumerate(sheet.fields)
            )
            return f"WHEN '{sheet.table}' THEN array({', '.join(exprs)})"

        return f"CASE table {' '.join(map(when_clause, sheets))} END"

    def parse_cell(cell: Column, field: Column) -> Column:
        return F.when(field["type"] != TEXT_TYPE, parse_number(cell, field["type"]))

    fast_path_sql = field_array_sql(
        lambda cell, f: (
            "NULL" if f.type == TEXT_TYPE else plain_number_sql(cell, f.type)
        )
    )
    unparsed_sql = field_array_sql(
        lambda cell, f: f"{f.type != TEXT_TYPE} AND {cell} IS NOT NULL AND plain_{cell} IS NULL"
    )
    fields_sql = field_array_sql(
        lambda _, f: f"struct('{f.header}' AS header, '{f.type}' AS type)"
    )
    bad_cells_sql = f"""transform(
        filter(arrays_zip(fields, cells, numbers),
               c -> c.fields.type != '{TEXT_TYPE}' AND c.cells IS NOT NULL AND c.numbers IS NULL),
        c -> struct(c.fields.header AS header, c.cells AS cell_text))"""
    numbers = F.when(F.col("is_plain"), F.col("plain_cells"))
    return (
        decoded_df.selectExpr("*", f"{fast_path_sql} AS plain_cells")
        .selectExpr(
            "*",
            f"cells IS NOT NULL AND NOT array_contains({unparsed_sql}, true) AS is_plain",
        )
        .selectExpr("*", f"IF(is_plain, NULL, {fields_sql}) AS fields")
        .withColumn(
            "numbers", numbers.otherwise(F.zip_with("cells", "fields", parse_cell))
        )
        .selectExpr(
            *decoded_df.columns,
            "numbers",
            f"IF(is_plain, array(), {bad_cells_sql}) AS bad_cells",
        )
    )


def _decode_file(
    file: dict, sheets: Sequence[Sheet], aliases: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Decode one file into Arrow record batches.

    Batches are buffered until a sheet has been fully read, so a partially corrupt sheet produces no
    data rows. The file format limits a sheet to about a million rows, which bounds the buffer.
    """
    if file["folder"] == MAPPING_FOLDER:
        sheets = [MAPPING_SHEETS[file["file_name"]]]
    content = file["content"] if "content" in file else _read_file_bytes(file["uri"])
    get_workbook = cache(lambda: xlsx.Workbook(content))
    for sheet in sheets:
        sheet_key = (file["site_id"], file["file_name"], sheet.table, sheet.tab)
        try:
            batches = _to_record_batches(
                sheet_key, _read_sheet(get_workbook(), sheet, aliases)
            )
        except xlsx.DAMAGE as exc:
            batches = _to_record_batches(
                sheet_key, [(UNREADABLE, None, None, None)], ascii(exc)
            )
        yield from batches


def _read_file_bytes(uri: bytes) -> bytes:
    """Read a file's bytes. I/O errors fail the task rather than marking the file as corrupt."""
    parent, _, name = os.fsdecode(uri).rpartition("/")
    filesystem, folder = python_file_system(parent)
    with get_filesystem(filesystem, name).open_input_file(f"{folder}/{name}") as stream:
        return stream.read()


def _read_sheet(
    workbook: xlsx.Workbook, sheet: Sheet, aliases: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield a sheet's records as `(status, missing_headers, row_no, cells)` tuples."""
    tab = sheet.tab or next(iter(workbook.tabs))
    if tab not in workbook.tabs:
        yield MISSING_SHEET, None, None, None
        return
    rows = workbook.rows(tab)
    row_number, headers = next(rows, (0, {}))
    reversed_headers = sorted(headers.items(), reverse=True) if row_number == 1 else []
    column_by_header = {
        aliases.get(header, header): column for column, header in reversed_headers
    }
    if missing_headers := sorted(set(sheet.headers) - set(column_by_header)):
        yield MISSING_HEADER, "|".join(missing_headers), None, None
        return

    yield OK, None, None, None
    columns = [column_by_header[header] for header in sheet.headers]
    for row_number, row in rows:
        if any(cells := list(map(row.get, columns))):
            yield OK, None, row_number - 1, cells


def _to_record_batches(
    sheet_key: tuple, records: Iterable[tuple], error: str | None = None
) -> list[pa.RecordBatch]:
    chunks = batched(
        ((*sheet_key, *record, error) for record in records), ROWS_PER_BATCH
    )
    return [
        pa.RecordBatch.from_struct_array(pa.array(chunk, SCAN_RECORD_TYPE))
        for chunk in chunks
    ]

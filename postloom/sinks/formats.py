"""Text, CSV and Excel workbook formats for `write_files`."""

import csv
import io
import re
import shutil
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, chain
from string import ascii_uppercase
from typing import BinaryIO
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.sinks.files import FileFormat

# Maps each header to its source column, or to None for a blank column.
Headers = Mapping[str, str | None]

# A worksheet is limited to 1,048,576 rows, including the header row.
MAX_ROWS_PER_PART = 1_048_575
RECORDS_PER_WRITE = 1_000
# Per RFC 4180, embedded quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches characters that XML cannot represent, and underscores that would start an escape sequence.
ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff_]((?<!_)|(?=x[0-9a-fA-F]{4}))"
)
# ECMA-376 namespaces, media types and cell markup.
SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
TEXT_CELL_TAGS = (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
NUMBER_CELL_TAGS = ("><v>", "</v></c>")


def csv_header(headers: Headers) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(headers)
    return buffer.getvalue().encode()


def csv_format(headers: Headers, part_rows: int) -> FileFormat:
    """Return a UTF-8 CSV format with a header row. Nulls are written as empty fields."""
    values = ", ".join(
        source_col or "CAST(NULL AS string)" for source_col in headers.values()
    )
    record = F.to_csv(F.expr(f"struct({values})"), CSV_DIALECT)
    return text_format(record, part_rows, csv_header(headers))


def text_format(line: Column, part_rows: int, header: bytes = b"") -> FileFormat:
    """Return a UTF-8 text format with one line per row."""

    def write(stream: BinaryIO, records: Iterator[str]) -> None:
        stream.write(header)
        for chunk in batched(records, RECORDS_PER_WRITE):
            stream.write(("\n".join(chunk) + "\n").encode())

    def merge(stream: BinaryIO, pieces: Iterator[BinaryIO]) -> None:
        stream.write(header)
        for part_file in pieces:
            part_file.seek(len(header))
            shutil.copyfileobj(part_file, stream)

    return FileFormat(line, part_rows, write, merge)


def workbook_format(
    headers: Headers, df: DataFrame, position: str, part_rows: int = MAX_ROWS_PER_PART
) -> FileFormat:
    """Return an .xlsx format. Strings become text cells, numbers numeric cells; nulls are omitted.

    After every `part_rows` rows, a new worksheet is started with the same headers.
    """
    dtypes = dict(df.dtypes)
    row_number = f"CAST(({position} - 1) % {part_rows} + 2 AS string)"
    header_xml, cells = "", []
    for index, (title, source_col) in enumerate(headers.items()):
        cell_prefix = f'<c r="{_column_letters(index)}'
        header_xml += f'{cell_prefix}1"{escape(title).join(TEXT_CELL_TAGS)}'
        if source_col is None:
            continue
        if dtypes[source_col] == "string":
            open_tag, close_tag = TEXT_CELL_TAGS
            value = f"replace(replace(replace({source_col}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
        else:
            (open_tag, close_tag), value = (
                NUMBER_CELL_TAGS,
                f"CAST({source_col} AS string)",
            )
        cells.append(
            f"""concat('{cell_prefix}', {row_number}, '"{open_tag}', {value}, '{close_tag}')"""
        )
    record = f"""concat_ws('', '<row r="', {row_number}, '">', {", ".join(cells)}, '</row>')"""
    sheet_prefix = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData><row r="1">{header_xml}</row>'

    def write(stream: BinaryIO, records: Iterator[str]) -> None:
        with zipfile.ZipFile(stream, "w") as package:
            content = chain([sheet_prefix], records, ["</sheetData></worksheet>"])
            _write_part(package, "xl/worksheets/sheet1.xml", content)
            _write_package_metadata(package, sheets=1)

    return FileFormat(F.expr(record), part_rows, write, _merge_workbooks)


def extract_cell_text(record: Column, headers: Headers, source_col: str) -> Column:
    """Extract the text of the leftmost `source_col` cell in a workbook row, or null if absent."""
    letters = _column_letters(list(headers.values()).index(source_col))
    text = F.nullif(
        F.regexp_extract(record, f'<c r="{letters}[0-9]+".*?>([^<]*)</', 1), F.lit("")
    )
    for character in "<>&":
        text = F.replace(text, F.lit(escape(character)), F.lit(character))
    return text


def _merge_workbooks(stream: BinaryIO, pieces: Iterator[BinaryIO]) -> None:
    """Merge single-sheet workbooks into one workbook without decompressing the worksheets."""
    entries = []
    for sheet_number, part_file in enumerate(pieces, start=1):
        entry = zipfile.ZipFile(part_file).infolist()[0]
        part_file.seek(len(entry.FileHeader()))
        entry.filename = f"xl/worksheets/sheet{sheet_number}.xml"
        entry.header_offset, entry.flag_bits = stream.tell(), 0
        stream.write(entry.FileHeader())
        stream.write(part_file.read(entry.compress_size))
        entries.append(entry)
    with zipfile.ZipFile(stream, "w") as package:
        package.infolist().extend(entries)
        _write_package_metadata(package, len(entries))


def _write_package_metadata(package: zipfile.ZipFile, sheets: int) -> None:
    """Write the workbook, relationship and content type parts for `sheets` worksheets."""

    def render_per_sheet(template: str) -> str:
        return "".join(template.replace("#", str(n)) for n in range(1, sheets + 1))

    def render_relationships(content: str) -> str:
        return f'<Relationships xmlns="{PACKAGE_NAMESPACE}/relationships">{content}</Relationships>'

    def render_override(part: str, part_type: str) -> str:
        media_type = f"{MEDIA_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"
        return f'<Override PartName="/xl/{part}.xml" ContentType="{media_type}"/>'

    sheets_xml = render_per_sheet('<sheet name="Sheet#" sheetId="#" r:id="rId#"/>')
    rel_template = f'<Relationship Id="rId#" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet#.xml"/>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            render_per_sheet(rel_template)
        ),
        "_rels/.rels": render_relationships(
            f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>'
        ),
        "[Content_Types].xml": (
            f'<Types xmlns="{PACKAGE_NAMESPACE}/content-types">'
            f'<Default Extension="rels" ContentType="{MEDIA_TYPE_PREFIX}package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            + render_override("workbook", "sheet.main")
            + render_per_sheet(render_override("worksheets/sheet#", "worksheet"))
            + "</Types>"
        ),
    }
    for name, content in parts.items():
        _write_part(package, name, [content])


def _write_part(package: zipfile.ZipFile, name: str, content: Iterable[str]) -> None:
    """Stream XML into the package. Entries have a fixed timestamp, so output is deterministic."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    with package.open(entry, "w") as part:
        for chunk in batched(chain([XML_DECLARATION], content), RECORDS_PER_WRITE):
            text = ESCAPE_PATTERN.sub(
                lambda match: f"_x{ord(match[0]):04X}_", "".join(chunk)
            )
            part.write(text.encode())


def _column_letters(index: int) -> str:
    """Convert a zero-based column index to spreadsheet letters: A to Z, then AA and so on."""
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]

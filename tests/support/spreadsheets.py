"""Workbook builders and a minimal reference reader that shares no code with the library."""

import io
import posixpath
import re
import zipfile
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from tests.support import june
from tests.support.tables import AMOUNT, TABLE_SCHEMAS, POSITION_COLUMNS, TEXT

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET_NAMES = {
    "lease_sheet": "Grunnlag_nols",
    "pass_on_sheet": "Grunnlag_pass_on",
    "voucher_sheet": "Konteringsbilag",
}
MAPPING_FILES = {
    "lease_accounts": "mapping_nols.xlsx",
    "pass_on_accounts": "mapping_pass_on.xlsx",
}
ACCOUNT_HEADERS = ["Konto", "Kontonavn", "Prosess", "Prosessnavn", "Konto tekst"]
HEADERS = {
    "lease_sheet": (
        "kostsenter RGNO IVNO Kodeforklaring PERIODE IVAM MOMS IVAM_INK_MOMS VTCD CUNO".split()
    ),
    "pass_on_sheet": "kostsenter kundnr picd rgno piam pivt piiv mvA".split(),
    "voucher_sheet": ["kopcno", "Kostsenter beskrivelse 3"],
    "lease_accounts": ["Kodeforklaring", *ACCOUNT_HEADERS, "Periodisering"],
    "pass_on_accounts": ["picd", "pids", *ACCOUNT_HEADERS],
}


class RawCell(str):
    """A cell specified as the raw XML that follows its address attribute."""


def build_workbook(sheets: dict[str, list | str], shared_strings: str = "") -> bytes:
    """Build a workbook from row values or raw row XML. Sheet parts are numbered in reverse."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationship(rel_id: str, rel_type: str, target: str) -> str:
        return f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'

    parts = {}
    sheets_xml = ""
    rels_xml = render_relationship("text", "sharedStrings", "text.xml")
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        body = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*r) for r in enumerate(rows, start=1))
        )
        worksheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = worksheet
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
        rels_xml += render_relationship(
            f"s{sheet_id}", "worksheet", f"/xl/worksheets/sheet{sheet_id}.xml"
        )
    parts |= {
        "xl/text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "_rels/.rels": (
            f"<Relationships>{render_relationship('main', 'officeDocument', 'xl/workbook.xml')}</Relationships>"
        ),
    }
    return zip_parts(parts)


def zip_parts(parts: dict[str, str]) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def build_delivery_workbook(**overrides: list | None) -> bytes:
    """Build the June delivery workbook. Overrides replace a table's rows; None omits its sheet."""
    rows = {
        "lease_sheet": june.LEASE_LINES,
        "pass_on_sheet": june.PASS_ON_LINES,
        "voucher_sheet": june.VOUCHER,
        **overrides,
    }
    return build_workbook(
        {
            SHEET_NAMES[t]: [HEADERS[t], *rows[t]]
            for t in SHEET_NAMES
            if rows[t] is not None
        }
    )


def mapping(table: str, rows: list) -> bytes:
    return build_workbook(
        {"Gjeldende": [HEADERS[table], *rows], "Arkiv": [HEADERS[table], *rows]}
    )


def build_office_files(
    overrides: dict[str, bytes | None] | None = None,
) -> dict[str, bytes]:
    """Build an office's June delivery files, keyed by path. An override of None omits the file."""
    files = {
        f"data/{june.SNAPSHOT}": build_delivery_workbook(),
        "mapping/mapping_nols.xlsx": mapping("lease_accounts", june.LEASE_ACCOUNTS),
        "mapping/mapping_pass_on.xlsx": mapping(
            "pass_on_accounts", june.PASS_ON_ACCOUNTS
        ),
        **(overrides or {}),
    }
    return {path: content for path, content in files.items() if content is not None}


def build_site_file_rows(
    site_id: int, files: dict[str, bytes], modified_at: str = june.RUN_DATE
) -> list[dict]:
    """Convert an office's files to rows of the `site_files` table."""
    timestamp = datetime.fromisoformat(modified_at).replace(tzinfo=UTC)
    rows = [
        (site_id, *path.split("/"), timestamp, content)
        for path, content in files.items()
    ]
    return [dict(zip(TABLE_SCHEMAS["site_files"], row)) for row in rows]


def read_cells(content: bytes) -> dict[str, dict[int, dict[str, str | Decimal]]] | None:
    """Return non-blank cells by sheet, row number and column letters, or None if not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element: minidom.Element, tag: str) -> str:
        nodes = [
            node
            for parent in element.getElementsByTagName(tag)
            for node in parent.childNodes
        ]
        raw_text = "".join(node.data for node in nodes)
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    def parse_cell(cell: minidom.Element) -> str | Decimal:
        match cell.getAttribute("t"), extract_text(cell, "v"):
            case "inlineStr", _:
                return extract_text(cell, "t")
            case ("e", _) | (_, ""):
                return ""
            case "s", index:
                return shared_strings[int(index)]
            case "str", result:
                return result
            case _, number:
                return Decimal(number)

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        part = posixpath.join("/xl", targets[sheet.getAttribute("r:id")])[1:]
        for cell in find_elements(part, "c"):
            column_letters, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if parse_cell(cell) != "":
                rows.setdefault(int(row_number), {})[column_letters] = parse_cell(cell)
    return sheets


def parse_number(text: str, data_type: object) -> Decimal | int | None:
    """Parse text as the given numeric Arrow type. Return None if invalid or out of range."""
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    if number.copy_abs() > 10**20:
        return None
    if data_type == AMOUNT:
        rounded = number.quantize(Decimal("0.000001"), ROUND_HALF_UP, Context(prec=40))
        return rounded if abs(rounded) < 10**12 else None
    limit = 2 ** (data_type.bit_width - 1)
    return (
        int(number)
        if number == number.to_integral() and -limit <= number < limit
        else None
    )


class ParsedSheet:
    """The result of parsing a sheet: `status`, `missing` headers, valid `rows` and `bad_cells`."""

    def __init__(self, content: bytes, table: str):
        self.status = "ok"
        self.missing = None
        self.rows = []
        self.bad_cells = []
        sheets = read_cells(content)
        if sheets is None:
            self.status = "unreadable"
        elif (sheet_name := SHEET_NAMES.get(table, next(iter(sheets)))) not in sheets:
            self.status = "missing_sheet"
        elif missing := set(HEADERS[table]) - set(
            sheets[sheet_name].get(1, {}).values()
        ):
            self.status = "missing_header"
            self.missing = "|".join(sorted(missing))
        else:
            self._read_rows(sheets[sheet_name], table)
        self.bad_rows = len({row_no for row_no, *_ in self.bad_cells})

    def _read_rows(self, cells: dict[int, dict], table: str) -> None:
        column_by_header = {
            header: column for column, header in reversed(cells.pop(1).items())
        }
        columns = [
            column
            for column in TABLE_SCHEMAS[table].items()
            if column[0] not in POSITION_COLUMNS
        ]
        for row_number, row in cells.items():
            record, invalid_cells = {}, []
            for header, (column, data_type) in zip(
                HEADERS[table], columns, strict=True
            ):
                if column_by_header[header] in row:
                    text = str(row[column_by_header[header]])
                    record[column] = (
                        text if data_type == TEXT else parse_number(text, data_type)
                    )
                    if record[column] is None:
                        invalid_cells.append((row_number - 1, header, text))
            self.bad_cells += invalid_cells
            if record and not invalid_cells:
                self.rows.append(
                    {"row_no": row_number - 1, **dict.fromkeys(dict(columns)), **record}
                )

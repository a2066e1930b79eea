"""Office test cases covering every type of preflight failure. All files and errors are synthetic."""

from decimal import Decimal

from tests.support import june
from tests.support.spreadsheets import (
    HEADERS,
    SHEET_NAMES,
    RawCell,
    build_delivery_workbook,
    mapping,
    build_workbook,
)

WORKBOOK_PATH = f"data/{june.SNAPSHOT}"
LEASE_MAPPING = "mapping/mapping_nols.xlsx"
PASS_ON_MAPPING = "mapping/mapping_pass_on.xlsx"

CODE_ONLY_LINES = [(None, None, 9, None, None, None, None, None)]
DUPLICATE_MAPPING = mapping("lease_accounts", june.LEASE_ACCOUNTS * 2)
ERROR_CELL, FORMULA = RawCell('t="e"><v>#N/A</v>'), RawCell("><f>2*5</f><v>10</v>")
EDGE_CASE_LINES = [
    (
        FORMULA,
        12345,
        "5.001e3",
        "\tRente\n",
        202307,
        " 12.50 ",
        "-0.0000005",
        ERROR_CELL,
        "2.0",
        1,
    ),
    (),
    (None, " ", 5001, "Rente", "", Decimal("1.2345675"), None, None, 0, 1),
    *june.LEASE_LINES[:1] * 2,
    (10, "V1", 5001, None, None, 1, 1, 1, 0, 1),
]
EDGE_CASE_VOUCHER = [
    (None, 7),
    (),
    (None, 8),
    (10, ERROR_CELL),
    (10, 9),
    ("+20", "1e1"),
]
EDGE_CASE_ACCOUNTS = [
    *june.LEASE_ACCOUNTS,
    (None, 1, "a\nb ", 2, None, " c", None),
    (" ", 3),
]
INVALID_LINES = [
    ("ti", "V1", 2**63, "Rente", None, "1 000", "12,50", 10**12, Decimal("2.5"), 1)
]
INVALID_HEADER_WORKBOOK = build_workbook(
    {
        sheet_name: [[f"{h} " for h in HEADERS[table]]]
        for table, sheet_name in SHEET_NAMES.items()
    }
)

# One case per office: (expected preflight status, file overrides applied to the June delivery).
OFFICE_CASES = [
    ("ready", {}),
    ("ready", {"data/2023-05.xlsm": b"", "data/~$z.xlsm": b"", "other/z.xlsm": b""}),
    (
        "ready",
        {
            WORKBOOK_PATH: build_delivery_workbook(lease_sheet=[], voucher_sheet=[]),
            LEASE_MAPPING: DUPLICATE_MAPPING,
        },
    ),
    (
        "ready",
        {
            "data/mapping_nols.xlsx": build_delivery_workbook(
                lease_sheet=EDGE_CASE_LINES, voucher_sheet=EDGE_CASE_VOUCHER
            ),
            LEASE_MAPPING: mapping("lease_accounts", EDGE_CASE_ACCOUNTS),
            "mapping/Kopi av mapping_nols.xlsx": DUPLICATE_MAPPING,
        },
    ),
    ("no_file", {WORKBOOK_PATH: None, "data/~$z.xlsm": build_delivery_workbook()}),
    ("unreadable", {"data/_notes.txt": b"", LEASE_MAPPING: None}),
    (
        "bad_layout",
        {
            WORKBOOK_PATH: build_delivery_workbook(
                pass_on_sheet=None, voucher_sheet=[("x", 1)]
            )
        },
    ),
    ("bad_layout", {WORKBOOK_PATH: INVALID_HEADER_WORKBOOK}),
    (
        "bad_cell",
        {
            WORKBOOK_PATH: build_delivery_workbook(voucher_sheet=[(1, 1), ("1.5", 1)]),
            LEASE_MAPPING: None,
        },
    ),
    (
        "bad_cell",
        {
            WORKBOOK_PATH: build_delivery_workbook(
                lease_sheet=INVALID_LINES + june.LEASE_LINES
            )
        },
    ),
    ("bad_mapping", {PASS_ON_MAPPING: None}),
    ("bad_mapping", {PASS_ON_MAPPING: mapping("lease_accounts", june.LEASE_ACCOUNTS)}),
    (
        "bad_mapping",
        {PASS_ON_MAPPING: mapping("pass_on_accounts", [("en",), ("007", "Syv")])},
    ),
    (
        "unmapped_code",
        {
            WORKBOOK_PATH: build_delivery_workbook(pass_on_sheet=CODE_ONLY_LINES),
            LEASE_MAPPING: DUPLICATE_MAPPING,
        },
    ),
    ("ambiguous_code", {LEASE_MAPPING: DUPLICATE_MAPPING}),
]

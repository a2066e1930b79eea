"""Small synthetic tables with a high rate of edge cases.

Values are sampled from short lists to produce key collisions, resent invoices, duplicate charges
and matching credits. Every column except the snapshot and the row number is occasionally null.
"""

import random

from tests.support.tables import build_snapshot_file_row, build_records

LAST_SNAPSHOT = "2023-9.xlsm"
RUN_DATES = {
    "2022 notes.txt": "2024-03-01",
    "2023-10.xlsm": "2023-10-31",
    "2023-11 ø%=.xlsm": "2023-11-01",
    "2023-11_rettet.xlsm": "2023-11-30",
    "2023-12.xlsm": "2023-12-31",
    LAST_SNAPSHOT: "2024-01-15",
    f"~${LAST_SNAPSHOT}": "2024-02-29",
}
SNAPSHOTS = [*list(RUN_DATES)[1:], "2023-115 unlisted.xlsm"]

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{ELECTRIC PLUG}"
SPECIAL_CHARACTER_TEXT = ' "a", <b> & \\c\r\nd_x000D_\r\x01 '
LEASE_ACCOUNTS = [
    ("Rente ", 644000, "Leie", 1100, "Transport", "Leasing", "x"),
    ("Avskrivning", 644000, "Leie", 1100, "Transport", "Leasing", None),
    ("Ferge", 71400, "Reise", 950, "Stab", WIDE, None),
    ("Lading", 71400, "Reise", 950, "Stab", EMOJI, None),
    ("Påbygg", 779000, "", 0, "", SPECIAL_CHARACTER_TEXT, None),
    ("", 1, "Tom", 1, "Tom", "", None),
    ("Uferdig", 644000, None, 1100, "Transport", "Leasing", None),
    ("Ubrukt", 700000, "Ubrukt", 1, "Ubrukt", "Ubrukt", None),
    ("Dobbel", 702000, "Service", 1100, "Transport", "Service", None),
    ("Dobbel\t", 702000, "Service", 1100, "Transport", "Service", "x"),
    ("Tvetydig", 702000, "Service", 1100, "Transport", "Service", None),
    ("Tvetydig", 704000, "Skade", 1100, "Transport", "Skade", None),
    ("Tvetydig", None, "Skade", 1100, "Transport", "Skade", None),
    (None, 709000, "Annet", 1200, "Annet", "Annet", None),
]
LEASE_CHANGES = [
    (1, "Rente", 815500, "Finans", 950, "Stab", "Finans"),
    (9, " Rente", 815600, "Finans", 950, "Stab", "Finans"),
    (3, "rente", 815600, "Finans", 950, "Stab", "Finans"),
    (4, "Ferge", None, None, None, None, None),
    (5, "Dobbel", 702000, "Service", 1100, "Transport", "Service"),
    (6, None, 2, "Ingen", 2, "Ingen", "Ingen"),
]
PASS_ON_ACCOUNTS = [
    (1, "Bompenger", 709000, "Annet", 1200, "Distribusjon", "Bom"),
    (2, "Bomgebyr", 709000, "Annet", 1200, "Distribusjon", "Bom"),
    (-3, "Diesel", 700000, "Drivstoff", 1100, "Transport", SPECIAL_CHARACTER_TEXT),
    (4, None, 700000, "Drivstoff", 1100, "Transport", "Drivstoff"),
    (10, "", 71400, "Reise", 950, "Stab", EMOJI),
    (11, "Taxi", 71400, "Reise", 950, "Stab", WIDE),
    (5, "Vask", 702000, "Service", 1100, "Transport", "Service"),
    (5, "Vask", 702000, "Service", 1100, "Transport", "Service"),
    (6, "Dekk", 702000, "Service", 1100, "Transport", "Service"),
    (6, "Dekk", 704000, "Skade", 1100, "Transport", "Skade"),
    (None, "Ukjent", 709000, "Annet", 1200, "Annet", "Annet"),
]
VALID_CODES = {
    "lease": [
        "Rente",
        "\xa0Rente\n",
        "Avskrivning",
        "Ferge",
        "Lading",
        "Påbygg",
        " ",
        "Uferdig",
    ],
    "pass_on": [1, 1, 2, -3, 4, 10, 11],
}
INVALID_CODES = {
    "lease": [
        "rente",
        "Ren\N{ZERO WIDTH SPACE}te",
        "PÅBYG",
        "x" * 300,
        "Dobbel",
        "Tvetydig",
    ],
    "pass_on": [5, 6, 99],
}
PERIODS = ["20231001-20231031", "202311", "20231201-", "202401", "202402", "202407"]
INVALID_PERIODS = [
    "",
    "2023",
    " 202311",
    "202313",
    "202300",
    "189912",
    "٢٠٢٣١١",
    "løpende",
]
AMOUNTS = [
    *["100", "100", "-100", "33.335", "0", "-0.02", "25", "12"] * 4,
    "250000.000001",
]
LARGEST_AMOUNT = "999999999999.999999"
UNITS = [-5, 7, 8, 300, 52000, 410100, 2**40]
PLATES = ["AB1", "AB1", "ab1", "AB 1", "", WIDE, EMOJI]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_or_null(values: list) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def generate_row_keys(snapshot: str, count: int) -> list[tuple[str, int]]:
        """Return (snapshot, row number) pairs with sparse, widely spread, unsorted row numbers."""
        offsets = rng.choices([-70_000, 0, 20_000, 2**40], k=count)
        return [(snapshot, offset + 2 * n) for n, offset in enumerate(offsets)]

    def sample_plate() -> str | None:
        return sample_or_null(PLATES) if rng.random() < 0.7 else f"R{rng.randrange(25)}"

    lease_rows = []
    pass_on_rows = []
    voucher_rows = []
    for index, snapshot in enumerate(SNAPSHOTS):
        invoices = [index, index + 1, index + 3]
        join_keys = range(9)
        customers = [99389, 1, 100000]
        lease_codes, pass_on_codes = (
            codes if snapshot == LAST_SNAPSHOT else codes * 2 + INVALID_CODES[feed]
            for feed, codes in VALID_CODES.items()
        )
        for row_key in generate_row_keys(snapshot, 150):
            use_default_charge = rng.random() < 0.3
            charge = ("AB1", "Rente", "202311")
            if not use_default_charge:
                charge = (
                    sample_plate(),
                    sample_or_null(lease_codes),
                    sample_or_null(PERIODS * 4 + INVALID_PERIODS),
                )
            amounts = [sample_or_null(AMOUNTS) for _ in range(3)]
            row_prefix = (
                *row_key,
                sample_or_null(join_keys),
                charge[0],
                sample_or_null(invoices),
                *charge[1:],
            )
            lease_rows.append(
                (
                    *row_prefix,
                    *amounts,
                    sample_or_null([0, 2, 2, 3, 4]),
                    sample_or_null(customers),
                )
            )
        for row_key in generate_row_keys(snapshot, 80):
            row_prefix = (
                *row_key,
                sample_or_null(join_keys),
                sample_or_null(customers),
                sample_or_null(pass_on_codes),
                sample_plate(),
            )
            net = sample_or_null(AMOUNTS * 3 + [LARGEST_AMOUNT])
            pass_on_rows.append(
                (
                    *row_prefix,
                    net,
                    sample_or_null([1, 2, 4]),
                    sample_or_null(invoices),
                    sample_or_null(AMOUNTS),
                )
            )
        for row_key in generate_row_keys(snapshot, 24):
            voucher_rows.append(
                (*row_key, sample_or_null(join_keys), sample_or_null(UNITS))
            )

    # One invoice is resent unchanged.
    for snapshot in SNAPSHOTS[:2]:
        lease_rows.append(
            (snapshot, 1, 50, "AB1", 77, "Rente", "202310", "80", "20", "100", 2, 1)
        )
        voucher_rows.append((snapshot, 1, 50, 9))
    return {
        "snapshot_files": [
            build_snapshot_file_row(name, run_date)
            for name, run_date in RUN_DATES.items()
        ],
        "lease_sheet": build_records("lease_sheet", lease_rows),
        "pass_on_sheet": build_records("pass_on_sheet", pass_on_rows),
        "voucher_sheet": build_records("voucher_sheet", voucher_rows),
        "lease_accounts": build_records("lease_accounts", LEASE_ACCOUNTS),
        "pass_on_accounts": build_records("pass_on_accounts", PASS_ON_ACCOUNTS),
        "lease_account_changes": build_records("lease_account_changes", LEASE_CHANGES),
    }

"""Three small synthetic deliveries that cover month-to-month changes.

Cost centre 2 moves to unit 10 for April, and cost centre 3 loses its unit. Invoice 3 is resent with
a higher amount. Vehicle A increases in price and is returned after May. Vehicle B is not billed for
May, and is billed twice and credited once for June.
"""

from tests.support import june
from tests.support.tables import build_snapshot_file_row, sheet

VOUCHERS = {
    "03": [(1, 10), (2, 20), (3, 30)],
    "04": [(1, 10), (2, 10)],
    "06": [(1, 10), (2, 20), (3, None)],
}
# (cost centre, vehicle, invoice, billing month, net amount); all lines are untaxed interest.
LEASE_LINES = {
    "03": [
        (1, "A", 1, 3, 100),
        (2, "B", 1, 3, 50),
        (3, "C", 2, 3, 30),
        (1, "A", 3, 2, 70),
    ],
    "04": [
        (1, "A", 3, 2, 80),
        (1, "A", 4, 4, 110),
        (2, "B", 4, 4, 50),
        (3, "C", 4, 4, 30),
        (1, "A", 4, 5, 110),
    ],
    "06": [
        (2, "B", 5, 6, 50),
        (2, "B", 6, 6, 50),
        (2, "B", 7, 6, -50),
        (3, "c", 8, 6, -5),
        (1, None, 5, 6, 9),
    ],
}
PASS_ON_LINES = {
    "04": [(1, 1, 3, "A", 40, 2, 4, 10)],
    "06": [
        (1, 1, 3, "A", 44, 2, 9, 11),
        (1, 1, 3, "A", 48, 2, 9, 12),
        (2, 1, 3, "B", 400, 2, 9, 100),
        (2, 1, 77, "B", None, 2, 9, None),
    ],
}


def tables() -> dict[str, list[dict]]:
    def build_sheet_rows(
        table_name: str, rows_by_snapshot: dict[str, list[tuple]]
    ) -> list[dict]:
        return [
            row
            for month, rows in rows_by_snapshot.items()
            for row in sheet(table_name, month, rows)
        ]

    def build_lease_line(
        cost_centre: int, vehicle: str, invoice: int, month: int, net: int
    ) -> tuple:
        return (
            cost_centre,
            vehicle,
            invoice,
            "Rente",
            f"2023{month:02d}",
            net,
            0,
            net,
            0,
            1,
        )

    leases = {
        month: [build_lease_line(*line) for line in lines]
        for month, lines in LEASE_LINES.items()
    }
    return june.build_tables(
        snapshot_files=[
            build_snapshot_file_row(month, f"2023-{month}-10") for month in VOUCHERS
        ],
        voucher_sheet=build_sheet_rows("voucher_sheet", VOUCHERS),
        lease_sheet=build_sheet_rows("lease_sheet", leases),
        pass_on_sheet=build_sheet_rows("pass_on_sheet", PASS_ON_LINES),
    )

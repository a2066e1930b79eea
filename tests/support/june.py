"""A small synthetic June delivery and its manually calculated expected postings."""

from decimal import Decimal

from tests.support.tables import build_snapshot_file_row, build_records, sheet

SNAPSHOT, RUN_DATE = "2023-06.xlsm", "2023-06-14"
MAY = "20230501-20230531"
JUNE = "20230601-20230630"
JULY = "20230701-20230731"
AUGUST = "20230801-20230831"

VOUCHER = [(10, 410100), (20, 410200), (10, 999999), (30, None), (30, 410300)]
LEASE_ACCOUNTS = [
    ("Avskrivning ", 644000, "Leie bil", 1100, "Transport", "Leasing", "x"),
    ("Rente", 644000, "Leie bil", 1100, "Transport", "Leasing", "x"),
    ("Forsikring", 704000, "Forsikring bil", 1100, "Transport", "Forsikring", None),
    ("Ferge", 709000, "Annen bilkostnad", 1200, "Distribusjon", "Ferge", None),
]
LEASE_LINES = [
    (10, "V1", 5001, " Avskrivning", JUNE, "1000.01", "250.00", "1250.01", 2, 99389),
    (10, "V2", 5001, "Rente", JUNE, "200.02", "50.01", "250.03", 2, 99389),
    (10, "V1", 5001, "Forsikring", JULY, "300.00", "0.00", "300.00", 0, 99389),
    (20, "V3", 5001, "Ferge", MAY, "83.30", "10.00", "93.30", 4, 12345),
    (30, "V4", 5001, "Rente", JUNE, "500.00", "125.00", "625.00", 2, 99389),
    (20, "V5", 5002, "Rente", AUGUST, "400.00", None, "400.00", 2, 12345),
    (20, "V6", 5003, "Rente", JUNE, "500.00", "100.00", "600.00", 2, 12345),
    (99, "V7", 5004, "Rente", JUNE, "80.00", "20.00", "100.00", 2, 12345),
]
PASS_ON_ACCOUNTS = [
    (1, "Bompenger", 709000, "Annen bilkostnad", 1200, "Distribusjon", "Bom"),
    (2, "Bomgebyr", 709000, "Annen bilkostnad", 1200, "Distribusjon", "Bom"),
    (3, "Diesel", 700000, "Drivstoff", 1100, "Transport", "Drivstoff"),
]
PASS_ON_LINES = [
    (10, 99389, 3, "V1", "100.01", 2, 7001, "25.00"),
    (10, 99389, 3, None, "60.00", 2, 7001, "15.00"),
    (20, 12345, 1, "V3", "45.00", 0, 7001, "0.00"),
    (20, 12345, 2, "V3", "5.00", 0, 7001, "0.00"),
    (10, 99389, 1, "V1", "-50.00", 4, 7002, "-6.00"),
]

# Columns: feed, invoice, line, segment, account, unit, process, comment, net, VAT, tax code, accrual start.
POSTINGS = """
lease  |5001|1|000726|704000|410100|1100|2023_07_Forsikring|300      |0     |0 |07.07.2023
lease  |5001|2|000726|644000|410100|1100|2023_06_Leasing   |1200.04  |300.01|1 |
lease  |5001|3|000726|709000|410200|1200|2023_06_Ferge     |83.333333|10    |13|
lease  |5001|4|000726|779000|410100|0000|2023 - 06_Ørediff |-0.043333|0     |0 |
lease  |5002|1|000020|644000|410200|1100|2023_06_Leasing   |0        |0     |1 |
lease  |5002|2|000020|779000|410200|0000|2023 - 06_Ørediff |400      |0     |0 |
lease  |5003|1|000020|644000|410200|1100|2023_06_Leasing   |400      |100   |1 |
lease  |5003|2|000020|779000|410200|0000|2023 - 06_Ørediff |100      |0     |0 |
pass_on|7001|1|000020|709000|410200|1200|2023_06_Bom       |5        |0     |0 |
pass_on|7001|2|000020|709000|410200|1200|2023_06_Bom       |45       |0     |0 |
pass_on|7001|3|000020|700000|410100|1100|2023_06_Drivstoff |160      |40    |1 |
pass_on|7001|4|000020|779000|410200|0000|2023_06_Ørediff   |0.01     |0     |0 |
pass_on|7002|1|000726|709000|410100|1200|2023_06_Bom       |-50      |-6    |13|
pass_on|7002|2|000726|779000|410100|0000|2023_06_Ørediff   |0        |0     |0 |
"""


def build_tables(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build the input tables for the June delivery, replacing any given in `overrides`."""
    return {
        "snapshot_files": [build_snapshot_file_row(SNAPSHOT, RUN_DATE)],
        "voucher_sheet": sheet("voucher_sheet", SNAPSHOT, VOUCHER),
        "lease_sheet": sheet("lease_sheet", SNAPSHOT, LEASE_LINES),
        "pass_on_sheet": sheet("pass_on_sheet", SNAPSHOT, PASS_ON_LINES),
        "lease_accounts": build_records("lease_accounts", LEASE_ACCOUNTS),
        "pass_on_accounts": build_records("pass_on_accounts", PASS_ON_ACCOUNTS),
        **overrides,
    }


def postings() -> list[tuple]:
    rows = []
    for raw_row in POSTINGS.strip().splitlines():
        feed, invoice, line, segment, account, unit, *rest = map(
            str.strip, raw_row.split("|")
        )
        process, comment, net, vat, tax_code, accrual_start = rest
        account_coding = (segment, account, int(unit), process, comment)
        amounts = (
            Decimal(net),
            Decimal(vat),
            Decimal(net) + Decimal(vat),
            int(tax_code),
        )
        accrual = (accrual_start, 1) if accrual_start else (None, None)
        rows.append(
            (
                SNAPSHOT,
                feed,
                int(invoice),
                int(line),
                *account_coding,
                *amounts,
                *accrual,
            )
        )
    return rows

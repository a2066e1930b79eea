"""Test the posting rules against manually calculated postings."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import Row
from pyspark.sql import functions as F

from postloom.feeds import LEASE
from postloom.operators.charges import enrich_lines, get_rejected_lines
from postloom.operators.layout import IMPORT_COLUMNS
from postloom.operators.postings import post, find_residual_warnings
from postloom.operators.projections import project_sheet
from postloom.plans.audit.invoices import invoice_reconciliation
from postloom.plans.posting.feeds import lease_postings, pass_on_postings
from postloom.rules import PostingRules, VatClass
from postloom.schemas import VOUCHER_SHEET
from postloom.sources.tables import InputTables
from tests.support import awkward, june
from tests.support.results import to_multiset, read_current_table
from tests.support.tables import (
    build_snapshot_file_row,
    build_records,
    sheet,
    write_tables,
)

BASE_LINE = {
    "row_no": 1,
    "kostsenter": 10,
    "ivno": 1,
    "kodeforklaring": "Rente",
    "periode": june.JUNE,
    "ivam": "100",
    "moms": "25",
    "vtcd": 2,
    "cuno": 5,
}
# Each case is a separate workbook with a single line: BASE_LINE plus the given overrides.
CASES = {
    "new year": {"run_date": "2023-12-31", "periode": "20240101"},
    "september": {"run_date": "2023-08-31", "periode": "202309"},
    "october": {"run_date": "2023-09-01", "periode": "202310"},
    "no period": {"periode": None},
    "malformed period": {"periode": " 202307"},
    "two months ahead": {"periode": june.AUGUST},
    "padded code": {"kodeforklaring": "\t\xa0Rente\N{IDEOGRAPHIC SPACE}"},
    "blank cost centre": {"kostsenter": None},
    "code mapped twice": {"kodeforklaring": "Dobbel"},
    "other VAT code": {"vtcd": 3, "moms": "15"},
    "no amounts": {"ivam": None, "moms": None},
    "residual at the limit": {"ivam": "0"},
    "residual past the limit": {"ivam": "-0.01"},
    "lower-case code": {"kodeforklaring": "rente"},
    "blank account name": {"kodeforklaring": "Uferdig"},
    "unknown cost centre": {"kostsenter": 99, "ivno": None},
    "no invoice": {"ivno": None},
    "no code": {"kodeforklaring": None},
    "no VAT code": {"vtcd": None},
    "no customer": {"cuno": None},
}
EXTRA_ACCOUNTS = [
    ("Dobbel", 1, "Navn", 1, "Navn", "Tekst", None),
    ("Dobbel ", 1, "Navn", 1, "Navn", "Tekst", None),
    ("Uferdig", 1, None, 1, "Navn", "Tekst", None),
    (None, 1, "Navn", 1, "Navn", "Tekst", None),
]


@pytest.fixture(scope="module")
def june_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("june"), **june.build_tables())


@pytest.fixture(scope="module")
def case_books(spark, tmp_path_factory):
    voucher = [(10, 410100), (None, 410900)]
    folder = write_tables(
        tmp_path_factory.mktemp("cases"),
        snapshot_files=[
            build_snapshot_file_row(n, c.get("run_date", june.RUN_DATE))
            for n, c in CASES.items()
        ],
        lease_sheet=[
            {**BASE_LINE, **case, "snapshot": name} for name, case in CASES.items()
        ],
        voucher_sheet=[
            row for name in CASES for row in sheet("voucher_sheet", name, voucher)
        ],
        lease_accounts=build_records(
            "lease_accounts", june.LEASE_ACCOUNTS + EXTRA_ACCOUNTS
        ),
    )
    return InputTables(spark, folder).books([LEASE])


@pytest.fixture(scope="module")
def first_line(case_books) -> dict[str, Row]:
    return {row.snapshot: row for row in post(case_books).collect() if row.line_no == 1}


@pytest.mark.parametrize(
    ("job", "feed", "warned"),
    [(lease_postings, "lease", [5002]), (pass_on_postings, "pass_on", [])],
)
def test_postings_match_manually_calculated_results(
    spark, june_dir, out, job, feed, warned
):
    expected = to_multiset(row for row in june.postings() if row[1] == feed)

    assert to_multiset(job(spark, june_dir, out)) == expected
    assert to_multiset(read_current_table(spark, out, "postings")) == expected
    assert [
        row.invoice_no for row in read_current_table(spark, out, "warnings").collect()
    ] == warned


@pytest.mark.parametrize(
    ("case", "comment", "start"),
    [
        ("new year", "2024_01_Leasing", "01.01.2024"),
        ("september", "2023_09_Leasing", "09.09.2023"),
        ("october", "2023_10_Leasing", "10.10.2023"),
    ],
)
def test_next_month_charge_is_accrued(first_line, case, comment, start):
    line = first_line[case]
    assert (line.comment, line.accrual_start, line.accrual_periods) == (
        comment,
        start,
        1,
    )


@pytest.mark.parametrize(
    "case", ["no period", "malformed period", "two months ahead", "padded code"]
)
def test_other_charges_are_posted_to_run_month(first_line, case):
    line = first_line[case]
    assert line.comment == "2023_06_Leasing"
    assert line.accrual_start is None and line.accrual_periods is None


def test_cost_center_join_is_null_safe(first_line):
    assert first_line["blank cost centre"].unit_no == 410900


@pytest.mark.parametrize(
    ("case", "amounts"),
    [
        ("code mapped twice", (200, 50, 250, 1)),
        ("other VAT code", (100, 15, 115, 0)),
        ("no amounts", (0, 0, 0, 1)),
    ],
)
def test_computes_amounts_and_tax_code(first_line, case, amounts):
    line = first_line[case]
    assert (line.net, line.vat, line.gross, line.tax_code) == amounts


def test_warns_only_when_residual_exceeds_threshold(case_books):
    warnings_df = find_residual_warnings(post(case_books)).select(
        "snapshot", "residual"
    )
    assert to_multiset(warnings_df) == to_multiset(
        [("residual past the limit", Decimal("-100.01"))]
    )


def test_every_line_is_either_posted_or_rejected_with_its_first_reason(
    case_books, first_line
):
    rejected_df = get_rejected_lines(enrich_lines(case_books), case_books.mapping)
    reasons = dict(rejected_df.select("snapshot", "reason").collect())

    assert reasons == {
        "lower-case code": "unmapped_code",
        "blank account name": "incomplete_mapping",
        "unknown cost centre": "no_unit",
        "no invoice": "no_invoice",
        "no code": "no_code",
        "no VAT code": "no_vat_code",
        "no customer": "no_customer",
    }
    assert set(first_line) == set(CASES) - set(reasons)


def test_amounts_reconcile_when_each_code_has_one_mapping_row(spark, awkward_dir):
    invoices = invoice_reconciliation(spark, awkward_dir).collect()

    assert {
        row.excess_net for row in invoices if row.snapshot == awkward.LAST_SNAPSHOT
    } == {0}
    assert any(row.excess_net for row in invoices)


def test_posting_rules_are_configurable(spark, june_dir):
    rules = PostingRules(
        vat_classes=(VatClass(vat_code=2, rate=Decimal("0.2"), tax_code=7),),
        separate_customer=12345,
        separate_segment="000001",
        rounding_account="888000",
    )
    postings_df = post(
        InputTables(spark, june_dir).books().dated(date(2030, 2, 1)), rules
    )
    invoice_df = postings_df.where("invoice_no = 5003")

    assert to_multiset(
        invoice_df.select("segment", "account", "comment", "net", "tax_code")
    ) == to_multiset(
        [
            ("000001", "644000", "2030_02_Leasing", 500, 7),
            ("000001", "888000", "2030 - 02_Ørediff", 0, 0),
        ]
    )


def test_string_identifiers_are_supported_and_sort_lexicographically(spark, june_dir):
    books = InputTables(spark, june_dir).books([LEASE])
    units_df = books.cost_centers.withColumn(
        "unit_no", F.expr("IF(unit_no = 410100, '9', '010')")
    )
    lines_df = books.lines.withColumn("invoice_no", F.expr("concat('F-', invoice_no)"))
    postings_df = post(
        replace(
            books, lines=lines_df, cost_centers=units_df.where("cost_center_key < 30")
        )
    )

    invoice_df = postings_df.where("invoice_no = 'F-5001'").select(
        "line_no", "unit_no", "segment"
    )
    expected = [
        (n, unit, "000020") for n, unit in enumerate(["010", "9", "9", "010"], start=1)
    ]
    assert to_multiset(invoice_df) == to_multiset(expected)


def test_project_sheet_raises_on_malformed_number(spark):
    df = spark.sql("SELECT '1,5' AS kopcno, '7' AS kostsenter_beskrivelse_3")
    with pytest.raises(NumberFormatException):
        project_sheet(df, VOUCHER_SHEET).collect()


def test_import_layout_has_37_columns_with_13_populated():
    assert len({column.header for column in IMPORT_COLUMNS}) == 37
    assert sum(column.source is not None for column in IMPORT_COLUMNS) == 13
    assert IMPORT_COLUMNS[11].header == "Nettobeløp [NetSum]"

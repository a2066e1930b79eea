"""Test the outputs, input validation and failure handling of the head office's monthly runs."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from postloom import cli
from postloom.operators.layout import IMPORT_COLUMNS
from postloom.plans.posting import monthly
from postloom.plans.posting.checks import RunRefused, lease_mapping_check
from postloom.plans.posting.exports import invoice_csv_export, invoice_workbook_export
from postloom.plans.posting.feeds import lease_postings
from postloom.plans.posting.monthly import cost_center_map_refresh, posting_run
from postloom.plans.statements import load_query
from postloom.sinks.editions import DraftEdition, get_current_edition
from postloom.sinks.fixed_paths import SUPERSEDED_FOLDER, Handover
from tests.support import awkward, june
from tests.support.results import (
    to_multiset,
    get_current_edition_dir,
    compute_file_digests,
    run_sql,
    read_current_table,
)
from tests.support.spreadsheets import read_cells
from tests.support.stores import use_object_store
from tests.support.tables import (
    append_rows,
    build_snapshot_file_row,
    build_records,
    sheet,
    write_tables,
)

HEADERS = [column.header for column in IMPORT_COLUMNS]
COLUMN_LETTERS = [
    *"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    *(f"A{letter}" for letter in "ABCDEFGHIJK"),
]


@pytest.fixture
def june_dir(tmp_path) -> str:
    return write_tables(tmp_path / "in", **june.build_tables())


@pytest.fixture(params=["mounted folder", "object store"])
def any_store(request, monkeypatch) -> None:
    if request.param == "object store":
        use_object_store(monkeypatch)


def append_code_only_lines(folder: str, table: str, column: str, codes: list) -> None:
    """Append lines that contain only a charge code, which posting would therefore drop."""
    lines = [
        {"snapshot": june.SNAPSHOT, "row_no": 90 + n, column: c}
        for n, c in enumerate(codes)
    ]
    append_rows(folder, table, lines)


def test_run_publishes_both_feeds_with_cost_centers_rejects_and_warnings(
    spark, june_dir, out, caplog
):
    assert to_multiset(posting_run(spark, june_dir, out)) == to_multiset(
        june.postings()
    )

    cost_centers_df = read_current_table(spark, out, "cost_centers").select(
        "cost_center_key", "unit_no"
    )
    assert to_multiset(cost_centers_df) == to_multiset(
        [(10, 410100), (20, 410200), (30, None)]
    )
    rejected_df = read_current_table(spark, out, "rejected").select(
        "vehicle", "billed_gross", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("V4", 625, "no_unit"), ("V7", 100, "no_unit")]
    )
    warnings_df = read_current_table(spark, out, "warnings").select(
        "invoice_no", "residual"
    )
    assert to_multiset(warnings_df) == to_multiset([(5002, 400)])
    assert "2 line(s) could not be posted" in caplog.text


def test_run_records_control_totals_and_reconciles_line_counts(spark, june_dir, out):
    postings = posting_run(spark, june_dir, out).collect()
    edition = get_current_edition(spark, out)

    assert edition.totals("postings") == {
        "posting_rows": len(postings),
        "invoices": 5,
        "large_residuals": 1,
        "net": str(sum(row.net for row in postings)),
        "vat": str(sum(row.vat for row in postings)),
    }
    charges = edition.read("charges").collect()
    rejects = edition.read("rejected").collect()
    input_line_count = len(june.LEASE_LINES) + len(june.PASS_ON_LINES)
    assert sum(row.line_count for row in charges + rejects) == input_line_count
    assert sum(row.charged_net for row in charges) == sum(row.net for row in postings)


@pytest.mark.parametrize("job", [lease_postings, posting_run])
def test_run_writes_residual_report_and_logs_its_path(
    spark, june_dir, out, caplog, job
):
    job(spark, june_dir, out)

    (report_file,) = (get_current_edition_dir(spark, out) / "warning_text").glob(
        "*.txt"
    )
    assert (
        report_file.read_text()
        == "2023-06.xlsm: lease invoice 5002 has a residual of 400.000000\n"
    )
    (log_message,) = [
        message for message in caplog.messages if "large residual" in message
    ]
    assert log_message.startswith("1 invoice(s)") and log_message.endswith(
        str(report_file.parent)
    )
    assert "invoice 5002" not in caplog.text


def test_invalid_codes_are_reported_once_and_previous_output_is_preserved(
    spark, june_dir, out, caplog
):
    posting_run(spark, june_dir, out)
    edition_dir = get_current_edition_dir(spark, out)
    digests_before = compute_file_digests(get_current_edition_dir(spark, out))
    append_code_only_lines(june_dir, "lease_sheet", "kodeforklaring", ["rente", None])
    append_code_only_lines(june_dir, "pass_on_sheet", "picd", [77, 77])
    append_rows(
        june_dir,
        "lease_accounts",
        build_records("lease_accounts", june.LEASE_ACCOUNTS[3:]),
    )

    with pytest.raises(RunRefused) as exc_info:
        posting_run(spark, june_dir, out, strict=True)
    assert str(exc_info.value).splitlines()[1:] == [
        "lease code null has 0 mapping rows",
        'lease code "Ferge" has 2 mapping rows',
        'lease code "rente" has 0 mapping rows',
        'pass_on code "77" has 0 mapping rows',
    ]
    assert read_current_table(spark, f"{out}/refusals", "faulty_codes").count() == 4

    assert posting_run(spark, june_dir, out).isEmpty()
    assert "4 charge code(s) stop the run" in caplog.text
    assert (
        get_current_edition_dir(spark, out) == edition_dir
        and compute_file_digests(edition_dir) == digests_before
    )


def test_rejected_run_reports_all_codes_without_truncation(
    spark, june_dir, out, caplog
):
    append_code_only_lines(june_dir, "pass_on_sheet", "picd", list(range(100, 350)))
    expected = [f'pass_on code "{code}" has 0 mapping rows' for code in range(100, 350)]

    posting_run(spark, june_dir, out)
    parts = sorted(
        get_current_edition_dir(spark, f"{out}/refusals").glob("message/part-*")
    )
    assert caplog.messages[-250:] == expected
    assert "".join(part.read_text() for part in parts).splitlines() == expected


def test_failed_run_publishes_no_partial_output(spark, june_dir, out, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(monthly, "report_residuals", raise_disk_full)
        posting_run(spark, june_dir, out)

    assert compute_file_digests(out) == {}
    assert to_multiset(posting_run(spark, june_dir, out)) == to_multiset(
        june.postings()
    )


def test_rejected_rerun_rolls_forward_committed_run(
    spark, june_dir, empty_dir, out, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Handover, "place", raise_disk_full)
        posting_run(spark, june_dir, out, sheets=True)

    assert posting_run(spark, empty_dir, out, sheets=True).isEmpty()
    assert to_multiset(read_current_table(spark, out, "postings")) == to_multiset(
        june.postings()
    )
    assert len(list_exported_files(f"{out}/konteringsark")) == 5


def test_run_without_sheets_archives_previous_sheets(spark, june_dir, out):
    posting_run(spark, june_dir, out, sheets=True)
    posting_run(spark, june_dir, out)
    assert (
        not list_exported_files(f"{out}/konteringsark")
        and len(list_exported_files(out + SUPERSEDED_FOLDER)) == 5
    )


def test_cost_center_map_is_overwritten_from_last_snapshot_by_name(
    spark, june_dir, out
):
    cost_center_map_refresh(spark, june_dir, out)
    run_dates = {
        "2023-9.xlsm": "2023-09-01",
        "2023-10.xlsm": "2023-10-01",
        "~$9.xlsm": "2023-11-01",
    }
    for key, (name, run_date) in enumerate(run_dates.items()):
        append_rows(
            june_dir, "snapshot_files", [build_snapshot_file_row(name, run_date)]
        )
        append_rows(
            june_dir,
            "voucher_sheet",
            sheet("voucher_sheet", name, [(key, 7), (key, 8)]),
        )

    cost_center_map_refresh(spark, june_dir, out)
    assert to_multiset(read_current_table(spark, out, "cost_centers")) == to_multiset(
        [(0, 7)]
    )


def test_each_failing_workbook_gets_a_message_with_one_code_per_line(
    spark, june_dir, out
):
    append_code_only_lines(
        june_dir,
        "lease_sheet",
        "kodeforklaring",
        ["to\nlinjer", " ", None, "to\nlinjer "],
    )
    lease_mapping_check(spark, june_dir, out)

    (message_file,) = (get_current_edition_dir(spark, out) / "messages").glob(
        "*/part-*"
    )
    assert message_file.read_text().splitlines() == [
        "2023-06.xlsm has charge codes that are missing in the lease mapping:",
        r'"to\nlinjer"',
        '""',
        "null",
    ]


def test_cli_accepts_run_date_and_fails_on_rejected_run(
    spark, june_dir, empty_dir, out
):
    assert cli.main(["posting_run", empty_dir, out]) == 1
    assert get_current_edition(spark, out) is None

    assert (
        cli.main(["posting_run", june_dir, out, "--run-date", "2023-07-03", "--sheets"])
        == 0
    )
    assert len(list_exported_files(f"{out}/konteringsark")) == 5
    accrued_df = read_current_table(spark, out, "postings").where("accrual_periods = 1")
    assert to_multiset(accrued_df.select("invoice_no", "comment")) == to_multiset(
        [(5002, "2023_08_Leasing")]
    )


def test_cli_publishes_report_as_table(spark, june_dir, out):
    assert cli.main(["top_vehicles_per_unit", june_dir, out, "--top", "1"]) == 0
    top_vehicles_df = read_current_table(spark, out, "top_vehicles_per_unit").select(
        "unit_no", "vehicle"
    )
    assert to_multiset(top_vehicles_df) == to_multiset([(410100, "V1"), (410200, "V6")])


@pytest.fixture(scope="module")
def import_rows(awkward_dir) -> dict[str, list[list]]:
    """Return the 37-column import rows of the last edge-case workbook, by feed and invoice."""
    layout_query = load_query("posting/posting_sheet_layout")
    query = f"FROM ({layout_query}) WHERE snapshot = '{awkward.LAST_SNAPSHOT}' ORDER BY line_no"
    invoices = {}
    for row in run_sql(query, awkward_dir).to_pylist():
        invoices.setdefault(f"{row['feed']}/{row['invoice_no']}", []).append(
            [*row.values()][4:]
        )
    return invoices


def list_exported_files(folder: str) -> dict[str, Path]:
    """List the files under the folder recursively, keyed by relative path."""
    return {name: Path(folder, name) for name in compute_file_digests(folder)}


@pytest.mark.usefixtures("any_store")
def test_interrupted_export_leaves_output_unchanged(
    spark, june_dir, tmp_path, out, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    paths = {
        row.path for row in invoice_workbook_export(spark, june_dir, out).collect()
    }
    export_digests = compute_file_digests(out)
    all_digests = compute_file_digests(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DraftEdition, "hand_over", raise_interrupt)
        invoice_workbook_export(spark, june_dir, out)
    assert (
        set(export_digests) == paths and compute_file_digests(tmp_path) == all_digests
    )

    invoice_workbook_export(spark, june_dir, out)
    (archive,) = Path(out + SUPERSEDED_FOLDER).iterdir()
    assert compute_file_digests(out) == compute_file_digests(archive) == export_digests


@pytest.mark.usefixtures("any_store")
def test_each_exported_workbook_matches_its_invoice(
    spark, june_dir, awkward_dir, out, import_rows
):
    invoice_workbook_export(spark, june_dir, out)
    invoice_workbook_export(spark, awkward_dir, out)

    files = list_exported_files(out)
    assert set(files) == {f"{invoice}.xlsx" for invoice in import_rows}
    for invoice, rows in import_rows.items():
        (cells,) = read_cells(files[f"{invoice}.xlsx"].read_bytes()).values()
        assert cells == {
            row_no: {
                c: value for c, value in zip(COLUMN_LETTERS, row) if value is not None
            }
            for row_no, row in enumerate([HEADERS, *rows], start=1)
        }


@pytest.mark.usefixtures("any_store")
def test_each_exported_csv_matches_its_invoice(
    spark, june_dir, awkward_dir, out, import_rows
):
    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else f"{value:.6f}" if isinstance(value, Decimal) else str(value)
        )

    invoice_csv_export(spark, june_dir, out)
    invoice_csv_export(spark, awkward_dir, out)

    files = list_exported_files(out)
    assert set(files) == {f"{invoice}.csv" for invoice in import_rows}
    for invoice, rows in import_rows.items():
        with files[f"{invoice}.csv"].open(encoding="utf-8", newline="") as file:
            assert list(csv.reader(file)) == [
                HEADERS,
                *([*map(format_field, row)] for row in rows),
            ]

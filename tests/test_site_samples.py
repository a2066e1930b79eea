"""Compare the multi-site workbook jobs with a sequential reference implementation."""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postloom.plans.ledger.consolidation import consolidated_ledger
from postloom.plans.sites import ingest, inspection, report
from postloom.plans.statements import with_common_views
from postloom.sinks.editions import read_appended
from postloom.streaming.inbox import stream_workbook_ingest
from tests.support import june
from tests.support.offices import OFFICE_CASES
from tests.support.results import to_multiset, run_sql, read_current_table
from tests.support.spreadsheets import (
    MAPPING_FILES,
    SHEET_NAMES,
    ParsedSheet,
    build_office_files,
    read_cells,
    build_site_file_rows,
)
from tests.support.tables import ACCOUNT_COLUMNS, append_rows, write_tables

CODE_COLUMN_BY_FEED = {"lease": "kodeforklaring", "pass_on": "picd"}
read_sheet = cache(ParsedSheet)


@dataclass
class Site:
    site_id: int
    delivered: dict[str, dict] = field(default_factory=dict)
    mapping_files: dict[str, dict] = field(default_factory=dict)

    @property
    def last(self) -> str | None:
        return max(self.delivered, default=None)

    def sheet(self, table: str, file_name: str | None = None) -> ParsedSheet:
        if table in MAPPING_FILES:
            file = self.mapping_files.get(MAPPING_FILES[table], {"content": b""})
        else:
            file = self.delivered[file_name or self.last]
        return read_sheet(file["content"], table)

    def status(self) -> str:
        if self.last is None:
            return "no_file"
        sheets = [*map(self.sheet, SHEET_NAMES)]
        mappings = [*map(self.sheet, MAPPING_FILES)]
        match_counts = set()
        for feed in CODE_COLUMN_BY_FEED:
            mapping_counts = Counter(
                get_charge_code(row, feed)
                for row in self.sheet(f"{feed}_accounts").rows
            )
            match_counts |= {
                mapping_counts[get_charge_code(row, feed)]
                for row in self.sheet(f"{feed}_sheet").rows
            }
        error_conditions = {
            "unreadable": any(sheet.status == "unreadable" for sheet in sheets),
            "bad_layout": any(sheet.status != "ok" for sheet in sheets),
            "bad_cell": any(sheet.bad_cells for sheet in sheets),
            "bad_mapping": any(
                sheet.status != "ok" or sheet.bad_cells for sheet in mappings
            ),
            "unmapped_code": 0 in match_counts,
            "ambiguous_code": bool(match_counts - {1}),
        }
        return next(
            (name for name, has_error in error_conditions.items() if has_error), "ready"
        )

    def postings(self) -> list[tuple]:
        if self.status() != "ready":
            return []
        tables = {
            table: [{**row, "snapshot": self.last} for row in self.sheet(table).rows]
            for table in (*SHEET_NAMES, *MAPPING_FILES)
        }
        run_date = self.delivered[self.last]["modified_at"].date()
        tables["snapshot_files"] = [{"snapshot": self.last, "run_date": run_date}]
        query = with_common_views(f"SELECT {self.site_id}, * FROM postings")
        return list(to_multiset(run_sql(query, tables)).elements())

    def flaws(self, table: str) -> list[tuple]:
        has_file = (
            self.last
            if table in SHEET_NAMES
            else MAPPING_FILES[table] in self.mapping_files
        )
        if not has_file:
            return [("no_file", None, None)]
        sheet = self.sheet(table)
        if sheet.status == "ok":
            return [
                ("bad_cell", *item)
                for item in Counter(c[1] for c in sheet.bad_cells).items()
            ]
        missing_headers = sheet.missing.split("|") if sheet.missing else [None]
        return [(sheet.status, header, None) for header in missing_headers]


def get_charge_code(row: dict, feed: str) -> str | None:
    return (
        None
        if row[CODE_COLUMN_BY_FEED[feed]] is None
        else str(row[CODE_COLUMN_BY_FEED[feed]]).strip()
    )


@pytest.fixture(scope="module")
def files(sample_dir) -> list[dict]:
    """Return file rows for the sample sites, plus one site per invalid office case."""
    office_rows = [
        build_site_file_rows(-index, build_office_files(overrides))
        for index, (_, overrides) in enumerate(OFFICE_CASES)
    ]
    return sum(
        office_rows, pq.read_table(f"{sample_dir}/site_files.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def sites_dir(tmp_path_factory, files) -> str:
    return write_tables(
        tmp_path_factory.mktemp("sites"), **june.build_tables(site_files=files)
    )


@pytest.fixture(scope="module")
def sites(files) -> list[Site]:
    sites_by_id = {file["site_id"]: Site(file["site_id"]) for file in files}
    for file in files:
        site = sites_by_id[file["site_id"]]
        name = file["file_name"]
        if file["folder"] == "mapping":
            site.mapping_files[name] = file
        elif file["folder"] == "data" and not name.startswith("~$"):
            site.delivered[name] = file
    return list(sites_by_id.values())


@pytest.fixture(scope="module")
def sheets(sites) -> list[tuple[int, str, str, ParsedSheet]]:
    return [
        (site.site_id, file_name, sheet_name, site.sheet(table, file_name))
        for site in sites
        for file_name in site.delivered
        for table, sheet_name in SHEET_NAMES.items()
    ]


def get_loadable_rows(sheets: list, table: str) -> Counter:
    table_sheets = [entry for entry in sheets if entry[2] == SHEET_NAMES[table]]
    return to_multiset(
        (site_id, file_name, *row.values())
        for site_id, file_name, _, s in table_sheets
        for row in s.rows
    )


def test_manifest(spark, sites_dir, sites):
    expected = []
    for site in sites:
        for rank, name in enumerate(sorted(site.delivered, reverse=True), start=1):
            file = site.delivered[name]
            modified_at = file["modified_at"]
            size = len(file["content"])
            is_newer = modified_at > site.delivered[site.last]["modified_at"]
            expected.append(
                (site.site_id, name, modified_at, size, rank, rank == 1, is_newer)
            )
    assert to_multiset(inspection.site_file_manifest(spark, sites_dir)) == to_multiset(
        expected
    )


def test_structure_check(spark, sites_dir, sheets):
    def get_row_counts(sheet: ParsedSheet) -> tuple:
        if sheet.status != "ok":
            return None, None
        return len(sheet.rows) + sheet.bad_rows, sheet.bad_rows

    expected = to_multiset(
        (*key, sheet.status, sheet.missing, *get_row_counts(sheet))
        for *key, sheet in sheets
    )
    assert (
        to_multiset(inspection.workbook_structure_check(spark, sites_dir)) == expected
    )


def test_bad_cells(spark, sites_dir, sheets):
    expected = to_multiset(
        (*key, *cell) for *key, sheet in sheets for cell in sheet.bad_cells
    )
    assert (
        expected
        and to_multiset(inspection.bad_number_cells(spark, sites_dir)) == expected
    )


@pytest.mark.parametrize("table", SHEET_NAMES)
def test_sheet_ingest(spark, sites_dir, out, sheets, table):
    actual_df = getattr(ingest, f"{table}_ingest")(spark, sites_dir, out)

    assert to_multiset(actual_df) == get_loadable_rows(sheets, table)
    table_sheets = [
        sheet for _, _, sheet_name, sheet in sheets if sheet_name == SHEET_NAMES[table]
    ]
    assert read_current_table(spark, out, "quarantined_rows").count() == sum(
        s.bad_rows for s in table_sheets
    )
    assert read_current_table(spark, out, "unusable_sheets").count() == sum(
        s.status != "ok" for s in table_sheets
    )


def test_mapping_ingest(spark, sites_dir, sites):
    expected = to_multiset(
        (
            site.site_id,
            feed,
            row["row_no"],
            get_charge_code(row, feed),
            *map(row.get, ["pids", *ACCOUNT_COLUMNS]),
        )
        for site in sites
        for feed in CODE_COLUMN_BY_FEED
        for row in site.sheet(f"{feed}_accounts").rows
    )
    assert to_multiset(ingest.mapping_workbook_ingest(spark, sites_dir)) == expected


def test_cost_center_maps(spark, sites_dir, out, sites):
    actual = to_multiset(ingest.site_cost_center_maps(spark, sites_dir, out))

    expected, sites_without_map = [], []
    for site in sites:
        voucher = site.last and site.sheet("voucher_sheet")
        if not voucher or voucher.status != "ok" or voucher.bad_cells:
            sites_without_map.append((site.site_id,))
            continue
        first_row_by_key = {}
        for row_no, key, unit in (row.values() for row in voucher.rows):
            first_row_by_key.setdefault(key, (key, unit, row_no))
        expected += [
            (site.site_id, *entry, site.last) for entry in first_row_by_key.values()
        ]

        output_path = Path(out, "maps", f"{site.site_id}.xlsx")
        (cells,) = read_cells(output_path.read_bytes()).values()
        assert [(row.get("A"), row.get("B")) for row in cells.values()] == [
            ("Kostsenternummer", "Kostsenter, beskrivelse"),
            *(entry[:2] for entry in first_row_by_key.values()),
        ]
    assert actual == to_multiset(expected)
    assert to_multiset(
        read_current_table(spark, out, "sites_without_map").select("site_id")
    ) == to_multiset(sites_without_map)


def test_report_lists_all_findings_in_table_and_text_files(
    spark, sites_dir, out, sites
):
    expected = []
    for site in sites:
        for table, source in (SHEET_NAMES | MAPPING_FILES).items():
            expected += [
                (site.site_id, source, *error, None) for error in site.flaws(table)
            ]
        for feed in CODE_COLUMN_BY_FEED:
            tables, source = [f"{feed}_sheet", f"{feed}_accounts"], SHEET_NAMES[
                f"{feed}_sheet"
            ]
            if any(map(site.flaws, tables)):
                continue
            line_counts, mapping_counts = (
                Counter(get_charge_code(row, feed) for row in site.sheet(t).rows)
                for t in tables
            )
            for code in (code for code in line_counts if mapping_counts[code] != 1):
                finding = "ambiguous_code" if mapping_counts[code] else "unmapped_code"
                expected.append(
                    (site.site_id, source, finding, code, line_counts[code], None)
                )
        residual_by_invoice = {
            row[2:4]: row[10] for row in sorted(site.postings(), key=lambda row: row[4])
        }
        expected += [
            (
                site.site_id,
                SHEET_NAMES[f"{feed}_sheet"],
                "large_residual",
                str(invoice),
                None,
                net,
            )
            for (feed, invoice), net in residual_by_invoice.items()
            if abs(net) > 100
        ]

    assert {row[2] for row in expected} == set(report.FINDING_HEADINGS)
    assert to_multiset(report.site_run_report(spark, sites_dir, out)) == to_multiset(
        expected
    )
    reports_by_site = {
        int(file.stem): file.read_text() for file in Path(out).glob("*/reports/*.txt")
    }
    assert reports_by_site.keys() == {site.site_id for site in sites}
    for site_id, source, _, subject, _, _ in expected:
        assert source in reports_by_site[site_id]
        assert (
            subject is None
            or f"\n  {json.dumps(subject, ensure_ascii=False)}"
            in reports_by_site[site_id]
        )


def test_consolidated_ledger_deduplicates_invoices(spark, sites_dir, out, sites):
    invoices, skipped_files = defaultdict(list), []
    for row in june.postings():
        invoices[None, *row[1:3]].append((date(2023, 6, 1), *row))
    for site in sites:
        for name, file in sorted(site.delivered.items()):
            single_file_site = replace(site, delivered={name: file})
            file_invoices = defaultdict(list)
            for site_id, *row in single_file_site.postings():
                month = file["modified_at"].date().replace(day=1)
                file_invoices[site_id, *row[1:3]].append((month, *row))
            invoices |= file_invoices
            skipped_files += [(site.site_id, name, single_file_site.status())] * (
                single_file_site.status() != "ready"
            )
    groups = defaultdict(list)
    for invoice_key, rows in invoices.items():
        for month, *row in rows:
            groups[invoice_key[0], month, *row[4:7]].append((invoice_key, *row[9:12]))
    expected = []
    for key, rows in groups.items():
        invoice_keys, *amounts = zip(*rows)
        expected.append(
            (*key, *map(sum, amounts), len(invoice_keys), len(set(invoice_keys)))
        )

    assert to_multiset(consolidated_ledger(spark, sites_dir, out)) == to_multiset(
        expected
    )
    assert to_multiset(
        read_current_table(spark, out, "skipped_files").drop("run_date")
    ) == to_multiset(skipped_files)


def test_streaming_ingest_loads_each_file_exactly_once_across_runs(
    spark, tmp_path, out, files, sheets
):
    def build_log_entry(sheet_name: str, sheet: ParsedSheet) -> tuple:
        net = sum(row.get("ivam") or row.get("piam") or 0 for row in sheet.rows)
        billed_net = None if sheet_name == SHEET_NAMES["voucher_sheet"] else net
        return sheet.status == "ok", len(sheet.rows), sheet.bad_rows, billed_net

    for batch in (files[1::2], files[::2]):
        append_rows(tmp_path, "site_files", batch)
        log_df = stream_workbook_ingest(spark, str(tmp_path), out)

    assert to_multiset(log_df) == to_multiset(
        (*entry[:3], *build_log_entry(*entry[2:])) for entry in sheets
    )
    for table in SHEET_NAMES:
        loaded_df = read_appended(
            spark, out, table, read_current_table(spark, out, table).schema
        )
        assert to_multiset(loaded_df) == get_loadable_rows(sheets, table)
    quarantined_df = read_appended(
        spark, out, "quarantined_files", "site_id bigint, file_name string"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        {entry[:2] for entry in sheets if entry[3].status != "ok"}
    )

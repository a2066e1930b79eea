"""End-to-end tests that read and write files for synthetic offices."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from postloom.plans.posting.checks import RunRefused
from postloom.plans.posting.monthly import posting_run
from postloom.plans.sites.ingest import office_tables
from postloom.plans.sites.inspection import site_file_manifest
from postloom.plans.sites.report import FINDING_HEADINGS
from tests.support import june
from tests.support.results import to_multiset, get_current_edition_dir
from tests.support.spreadsheets import build_office_files

INVOICE_FILES = {
    f"konteringsark/{feed}/{invoice}.xlsx" for _, feed, invoice, *_ in june.postings()
}


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    mtime = datetime.fromisoformat(june.RUN_DATE).replace(tzinfo=UTC).timestamp()
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


def test_manifest_ranks_by_name_and_includes_empty_and_hidden_files(spark, tmp_path):
    names = [
        "å.txt",
        "a.xlsm",
        "_a.xlsm",
        "Z.xlsm",
        "2023-9.xlsm",
        "2023-10.xlsm",
        ".hidden",
    ]
    folder = write_folder(
        tmp_path, {f"data/{name}": b"" for name in [*names, "~$a.xlsm"]}
    )
    (tmp_path / "data" / "2023-10.xlsm").write_bytes(b"new")

    manifest = site_file_manifest(spark, folder).orderBy("name_rank").collect()
    assert [row.file_name for row in manifest] == names
    assert [row.file_name for row in manifest if row.chosen] == ["å.txt"]
    assert [(r.file_name, r.size_bytes) for r in manifest if r.newer_than_chosen] == [
        (names[5], 3)
    ]


def test_converted_workbooks_are_valid_input_for_table_jobs(spark, tmp_path, out):
    office_tables(spark, write_folder(tmp_path / "in", build_office_files()), out)
    assert to_multiset(
        posting_run(spark, str(get_current_edition_dir(spark, out)))
    ) == to_multiset(june.postings())

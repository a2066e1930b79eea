"""Test site mapping completion with synthetic office data."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from postloom.plans.sites.completion import site_mapping_completion
from postloom.plans.sites.ingest import (
    lease_sheet_ingest,
    mapping_workbook_ingest,
    pass_on_sheet_ingest,
)
from tests.support import june
from tests.support.offices import LEASE_MAPPING, PASS_ON_MAPPING, WORKBOOK_PATH
from tests.support.results import to_multiset
from tests.support.spreadsheets import (
    build_delivery_workbook,
    mapping,
    build_office_files,
    build_site_file_rows,
)
from tests.support.tables import write_tables

CUSTOM_FERRY_ACCOUNT = ("Ferge", 1, "Egen", 2, "Egen", " egen\ntekst", None)
BLANK_CODE_ACCOUNT = (" ", 3, "Tom", 4, "Tom", "Tom", None)
INVALID_MAPPING_ROWS = [
    (" Rente", 5, None, 6, "x", "y", "note"),
    (None, 7),
    CUSTOM_FERRY_ACCOUNT,
    ("Rente", 8),
    ("Ny", "x"),
]
UNKNOWN_LINE = (*june.LEASE_LINES[0][:3], "Ukjent", *june.LEASE_LINES[0][4:])
BLANK_LINE = (*UNKNOWN_LINE[:3], "\t", *UNKNOWN_LINE[4:])
SITES = {
    1: {
        LEASE_MAPPING: mapping(
            "lease_accounts", [*june.LEASE_ACCOUNTS, BLANK_CODE_ACCOUNT]
        )
    },
    2: {LEASE_MAPPING: mapping("lease_accounts", INVALID_MAPPING_ROWS)},
    3: {
        WORKBOOK_PATH: build_delivery_workbook(
            lease_sheet=[*june.LEASE_LINES, BLANK_LINE]
        ),
        LEASE_MAPPING: b"",
        PASS_ON_MAPPING: None,
    },
    4: {
        WORKBOOK_PATH: build_delivery_workbook(lease_sheet=[UNKNOWN_LINE] * 2),
        LEASE_MAPPING: None,
    },
}


def write_site_input(folder: Path, sites: dict[int, dict]) -> str:
    rows = [
        row
        for site, overrides in sites.items()
        for row in build_site_file_rows(site, build_office_files(overrides))
    ]
    return write_tables(folder, site_files=rows)


def compute_expected_result(spark, input_dir: str) -> Counter:
    """Compute the expected completion result from the ingested rows in plain Python."""
    targets_by_key = defaultdict(list)
    line_counts = Counter()
    votes_by_code = defaultdict(lambda: defaultdict(list))
    for site, feed, _, code, *target in mapping_workbook_ingest(
        spark, input_dir
    ).collect():
        targets_by_key[site, feed, code].append(tuple(target))
    for feed, ingest in (
        ("lease", lease_sheet_ingest),
        ("pass_on", pass_on_sheet_ingest),
    ):
        billed_codes = (
            ingest(spark, input_dir).select("site_id", "charge_code").dropna().collect()
        )
        line_counts.update(
            (site, feed, str(code).strip()) for site, code in billed_codes
        )
    valid_targets = {
        (site, feed, code): first
        for (site, feed, code), (first, *duplicates) in targets_by_key.items()
        if not duplicates and None not in first[feed == "lease" :]
    }
    for (site, *code), target in valid_targets.items():
        votes_by_code[tuple(code)][target].append(site)

    result = Counter()
    for key in (key for key in {*targets_by_key, *line_counts} if key[2] is not None):
        votes, site_target = votes_by_code[key[1:]], valid_targets.get(key)
        master_target = min(
            votes, key=lambda t: (-len(votes[t]), min(votes[t])), default=None
        )
        if site_target:
            status = "agrees" if site_target == master_target else "deviates"
        else:
            status = (
                "unresolved"
                if not master_target
                else "replaced" if key in targets_by_key else "added"
            )
        target = site_target or master_target or [None] * 6
        result[
            *key, status, line_counts[key], len(votes.get(master_target, [])), *target
        ] += 1
    return result


def test_sample_site_completion_matches_reference(spark, sample_dir):
    assert to_multiset(
        site_mapping_completion(spark, sample_dir)
    ) == compute_expected_result(spark, sample_dir)


def test_rejects_input_folder_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        site_mapping_completion(spark, str(tmp_path), f"{tmp_path}/")

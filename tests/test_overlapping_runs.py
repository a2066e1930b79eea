"""Concurrent runs on one output folder never mix their files, or lose or duplicate a batch."""

from collections.abc import Callable
from pathlib import Path

import pytest

from postloom.plans.ledger.resends import open_ledger_table, postings_upsert
from postloom.plans.posting import backfill
from postloom.sinks import editions
from postloom.sinks.editions import (
    COMMITTED,
    PUBLISHED,
    DraftEdition,
    RunOvertaken,
    new_edition,
    read_appended,
    roll_forward,
)
from postloom.sinks.fixed_paths import Handover
from postloom.sinks.keyed_table import KeyedTable
from postloom.storage import Location
from tests.support import june
from tests.support.results import to_multiset, read_current_table
from tests.support.runs import (
    read_archived_origins,
    expected_file_origins,
    run,
    read_file_origins,
)
from tests.support.tables import (
    append_rows,
    build_snapshot_file_row,
    sheet,
    write_tables,
)


def inject_concurrent_run(
    patch: pytest.MonkeyPatch,
    target: object,
    attr_name: str,
    concurrent_run: Callable[[], object],
    predicate: Callable[..., bool] = lambda *_: True,
) -> None:
    """Patch a callable to trigger a concurrent run once, before its first matching call."""
    original = getattr(target, attr_name)
    pending = [concurrent_run]

    def wrapper(*args, **kwargs):
        if pending and predicate(*args):
            pending.pop()()
        return original(*args, **kwargs)

    patch.setattr(target, attr_name, wrapper)


def is_record(file: Location, _text: str) -> bool:
    return file.name in (COMMITTED, PUBLISHED)


def append(spark, out: str, row_id: int) -> None:
    with new_edition(spark, out) as edition:
        edition.write("rows", spark.range(row_id, row_id + 1, numPartitions=1))


def read_appended_ids(spark, out: str) -> list[int]:
    return sorted(
        row.id for row in read_appended(spark, out, "rows", "id long").collect()
    )


def test_superseded_run_cleans_up_its_files(spark, tmp_path, out, monkeypatch):
    run(spark, out, "old")
    inject_concurrent_run(
        monkeypatch, DraftEdition, "hand_over", lambda: run(spark, out, "next")
    )
    with pytest.raises(RunOvertaken):
        run(spark, out, "new")

    assert read_current_table(
        spark, out, "runs"
    ).first().run == "next" and read_file_origins(out) == expected_file_origins("next")
    assert len(list(Path(out).glob("edition-*"))) == 2 and not list(
        tmp_path.glob("*.staging-*")
    )


def test_stale_commit_is_never_published(spark, out, monkeypatch):
    inject_concurrent_run(
        monkeypatch, Location, "write_whole", lambda: run(spark, out, "next"), is_record
    )
    with pytest.raises(RunOvertaken):
        run(spark, out, "new")
    roll_forward(spark, out)

    assert read_current_table(
        spark, out, "runs"
    ).first().run == "next" and read_file_origins(out) == expected_file_origins("next")


def test_later_run_completes_in_progress_publish(spark, out, monkeypatch):
    run(spark, out, "old")
    inject_concurrent_run(
        monkeypatch, Handover, "retire", lambda: run(spark, out, "next")
    )
    run(spark, out, "new")

    assert read_current_table(
        spark, out, "runs"
    ).first().run == "next" and read_file_origins(out) == expected_file_origins("next")
    assert read_archived_origins(out) == [
        expected_file_origins("old"),
        expected_file_origins("new"),
    ]


def test_failed_later_run_does_not_block_earlier_run(spark, out):
    with new_edition(spark, out) as edition:
        edition.write("rows", spark.range(1))
        with pytest.raises(ValueError), new_edition(spark, out):
            raise ValueError
    assert read_appended_ids(spark, out) == [0]


def test_killed_run_does_not_block_later_run(spark, out):
    Path(out, "edition-00000007-killed/rows").mkdir(parents=True)
    append(spark, out, 1)
    assert read_appended_ids(spark, out) == [1]


def test_conflicting_append_is_applied_exactly_once_after_retry(
    spark, out, monkeypatch
):
    inject_concurrent_run(
        monkeypatch, Location, "write_whole", lambda: append(spark, out, 2), is_record
    )
    with pytest.raises(RunOvertaken):
        append(spark, out, 1)
    assert read_appended_ids(spark, out) == [2]

    append(spark, out, 1)
    assert read_appended_ids(spark, out) == [1, 2]


def test_reading_long_history_opens_few_commit_records(spark, out, monkeypatch):
    monkeypatch.setattr(editions, "EARLIER_PER_RECORD", 4)
    for row_id in range(2):
        marker_only_edition = Path(out, f"edition-{row_id:08d}-plain")
        spark.range(row_id, row_id + 1).write.parquet(f"{marker_only_edition}/rows")
        (marker_only_edition / PUBLISHED).touch()
    for row_id in range(2, 10):
        append(spark, out, row_id)
    opened_files, read_text = [], Location.read_text
    monkeypatch.setattr(
        Location, "read_text", lambda file: opened_files.append(file) or read_text(file)
    )

    assert read_appended_ids(spark, out) == list(range(10)) and len(opened_files) == 3


def test_stale_upsert_does_not_overwrite_resent_invoice(
    spark, tmp_path, out, monkeypatch
):
    folder = write_tables(tmp_path / "in", **june.build_tables())
    august = "2023-08.xlsm"
    append_rows(
        folder, "snapshot_files", [build_snapshot_file_row(august, "2023-08-10")]
    )
    append_rows(folder, "voucher_sheet", sheet("voucher_sheet", august, june.VOUCHER))
    append_rows(
        folder, "lease_sheet", sheet("lease_sheet", august, june.LEASE_LINES[:1])
    )

    def upsert_snapshot(snapshot: str) -> None:
        postings_upsert(spark, folder, out, snapshots=[snapshot])

    inject_concurrent_run(
        monkeypatch, KeyedTable, "upsert", lambda: upsert_snapshot(august)
    )
    with pytest.raises(RunOvertaken):
        upsert_snapshot(june.SNAPSHOT)
    upsert_snapshot(june.SNAPSHOT)

    ledger_df = open_ledger_table(spark, out).read()
    assert to_multiset(ledger_df.groupBy("snapshot").count()) == to_multiset(
        [(june.SNAPSHOT, 10), (august, 2)]
    )


def test_concurrent_backfills_post_workbook_exactly_once(
    spark, tmp_path, out, monkeypatch
):
    folder = write_tables(tmp_path / "in", **june.build_tables())

    def run_backfill() -> None:
        backfill.posting_backfill_resume(spark, folder, out)

    inject_concurrent_run(monkeypatch, backfill, "new_edition", run_backfill)
    with pytest.raises(RunOvertaken):
        run_backfill()
    assert backfill.read_archived_postings(spark, out).count() == 14

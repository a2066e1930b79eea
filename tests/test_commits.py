"""Test that tables and import files stay consistent when a run is interrupted at any step."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from postloom.sinks import fixed_paths
from postloom.sinks.editions import (
    MANIFEST,
    UNACCOUNTED,
    get_current_edition,
    get_delivery_state,
    new_edition,
    roll_forward,
)
from postloom.sinks.fixed_paths import SUPERSEDED_FOLDER, Handover
from tests.support.events import recorded
from tests.support.results import to_multiset, read_current_table
from tests.support.runs import (
    FILES_BY_RUN,
    read_archived_origins,
    expected_file_origins,
    run,
    read_file_origins,
)
from tests.support.stores import use_object_store


def inject_step_failure(patch, step: str, after: bool) -> None:
    original = getattr(Handover, step)

    def interrupt_step(*args, **kwargs) -> None:
        if after:
            original(*args, **kwargs)
        raise KeyboardInterrupt

    patch.setattr(Handover, step, interrupt_step)


def inject_move_failure(patch, to_archive: bool) -> None:
    def should_fail(source: str, target: str) -> bool:
        return (
            source.endswith("lease/2") and (SUPERSEDED_FOLDER in target) == to_archive
        )

    use_object_store(patch, should_fail)


FAILURE_SCENARIOS = {
    "right after the commit": (
        "old",
        lambda patch: inject_step_failure(patch, "retire", after=False),
    ),
    "in the midst of retiring": (
        "old",
        lambda patch: inject_move_failure(patch, to_archive=True),
    ),
    "after retiring": (
        "old",
        lambda patch: inject_step_failure(patch, "retire", after=True),
    ),
    "before placing": (
        "new",
        lambda patch: inject_step_failure(patch, "place", after=False),
    ),
    "in the midst of placing": (
        "new",
        lambda patch: inject_move_failure(patch, to_archive=False),
    ),
    "after the whole swap": (
        "new",
        lambda patch: inject_step_failure(patch, "place", after=True),
    ),
}


@pytest.mark.parametrize("moment", FAILURE_SCENARIOS)
def test_files_and_tables_stay_consistent_at_every_failure_point(
    spark, out, monkeypatch, moment
):
    visible_run, inject_failure = FAILURE_SCENARIOS[moment]
    run(spark, out, "old")
    with monkeypatch.context() as patch, pytest.raises(
        (KeyboardInterrupt, PythonException)
    ):
        inject_failure(patch)
        run(spark, out, "new")

    assert read_current_table(spark, out, "runs").first().run == visible_run
    assert read_file_origins(out).items() <= expected_file_origins(visible_run).items()

    roll_forward(spark, out)
    assert dict(
        read_current_table(spark, out, "runs").select("file", "run").collect()
    ) == expected_file_origins("new")
    assert read_file_origins(out) == expected_file_origins(
        "new"
    ) and read_archived_origins(out) == [expected_file_origins("old")]
    assert not get_current_edition(spark, out).has(UNACCOUNTED)


def test_roll_forward_reports_lost_staged_file(
    spark, tmp_path, out, monkeypatch, caplog
):
    assert get_delivery_state(spark, out).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_step_failure(patch, "place", after=False)
        run(spark, out, "new")
    assert dict(get_delivery_state(spark, out).collect()) == dict.fromkeys(
        FILES_BY_RUN["new"], "staged"
    )
    next(tmp_path.glob("*.staging-*/lease/3")).unlink()

    assert to_multiset(roll_forward(spark, out).read(UNACCOUNTED)) == to_multiset(
        [("lease/3",)]
    )
    assert "1 file(s) were imported or lost" in caplog.text
    states = dict(get_delivery_state(spark, out).collect())
    assert states == {"lease/2": "placed", "lease/3": "gone", "lease/4": "placed"}


def test_unmanaged_file_with_non_utf8_name_is_archived(spark, out):
    name = os.fsdecode("lease/i går/kjøretøy".encode("latin-1"))
    Path(out, name).parent.mkdir(parents=True)
    Path(out, name).write_text("foreign")
    run(spark, out, "new")
    assert read_file_origins(out) == expected_file_origins(
        "new"
    ) and read_archived_origins(out) == [{name: "foreign"}]


def test_next_run_recovers_interrupted_run_without_losing_files(
    spark, out, monkeypatch
):
    run(spark, out, "old")
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        inject_move_failure(patch, to_archive=False)
        run(spark, out, "new")
    run(spark, out, "next")

    assert read_file_origins(out) == expected_file_origins("next")
    assert read_archived_origins(out) == [
        expected_file_origins("old"),
        expected_file_origins("new"),
    ]


def test_handover_archives_replaced_files_and_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    for name in (
        "lease/deep/down/stray",
        "pass_on/.hidden",
        "notes",
        "../elsewhere/kept",
    ):
        Path(out, name).parent.mkdir(parents=True, exist_ok=True)
        Path(out, name).write_text("foreign")
    Path(out, "lease/link").symlink_to(tmp_path / "elsewhere")
    steps_to_replay = []
    original_retire = Handover.retire

    def record_and_retire(handover, **kwargs) -> None:
        steps_to_replay.extend(
            [lambda: original_retire(handover, **kwargs), handover.place]
        )
        original_retire(handover, **kwargs)

    monkeypatch.setattr(Handover, "retire", record_and_retire)
    run(spark, out, "new")
    for step in steps_to_replay:
        step()

    assert (
        read_file_origins(out) == expected_file_origins("new")
        and Path(out, "notes").exists()
    )
    assert read_archived_origins(out) == [
        dict.fromkeys(["lease/deep/down/stray", "pass_on/.hidden"], "foreign")
    ]
    assert (tmp_path / "elsewhere/kept").exists() and not Path(
        out, "lease/link"
    ).exists()
    assert not list(tmp_path.glob("*.staging-*"))


def test_run_fails_when_manifest_lists_unstaged_file(spark, out):
    parts = spark.createDataFrame([("lease/1", 0, 1, 1)], fixed_paths.MANIFEST_SCHEMA)
    with pytest.raises(PythonException, match="lease/1"), new_edition(
        spark, out
    ) as edition:
        edition.hand_over(parts, ["lease"])


def test_files_in_one_folder_are_distributed_across_tasks(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(fixed_paths, "PATHS_PER_TASK", 50)
    use_object_store(monkeypatch)
    paths = [f"lease/{n}" for n in range(400)]
    run(spark, out, "old", paths)
    with recorded(spark, tmp_path) as event_log:
        run(spark, out, "new")

    assert event_log.largest_share(of_at_least=len(paths)) < 1 / 5
    assert read_file_origins(out) == expected_file_origins(
        "new"
    ) and read_archived_origins(out) == [dict.fromkeys(paths, "old")]
    manifest_df = (
        read_current_table(spark, out, MANIFEST)
        .dropna()
        .select("path", "records", "bytes")
    )
    assert to_multiset(manifest_df) == to_multiset(
        (path, 1, 4) for path in FILES_BY_RUN["new"]
    )


def test_write_routed_splits_rows_and_computes_totals_in_one_job(spark, tmp_path, out):
    df = spark.range(5).selectExpr(
        "id", "-id AS minus", "IF(id < 2, 'low', 'high') AS side"
    )
    columns_by_table = {"low": ["id"], "high": ["minus", "id"], "none": ["minus"]}
    with recorded(spark, tmp_path) as event_log, new_edition(spark, out) as edition:
        edition.write_routed(
            "sides", df, "side", columns_by_table, totals={"sum": F.sum("id")}
        )

    published = get_current_edition(spark, out)
    assert event_log.jobs() == 1 and published.totals("sides") == {"sum": 10}
    assert to_multiset(published.read("low")) == to_multiset([(0,), (1,)])
    assert to_multiset(published.read("high")) == to_multiset(
        (-n, n) for n in (2, 3, 4)
    )
    assert (
        published.read("none").columns == ["minus"] and published.read("none").isEmpty()
    )


def test_paginated_task_reports_include_all_files(spark, out, monkeypatch):
    monkeypatch.setattr("postloom.sinks.files.PARTS_PER_REPORT", 2)
    paths = [f"lease/{number}" for number in range(25)]
    run(spark, out, "new", paths)
    assert read_file_origins(out) == dict.fromkeys(paths, "new")

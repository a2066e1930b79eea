"""Compaction bounds the folder count of incremental tables and rarely rewrites large parts."""

import json
from collections.abc import Iterable
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from postloom.sinks import editions, merging
from postloom.sinks.editions import (
    get_current_edition,
    new_edition,
    read_appended,
    list_obsolete_editions,
)
from postloom.sinks.keyed_table import TABLE_METADATA_FILE, COMPACTED_ROWS, KeyedTable
from postloom.sinks.merging import plan_compaction
from postloom.storage import Location
from tests.support.results import to_multiset, read_current_table


@pytest.fixture(autouse=True)
def small_limits(monkeypatch) -> None:
    monkeypatch.setattr(editions, "MOST_PARTS", 3)
    monkeypatch.setattr(merging, "BYTES_PER_WEIGHT", 1)


def measure_rewrite_volume(sizes: Iterable[int], most: int) -> int:
    """Return the total size rewritten by compaction, asserting no batch is lost or reordered."""
    parts, batches_by_part, batches, rewrite_volume = {}, {}, [], 0
    for batch in enumerate(sizes):
        batches.append(batch)
        batches_by_part[str(batch)] = [batch]
        parts, to_compact = plan_compaction(parts | {str(batch): batch[1]}, most)
        if to_compact:
            batches_by_part[str(batch)] = [
                b for path in to_compact for b in batches_by_part.pop(path)
            ]
            parts[str(batch)] = sum(size for _, size in batches_by_part[str(batch)])
            rewrite_volume += parts[str(batch)]
        assert len(parts) <= most and min(parts.values()) >= 0
    assert [b for path in parts for b in batches_by_part[path]] == batches
    return rewrite_volume


def create_range_df(spark, start: int, count: int = 1) -> DataFrame:
    return spark.range(start, start + count, numPartitions=1)


def append(spark, out: str, start: int, count: int = 1) -> str:
    with new_edition(spark, out) as edition:
        edition.append("rows", create_range_df(spark, start, count))
    return edition.name


def read_appended_ids(spark, out: str) -> list[int]:
    return sorted(
        row.id for row in read_appended(spark, out, "rows", "id long").collect()
    )


def extract_edition_names(paths: Iterable[str]) -> set[str]:
    return {editions.EDITION_NAME_PATTERN.search(str(path))[0] for path in paths}


@settings(max_examples=300)
@given(st.lists(st.integers(0, 1000), max_size=60), st.integers(1, 6))
def test_compaction_bounds_part_count_and_preserves_order(sizes, most):
    measure_rewrite_volume(sizes, most)


def test_write_amplification_stays_low_over_long_history():
    assert measure_rewrite_volume([1] * 20_000, most=32) < 4 * 20_000
    assert measure_rewrite_volume([1] * 20_000, most=8) < 10 * 20_000


def test_small_batches_do_not_trigger_rewrite_of_large_part():
    assert measure_rewrite_volume([10**6, *[1] * 5_000], most=8) < 10**6


def test_append_preserves_all_rows_and_large_part(spark, out):
    large_edition = append(spark, out, 0, 20_000)
    for row_id in range(20_000, 20_006):
        append(spark, out, row_id)

    referenced = extract_edition_names(
        read_appended(spark, out, "rows", "id long").inputFiles()
    )
    assert read_appended_ids(spark, out) == list(range(20_006))
    assert large_edition in referenced and len(referenced) <= 3
    assert (
        extract_edition_names(list_obsolete_editions(spark, out))
        == extract_edition_names(Path(out).iterdir()) - referenced
    )


def test_failure_after_compaction_leaves_table_unchanged(spark, out):
    for row_id in range(3):
        append(spark, out, row_id)
    with pytest.raises(ValueError), new_edition(spark, out) as edition:
        edition.append_all(rows=create_range_df(spark, 3))
        assert edition.has(editions.MERGED)
        raise ValueError
    assert read_appended_ids(spark, out) == [0, 1, 2] and not list_obsolete_editions(
        spark, out
    )

    append(spark, out, 3)
    assert read_appended_ids(spark, out) == [0, 1, 2, 3]


def test_append_compacts_existing_table_with_one_part_per_edition(spark, out):
    for row_id in range(4):
        with new_edition(spark, out) as edition:
            edition.write("rows", create_range_df(spark, row_id))
    assert not list_obsolete_editions(spark, out)

    append(spark, out, 4, count=0)
    assert (
        read_appended_ids(spark, out) == [0, 1, 2, 3]
        and len(list_obsolete_editions(spark, out)) == 4
    )


def test_run_can_append_to_subset_of_tables(spark, out):
    append(spark, out, 0)
    with new_edition(spark, out) as edition:
        edition.append("others", create_range_df(spark, 7))
    assert read_appended_ids(spark, out) == [0]

    append(spark, out, 1)
    assert read_appended_ids(spark, out) == [0, 1] and not list_obsolete_editions(
        spark, out
    )
    assert to_multiset(read_appended(spark, out, "others", "id long")) == to_multiset(
        [(7,)]
    )


def test_in_progress_edition_is_not_obsolete(spark, out):
    assert not list_obsolete_editions(spark, out)
    append(spark, out, 0)
    with new_edition(spark, out) as edition:
        edition.append("rows", create_range_df(spark, 1))
        assert not list_obsolete_editions(spark, out)


def test_compacted_upserts_override_rows_without_rewriting_large_part(spark, out):
    table = KeyedTable(spark, out, "key long, value long", ["key"], merge_after=2)
    large_df = table.upsert(
        create_range_df(spark, 0, 20_000).selectExpr("id AS key", "0L AS value")
    )
    for rows in ([(1, 1), (2, 1)], [(2, 2), (None, 2)], [(3, 3)]):
        table.upsert(spark.createDataFrame(rows, table.schema))

    upserted = [(1, 1), (2, 2), (None, 2), (3, 3)]
    rows = table.read()
    assert to_multiset(read_current_table(spark, out, COMPACTED_ROWS)) == to_multiset(
        upserted
    )
    assert to_multiset(rows) == to_multiset(
        [*upserted, *((key, 0) for key in (0, *range(4, 20_000)))]
    )
    assert set(large_df.inputFiles()) < set(rows.inputFiles())
    unreferenced = extract_edition_names(Path(out).iterdir()) - extract_edition_names(
        rows.inputFiles()
    )
    assert (
        extract_edition_names(list_obsolete_editions(spark, out)) == unreferenced
        and len(unreferenced) == 2
    )


def test_compacts_batches_without_weights_in_metadata(spark, out):
    table = KeyedTable(spark, out, "id long", ["id"], merge_after=1)
    with new_edition(spark, out) as edition:
        edition.write("first", create_range_df(spark, 0, 2))
        metadata = {"loads": {"": [f"{edition.name}/first"]}, "sources": []}
        (edition.folder / TABLE_METADATA_FILE).write_text(json.dumps(metadata))
    table.upsert(create_range_df(spark, 1, 2))

    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (2,)])
    assert extract_edition_names(table.read().inputFiles()) == {
        get_current_edition(spark, out).name
    }


def test_listing_many_editions_uses_few_jvm_calls(spark, tmp_path, monkeypatch):
    names = sorted(
        [*(f"edition-{n:08d}-a" for n in range(500)), "a b%20ø", "line\nbreak"]
    )
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, tmp_path)
    client = spark._jvm._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k)
    )

    assert folder.entries() == names
    assert 0 < sum(command.startswith("c\n") for command, *_ in calls) < 10

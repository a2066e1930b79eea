"""Tests for the edition, keyed table and file sinks."""

import csv
import random
import zipfile
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from postloom.schemas import POSTINGS_SCHEMA
from postloom.sinks.editions import get_current_edition, new_edition
from postloom.sinks.files import write_files
from postloom.sinks.formats import csv_format, workbook_format
from postloom.sinks.invoice_sheets import (
    read_invoice_csv,
    write_invoice_csv,
    write_invoice_workbooks,
)
from postloom.sinks.keyed_table import COMPACTED_ROWS, KeyedTable
from postloom.storage import (
    SHARED_FOLDER_SETTING,
    Location,
    materialize,
    materialized,
    get_shared_folder,
)
from tests.support import june
from tests.support.results import (
    to_multiset,
    get_current_edition_dir,
    compute_file_digests,
    read_current_table,
)
from tests.support.spreadsheets import read_cells

SHEET_COLUMNS = {"No, #": "position", "Blank": None, "Text & more": "text"}
# With three rows per part, these row counts cover partial, full and multi-part files.
FILE_LENGTHS = (1, 3, 6, 7)


@pytest.fixture
def documents(spark):
    rows = [
        (f"d/{size}", n, f"0{n}\n<ø>")
        for size in FILE_LENGTHS
        for n in range(size, 0, -1)
    ]
    return spark.createDataFrame(rows, "name string, position int, text string")


def write_documents(edition, documents, file_format):
    return write_files(
        edition.folder / "files", documents, F.col("name"), "position", file_format
    )


def test_aborted_edition_leaves_published_and_unrelated_files_intact(spark, out):
    Path(out).mkdir()
    (Path(out) / "notes.txt").write_text("someone else's")
    for size in (1, 2):
        with new_edition(spark, out) as edition:
            edition.write("rows", spark.range(size))
    digests_before = compute_file_digests(out)

    with pytest.raises(ValueError), new_edition(spark, out) as edition:
        edition.write("rows", spark.range(3))
        raise ValueError
    assert compute_file_digests(out) == digests_before

    with pytest.raises(KeyboardInterrupt), new_edition(spark, out) as edition:
        edition.write("rows", spark.range(4))
        raise KeyboardInterrupt
    assert (
        compute_file_digests(out) == digests_before
        and read_current_table(spark, out, "rows").count() == 2
    )


def test_edition_is_not_published_if_any_table_write_fails(spark, out):
    failing_df = spark.range(1).select(F.raise_error("no good").cast("int").alias("id"))
    with pytest.raises(Exception, match="no good"), new_edition(spark, out) as edition:
        edition.write_all(sound=spark.range(1), broken=failing_df)
    assert get_current_edition(spark, out) is None


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(spark, out):
    table = KeyedTable(spark, out, "key int, value string", ["key"], merge_after=2)
    batches = [
        [(1, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "d")],
        [(2, "e"), (3, "f")],
        [(None, "g"), (None, "h")],
        [(3, "i")],
    ]
    expected = []
    for rows in batches:
        table.upsert(spark.createDataFrame(rows, table.schema))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert to_multiset(table.read()) == to_multiset(expected)

    assert len({file.split("/")[-3] for file in table.read().inputFiles()}) == 2
    assert to_multiset(table.read("key = 3 OR key IS NULL")) == to_multiset(
        [(3, "i"), (None, "g"), (None, "h")]
    )


def test_compaction_rewrites_only_snapshots_with_many_batches(spark, out):
    schema = "snapshot string, key int, value int"
    table = KeyedTable(spark, out, schema, ["snapshot", "key"], merge_after=2)
    for rows in ([("may", 1, 1), ("june", 1, 1)], [("june", 2, 2)], [("june", 1, 3)]):
        table.upsert(spark.createDataFrame(rows, schema))

    assert to_multiset(read_current_table(spark, out, COMPACTED_ROWS)) == to_multiset(
        [("june", 1, 3), ("june", 2, 2)]
    )
    assert to_multiset(table.read()) == to_multiset(
        [("may", 1, 1), ("june", 1, 3), ("june", 2, 2)]
    )
    assert all(
        COMPACTED_ROWS in file for file in table.read_snapshots(["june"]).inputFiles()
    )


def test_large_workbook_is_split_across_sheets(spark, documents, out):
    with new_edition(spark, out) as edition:
        file_format = workbook_format(SHEET_COLUMNS, documents, "position", part_rows=3)
        parts_df = write_documents(edition, documents, file_format)
        record_counts = to_multiset(parts_df.groupBy("path").sum("records"))

    assert record_counts == to_multiset((f"d/{size}", size) for size in FILE_LENGTHS)
    for size in FILE_LENGTHS:
        file = get_current_edition_dir(spark, out) / "files" / "d" / str(size)
        assert zipfile.ZipFile(file).testzip() is None
        rows = [{"A": n, "C": f"0{n}\n<ø>"} for n in range(1, size + 1)]
        assert list(read_cells(file.read_bytes()).values()) == [
            dict(
                enumerate(
                    [dict(zip("ABC", SHEET_COLUMNS)), *rows[start : start + 3]], start=1
                )
            )
            for start in range(0, size, 3)
        ]


def test_special_characters_round_trip_through_xlsx_and_csv(spark, out):
    # The posting comments are deliberately garbled to exercise escaping.
    rng = random.Random(6)
    tokens = [
        *'"\\,;#\r\n\t <>&_x\0\x0b\x85ø',
        "_x000A_",
        "000A_",
        chr(0xFEFF),
        chr(0xFFFF),
        "]]>",
    ]
    comments = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    base_row = june.postings()[0]
    rows = [
        (*base_row[:3], n, *base_row[4:8], c, *base_row[9:])
        for n, c in enumerate(comments, start=1)
    ]
    postings_df = spark.createDataFrame(rows, POSTINGS_SCHEMA)

    with new_edition(spark, out) as edition:
        write_invoice_workbooks(edition.folder / "sheets", postings_df)
    output_path = get_current_edition_dir(spark, out) / "sheets/lease/5001.xlsx"
    (cells,) = read_cells(output_path.read_bytes()).values()
    assert [row["I"] for row in cells.values()][1:] == comments

    with new_edition(spark, out) as edition:
        parts_df = write_invoice_csv(edition.folder / "sheets", postings_df)
        actual = to_multiset(read_invoice_csv(edition.folder / "sheets", parts_df))
    output_path = get_current_edition_dir(spark, out) / "sheets/lease/5001.csv"
    with output_path.open(encoding="utf-8", newline="") as file:
        assert [record[8] for record in csv.reader(file)][1:] == comments
    assert actual == to_multiset(postings_df.drop("snapshot"))


def test_task_retries_leave_no_partial_or_orphaned_files(spark, documents, out):
    def fail_on_first_attempt(write_fn):
        def wrapper(stream, content):
            if TaskContext.get().attemptNumber() == 0:
                stream.write(b"half a file")
                raise OSError("executor lost")
            write_fn(stream, content)

        return wrapper

    base_format = csv_format(SHEET_COLUMNS, part_rows=3)
    flaky_format = replace(
        base_format,
        write=fail_on_first_attempt(base_format.write),
        join=fail_on_first_attempt(base_format.join),
    )
    with new_edition(spark, out) as edition:
        write_documents(edition, documents, flaky_format)

    edition_dir = get_current_edition_dir(spark, out)
    files = {
        name for name in compute_file_digests(edition_dir) if "_PUBLISHED" not in name
    }
    assert files == {f"files/d/{size}" for size in FILE_LENGTHS}
    for size in FILE_LENGTHS:
        with (edition_dir / "files" / "d" / str(size)).open(
            encoding="utf-8", newline=""
        ) as file:
            rows = [[str(n), "", f"0{n}\n<ø>"] for n in range(1, size + 1)]
            assert list(csv.reader(file)) == [list(SHEET_COLUMNS), *rows]


def test_file_write_error_fails_the_run(spark, documents, out):
    with pytest.raises(Exception, match="directory"), new_edition(
        spark, out
    ) as edition:
        (edition.folder / "files").touch()
        write_documents(edition, documents, csv_format(SHEET_COLUMNS, part_rows=3))
    assert get_current_edition(spark, out) is None


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(1)) as df:
        files = [Location(spark, file) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_get_shared_folder_raises_on_cluster_when_not_configured():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

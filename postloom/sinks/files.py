"""Write many named files from the executors, such as one per invoice.

Spark's built-in writers cannot set file names, and they commit every file from a single machine,
which does not scale to millions of small documents.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postloom.operators.partitioning import repartition_by_keys
from postloom.storage import (
    Location,
    ManagedFolder,
    materialize,
    observe_totals,
    python_file_system,
)

WRITE_BUFFER_BYTES = 1 << 16
# Maximum number of write results per Arrow batch, regardless of how many files a task writes.
PARTS_PER_REPORT = 10_000
WRITE_RESULT_TYPE = pa.struct(
    {
        "path": pa.string(),
        "part": pa.int64(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "piece": pa.string(),
    }
)


@dataclass(frozen=True)
class FileFormat:
    """Defines how rows are serialized to a file.

    `record` renders a row as text in the JVM. `write` streams up to `part_rows` records into a
    valid file, and `join` merges several such files into one by copying their bytes.
    """

    record: Column
    part_rows: int
    write: Callable[[BinaryIO, Iterator[str]], None]
    join: Callable[[BinaryIO, Iterator[BinaryIO]], None]


def write_files(
    folder: Location,
    rows: DataFrame,
    path: Column,
    position: str,
    file_format: FileFormat,
) -> DataFrame:
    """Write each row to `<folder>/<path>`; return `path`, `part`, `records` and `bytes` per part.

    The `position` column must number each file's rows consecutively from 1. Large files are
    rendered and compressed in parts by parallel tasks, and a single task merges the encoded bytes.
    A file is moved to its final path once complete, so failed or retried tasks leave no partial
    files.
    """
    staging_dir = ManagedFolder(rows.sparkSession, folder.uri, "_drafts")
    uris = (staging_dir.uri, folder.uri)
    part_rows = file_format.part_rows
    write = file_format.write
    merge = file_format.join

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        staging_area = _TaskStagingArea(*uris)
        for (file_path, part), group in groupby(_iter_rows(batches), itemgetter(0, 1)):
            counter = count()
            with staging_area.draft() as stream:
                write(stream, (record for (_, _, record), _ in zip(group, counter)))
                size_bytes = stream.tell()
            record_count = next(counter)
            if part == 0 and record_count < part_rows:
                staging_area.publish(file_path)
                yield file_path, part, record_count, size_bytes, None
            else:
                yield file_path, part, record_count, size_bytes, staging_area.set_aside()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(write_parts(batches), PARTS_PER_REPORT):
            yield pa.RecordBatch.from_struct_array(pa.array(results, WRITE_RESULT_TYPE))

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_area = _TaskStagingArea(*uris)
        for file_path, group in groupby(_iter_rows(batches), itemgetter(0)):
            with staging_area.draft() as stream:
                merge(
                    stream, staging_area.open_each(part_path for *_, part_path in group)
                )
            staging_area.publish(file_path)
            yield pa.record_batch({"path": [file_path]})

    keyed_df = rows.withColumns(
        {"path": path, "part": F.expr(f"({position} - 1) DIV {part_rows}")}
    )
    parts_df, observation = observe_totals(
        repartition_by_keys(keyed_df, "path", "part")
        .sortWithinPartitions("path", position)
        .select("path", "part", file_format.record.alias("record"))
        .mapInArrow(write_partition, from_arrow_type(WRITE_RESULT_TYPE)),
        pieces=F.count("piece"),
    )
    parts_df = materialize(parts_df)
    if observation.get["pieces"]:
        unmerged_df = repartition_by_keys(parts_df.where("piece IS NOT NULL"), "path")
        unmerged_df.sortWithinPartitions("path", "part").mapInArrow(
            merge_parts, "path string"
        ).count()
    staging_dir.discard()
    return parts_df.drop("piece")


class _TaskStagingArea:
    """A staging area for temporary files, private to one task attempt."""

    def __init__(self, staging_uri: str, target_uri: str):
        self._files, self._target = python_file_system(target_uri)
        self._draft = (
            f"{python_file_system(staging_uri)[1]}/{TaskContext.get().taskAttemptId()}"
        )
        self._pieces = count()
        self._made_folder = None

    def draft(self) -> AbstractContextManager[BinaryIO]:
        return self._files.open_output_stream(
            self._draft, buffer_size=WRITE_BUFFER_BYTES
        )

    def publish(self, path: str) -> None:
        """Move the temporary file to its final path."""
        final_path = f"{self._target}/{path}"
        if (folder := final_path.rpartition("/")[0]) != self._made_folder:
            self._files.create_dir(folder)
            self._made_folder = folder
        self._files.move(self._draft, final_path)

    def set_aside(self) -> str:
        """Save the temporary file as a part to be merged later, and return its path."""
        part_path = f"{self._draft}-piece-{next(self._pieces)}"
        self._files.move(self._draft, part_path)
        return part_path

    def open_each(self, pieces: Iterator[str]) -> Iterator[BinaryIO]:
        for part_path in pieces:
            with self._files.open_input_file(part_path) as stream:
                yield stream


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())

"""Deliver files to the fixed paths that a downstream system imports from.

A run writes the files to a staging directory next to the output directory and lists them in a
manifest. Tasks then move them individually, because object stores cannot rename directories. All
previous files are archived before any new ones are delivered, so files from two runs are never
mixed. Each step is idempotent: after an interruption, it moves only the remaining files.

Archived files are kept in `<output folder>.superseded/<run>/`, which importers do not read and
from which nothing is ever deleted.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.listing import get_filesystem, entries, file_info
from postloom.operators.joins import lookup_join
from postloom.storage import python_file_system

SUPERSEDED_FOLDER = ".superseded"
# The manifest lists the parts of the staged files as `write_files` does. A row with a null `part`
# identifies a file or directory whose existing contents should be archived.
MANIFEST_SCHEMA = "path string, part bigint, records bigint, bytes bigint"
IS_STAGED = "part = 0"
IS_REPLACED = "part IS NULL"
FILE_STATE_SCHEMA = "path string, state string"
PATHS_PER_TASK = 2_000


def build_manifest(
    parts_df: DataFrame, replaced: DataFrame | Sequence[str]
) -> DataFrame:
    """Build a manifest from staged file parts and a DataFrame or list of the paths they replace."""
    if not isinstance(replaced, DataFrame):
        replaced = parts_df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(replaced))
        )
    return parts_df.unionByName(replaced.toDF("path"), allowMissingColumns=True)


@dataclass(frozen=True)
class Handover:
    """File delivery for one run. `manifest` holds relative paths, and `size` is its row count."""

    manifest: DataFrame
    size: int
    staging: str
    output: str
    archive: str

    def retire(self, fence: str, earlier: "Handover | None" = None) -> None:
        """Move every file at or under a replaced path to the archive.

        The `earlier` run's files are read from its manifest, so a large directory is split across
        tasks without being listed. A recursive listing then finds any remaining files. Once the
        `fence` file exists, new files may have been delivered, so straggler task attempts stop.
        """
        replaced_df = self.manifest.where(IS_REPLACED).select("path")
        if earlier is not None:
            prefixes_expr = """explode(transform(sequence(1, size(split(path, '/'))),
                depth -> substring_index(path, '/', depth))) AS under"""
            previous_df = earlier.manifest.where(IS_STAGED).selectExpr(
                "path", prefixes_expr
            )
            previous_df = lookup_join(
                previous_df,
                replaced_df.toDF("under"),
                ["under"],
                "left_semi",
                salt_by="path",
            )
            _move_files(
                previous_df, earlier.size, self.output, self.archive, fence=fence
            )
        _move_files(
            replaced_df, self.size, self.output, self.archive, _walk_files, fence
        )

    def place(self, resumed: bool = True) -> None:
        """Move every staged file to its path in the output directory.

        A file missing from both locations is an error unless the run is `resumed`, since the
        importer may have consumed it after the interruption.
        """
        staged_df = self.manifest.where(IS_STAGED)
        _move_files(
            staged_df, self.size, self.staging, self.output, must_arrive=not resumed
        )

    def whereabouts(self) -> DataFrame:
        """Return each file's `path` and `state`: `staged`, `placed`, or `gone` if it is missing.

        Tasks check the files each time the result is evaluated, without listing any directory.
        """
        uris = {"staged": self.staging, "placed": self.output}

        def add_state_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            locations = [
                (state, *python_file_system(uri)) for state, uri in uris.items()
            ]

            def get_state(path: str) -> str:
                matches = (
                    state
                    for state, filesystem, root in locations
                    if _exists(filesystem, f"{root}/{path}")
                )
                return next(matches, "gone")

            for batch in batches:
                states = pa.array(
                    map(get_state, batch["path"].to_pylist()), pa.string()
                )
                yield batch.append_column("state", states)

        paths_df = _repartition_paths(self.manifest.where(IS_STAGED), self.size)
        return paths_df.mapInArrow(add_state_column, FILE_STATE_SCHEMA)


def _move_files(
    paths: DataFrame,
    max_paths: int,
    source_uri: str,
    target_uri: str,
    expand_path: Callable[[fs.FileSystem, str], Iterable[str]] = lambda _, path: [path],
    fence: str | None = None,
    must_arrive: bool = False,
) -> None:
    """Move the files that `expand_path` returns for each `path`.

    A missing source file is treated as already moved. With `must_arrive`, its target must exist.
    """

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, source_dir), (_, target_dir) = map(
            python_file_system, (source_uri, target_uri)
        )
        fence_path = fence and python_file_system(fence)[1]
        ensure_dir = cache(
            lambda folder: get_filesystem(filesystem, folder).create_dir(folder)
        )
        for batch in batches:
            for path in batch["path"].to_pylist():
                for source in expand_path(filesystem, f"{source_dir}/{path}"):
                    if fence_path and _exists(filesystem, fence_path):
                        return
                    target = target_dir + source.removeprefix(source_dir)
                    ensure_dir(target.rpartition("/")[0])
                    try:
                        get_filesystem(filesystem, source).move(source, target)
                    except OSError:
                        if _exists(filesystem, source) or (
                            must_arrive and not _exists(filesystem, target)
                        ):
                            raise
            yield batch

    moves_df = _repartition_paths(paths, max_paths).mapInArrow(
        move_partition, "path string"
    )
    moves_df.write.format("noop").mode("append").save()


def _repartition_paths(rows: DataFrame, max_paths: int) -> DataFrame:
    """Select `path` in partitions of about `PATHS_PER_TASK` rows, assuming up to `max_paths`."""
    paths_df = rows.select("path")
    num_partitions = -(-max_paths // PATHS_PER_TASK)
    return (
        paths_df.repartition(num_partitions, "path") if num_partitions > 1 else paths_df
    )


def _exists(files: fs.FileSystem, path: str) -> bool:
    return file_info(files, path).type != fs.FileType.NotFound


def _walk_files(files: fs.FileSystem, path: str) -> Iterator[str]:
    """Yield the file at `path` or all files under it. Nested symlinks are yielded, not followed."""
    if file_info(files, path).is_file:
        yield path
    for name, is_dir, is_symlink in entries(files, path):
        if is_dir and not is_symlink:
            yield from _walk_files(files, f"{path}/{name}")
        else:
            yield f"{path}/{name}"

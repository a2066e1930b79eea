"""List directories of any size without loading all entries into memory."""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from postloom.storage import (
    Location,
    ScratchTable,
    materialize,
    empty_dataframe,
    python_file_system,
)

ENTRIES_PER_PAGE = 50_000
ENTRY_TYPE = pa.struct({"name": pa.string(), "is_folder": pa.bool_()})
# Python decodes each invalid UTF-8 byte in a file name to one of these lone surrogates.
SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing. Symlinks are classified by their target."""

    name: str
    is_folder: bool
    is_link: bool = False


class _MountedFileSystem:
    """Fallback for Arrow's local filesystem client, which only accepts UTF-8 paths."""

    def get_file_info(self, path: str) -> fs.FileInfo:
        if not os.path.isfile(path):
            file_type = (
                fs.FileType.Directory if os.path.isdir(path) else fs.FileType.NotFound
            )
            return fs.FileInfo(escape_invalid_utf8(path), file_type)
        file_stat = os.stat(path)
        metadata = {"mtime_ns": file_stat.st_mtime_ns, "size": file_stat.st_size}
        return fs.FileInfo(escape_invalid_utf8(path), fs.FileType.File, **metadata)

    def create_dir(self, path: str) -> None:
        os.makedirs(path, exist_ok=True)

    def move(self, source: str, target: str) -> None:
        os.replace(source, target)

    def open_input_file(self, path: str) -> BinaryIO:
        return open(path, "rb")


def get_filesystem(
    filesystem: fs.FileSystem, path: str
) -> fs.FileSystem | _MountedFileSystem:
    """Return a client that can access `path`. Only mounted filesystems have non-UTF-8 names."""
    return _MountedFileSystem() if SURROGATE_ESCAPE_PATTERN.search(path) else filesystem


def file_info(filesystem: fs.FileSystem, path: str) -> fs.FileInfo:
    return get_filesystem(filesystem, path).get_file_info(path)


def escape_invalid_utf8(name: str) -> str:
    """Replace each invalid UTF-8 byte in a file name with U+FFFD and two hex digits.

    This keeps names distinct and sorts escaped bytes after every ordinary letter.
    """
    return SURROGATE_ESCAPE_PATTERN.sub(
        lambda match: f"\ufffd{os.fsencode(match[0]).hex()}", name
    )


def entries(filesystem: fs.FileSystem, folder: str) -> Iterator[DirectoryEntry]:
    """Yield a directory's entries in arbitrary order; nothing if the path is missing or a file.

    For use inside tasks. Mounted filesystems are streamed, but other Python clients load the full
    listing, so use `list_folder` for directories that grow with the data.
    """
    if file_info(filesystem, folder).type != fs.FileType.Directory:
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as listing:
            yield from (
                DirectoryEntry(entry.name, entry.is_dir(), entry.is_symlink())
                for entry in listing
            )
    else:
        listing = filesystem.get_file_info(fs.FileSelector(folder))
        yield from (
            DirectoryEntry(entry.base_name, not entry.is_file) for entry in listing
        )


def iter_file_infos(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the name and metadata (size and modification time) of each file in a directory.

    Remote listings already include this metadata, so no per-file requests are made.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        names = (entry.name for entry in entries(filesystem, folder))
        listing = ((name, file_info(filesystem, f"{folder}/{name}")) for name in names)
    elif file_info(filesystem, folder).type == fs.FileType.Directory:
        listing = (
            (info.base_name, info)
            for info in filesystem.get_file_info(fs.FileSelector(folder))
        )
    else:
        listing = ()
    return ((name, info) for name, info in listing if info.is_file)


def list_folder(folder: Location) -> DataFrame:
    """Return a materialized DataFrame with the `name` and `is_folder` flag of each entry.

    At most `ENTRIES_PER_PAGE` entries are in memory at a time. Mounted directories are streamed in
    a task. Others are paginated by the Hadoop client, which is only available on the driver, and
    each page is written before the next is fetched. Invalid UTF-8 bytes in names become U+FFFD.
    """
    spark = folder.spark
    uri = folder.uri
    schema = from_arrow_type(ENTRY_TYPE)

    def stream_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listing = entries(*python_file_system(uri))
        return _batch_entries(
            (os.fsencode(e.name).decode(errors="replace"), e.is_folder) for e in listing
        )

    if uri.startswith("file:"):
        return materialize(
            spark.range(1, numPartitions=1).mapInArrow(stream_entries, schema)
        )
    table = ScratchTable(empty_dataframe(spark, schema))
    for page in _batch_entries(folder.paged_entries()):
        table.append(spark.createDataFrame(pa.table(page)))
    return table.leave_to_scope()


def _batch_entries(listing: Iterable[tuple[str, bool]]) -> Iterator[pa.RecordBatch]:
    for page in batched(listing, ENTRIES_PER_PAGE):
        yield pa.RecordBatch.from_struct_array(pa.array(page, ENTRY_TYPE))

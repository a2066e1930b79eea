"""A fake object store backed by the local file system, for tasks that write and move files."""

import os
import shutil
import sys
from collections.abc import Callable

import pytest
from pyarrow import fs
from pyspark import cloudpickle

from postloom.sinks import files, fixed_paths, invoice_sheets
from postloom.storage import python_file_system

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeObjectStore:
    """A file system with non-atomic moves (copy, then delete) and no support for moving folders.

    If `should_fail(source, target)` is true, the move fails between the copy and the delete.
    """

    def __init__(self, should_fail: Callable[[str, str], bool]):
        self._local = fs.LocalFileSystem()
        self._breaks = should_fail

    def __getattr__(self, name: str) -> Callable:
        return getattr(self._local, name)

    def move(self, source: str, target: str) -> None:
        if os.path.isdir(source):
            raise NotImplementedError(
                f"an object store cannot move the folder {source}"
            )
        shutil.copyfile(source, target)
        if self._breaks(source, target):
            raise ConnectionError("the connection to the store was lost")
        os.unlink(source)


def use_object_store(
    patch: pytest.MonkeyPatch,
    should_fail: Callable[[str, str], bool] = lambda *_: False,
) -> None:
    """Patch the sinks so that all tasks access import files through a `FakeObjectStore`."""

    def connect(uri: str) -> tuple[FakeObjectStore, str]:
        return FakeObjectStore(should_fail), python_file_system(uri)[1]

    for module in (files, fixed_paths, invoice_sheets):
        patch.setattr(module, "python_file_system", connect)

"""Utilities for accessing the cluster's shared file system and materializing DataFrames to it."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import quote

from py4j.java_gateway import JavaClass
from pyarrow import fs
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(//(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


class Location:
    """A Hadoop path, resolved with the same file system and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        unqualified_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
            str(path)
        )
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def entries(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist.

        Names are fetched as a single string to avoid a Py4J call per entry.
        """
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def paged_entries(self) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_directory)` for each entry in this folder, using a paginated listing."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            yield entry.getPath().getName(), entry.isDirectory()

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def write_whole(self, text: str) -> None:
        """Like `write_text`, but atomic, so readers never see a partially written file."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex[:12]}"
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise OSError(f"cannot create {self.uri}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class ManagedFolder(Location):
    """A uniquely named folder created by this run. Only these locations support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex[:12]}")
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot make the new folder {self.uri}")

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class in one Py4J call. Dotted access would try each package as a class."""
    return getattr(spark._jvm, name)


def python_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Location.uri` to a PyArrow file system and path, e.g. for use on executors."""
    match = URI_PATTERN.fullmatch(uri)
    scheme = "s3" if match["scheme"] == "s3a" else match["scheme"]
    return fs.FileSystem.from_uri(
        f"{scheme}://{match['authority'] or ''}{quote(match['path'])}"
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    if output_dir is not None:
        return str(output_dir)
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder that is deleted on application exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    folder.discard_on_exit()
    return folder.uri


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parts(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under `paths`, which may be an empty sequence."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def observe_totals(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` that holds `totals` once the rows are written."""
    observation = Observation()
    metrics = (total.alias(name) for name, total in totals.items())
    return rows.observe(observation, *metrics), observation


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results.

    Steps inherit the caller's job group and `scratch_scope`. Errors are raised after all finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]


class ScratchTable:
    """A DataFrame materialized to the shared folder so that it survives executor loss.

    The table is deleted when it is released or the application exits.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
        self._folder.discard_on_exit()
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows with the same schema. If the write fails, the whole table is released."""
        try:
            rows.write.options(**NO_SUCCESS_FILE).parquet(
                self._folder.uri, mode="append"
            )
        except BaseException:
            self.release()
            raise
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._folder.uri)

    def release(self) -> None:
        self._folder.discard()

    def leave_to_scope(self) -> DataFrame:
        """Register cleanup with the enclosing `scratch_scope`, if any, and return the rows."""
        if (scope := _active_scratch_scope.get()) is not None:
            scope.callback(self.release)
        return self.rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a `ScratchTable` and read them back.

    The table is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    return ScratchTable(rows).leave_to_scope()


def materialize_in_buckets(rows: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Like `materialize`, but read back as if by `repartition(num_buckets, key)`, with no shuffle.

    Spark only reads bucketing metadata from its catalog, so the table is registered temporarily.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    folder.discard_on_exit()
    if (scope := _active_scratch_scope.get()) is not None:
        scope.callback(folder.discard)
    table_name = folder.name.replace("-", "_")
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=folder.uri
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release all scratch tables that this thread materialized within the block."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits. Use for repeated work."""
    table = ScratchTable(rows)
    try:
        yield table.rows
    finally:
        table.release()

"""Helpers for reading corpus tables, building document keys and managing intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.sieve import bloom_lookup_join
from postloom.storage import materialized

WORKSPACE_SETTINGS = {
    # Materialized tables survive executor loss, so upstream shuffle files can be deleted eagerly.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time; larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Ids may be null or duplicated, so the join key combines the id with a digest of the text.
DOCUMENT_KEY = ["doc_id", "digest"]

Store = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256)).alias("digest")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, normalizing the text with `text_or_empty`."""
    return docs.select(document_id(), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `select_texts` columns plus the `digest` that completes `DOCUMENT_KEY`."""
    return select_texts(docs).select("*", digest(F.col("text")))


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `DOCUMENT_KEY` is not in `keys`."""
    return _join_on_document_key(docs, keys, "left_anti").select("row.*")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, unchanged, for each `DOCUMENT_KEY` in `keys`."""
    return (
        _join_on_document_key(docs, keys, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Nest the caller's columns in a struct to avoid name collisions in the join.
    keyed_docs = docs.select(
        document_id(), digest(text_or_empty()), F.struct("*").alias("row")
    )
    return bloom_lookup_join(keyed_docs, keys.select(DOCUMENT_KEY), DOCUMENT_KEY, how)


def task_id_offset() -> int:
    """Return the first of 2^32 ids unique to this task. Materialize assigned ids before joining."""
    return TaskContext.get().partitionId() << 32


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    `WORKSPACE_SETTINGS` apply to the session within the context. Use `materialize` for results that
    must outlive it.
    """
    with ExitStack() as stack:
        for key, value in WORKSPACE_SETTINGS.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield lambda df: stack.enter_context(materialized(df))

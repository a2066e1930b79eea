"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.corpus import DOCUMENT_KEY, text_or_empty, exclude_by_keys, workspace
from postloom.llm.positional_index import (
    build_index,
    find_passages,
    indexed_documents,
    extract_terms,
)
from postloom.storage import materialize


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with `benchmark`, a table of `item_id` and `text`.

    An n-gram is `window` consecutive words of an item, or all words of a shorter item. A document
    word is a hit if it lies within a match of any n-gram, allowing up to `slop` extra words.
    Returns `doc_id`, `digest`, `n_words`, `n_hit`, and `item_ids`: the distinct ids of the matched
    items, as sorted strings. Null or empty text has no words or n-grams. Items with a null id count
    towards `n_hit` but are omitted from `item_ids`. Texts are indexed without truncation, and each
    duplicate row gets its own result.
    """
    with workspace(docs.sparkSession) as store:
        return materialize(
            measure_contamination_from_index(
                store(build_index(docs)), benchmark, window, slop
            )
        )


def measure_contamination_from_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Like `measure_contamination`, but reuse a materialized index to avoid rescanning texts."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        find_passages(index, _benchmark_ngrams(benchmark, window), slop)
        .withColumn(
            "fresh",
            F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0)),
        )
        .groupBy("document")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set("query")).alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(hits, "document", "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs`, unchanged, in which `measure_contamination` finds no hits."""
    contaminated = measure_contamination(docs, benchmark, window, slop).where(
        "n_hit > 0"
    )
    return exclude_by_keys(
        docs, materialize(contaminated.select(DOCUMENT_KEY).distinct())
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    offsets = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(window)) - 1)
    ngrams = F.transform(
        starts, lambda start: F.transform(offsets, lambda i: F.col("words")[start + i])
    )
    query = F.col("item_id").cast("string")
    words = extract_terms(text_or_empty())
    return (
        benchmark.select(query.alias("query"), words.alias("words"))
        .where("size(words) > 0")
        .select("query", F.explode(ngrams).alias("terms"))
        .distinct()
    )

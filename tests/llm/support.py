"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.events import EventLog

Document = tuple[int | None, str | None]

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "an", "ed", "wh", "ly", "st", "ou"],
    "bb": ["sch", "ung", "keit", "ei", "ß", "ü", "ver", "tz", "ge", "pf"],
    "cc": ["ción", "ñ", "ado", "que", "ll", "ó", "mi", "ra", "ez", "os"],
    "dd": ["по", "ст", "ов", "ни", "ка", "ть", "ра", "ен", "ло", "же"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "id",
        "digest",
        "node",
        "salt",
        "salts",
        "block",
        "bit",
        "spans",
        "spread",
        "score",
    ),
    *(
        "bucket",
        "tile",
        "term",
        "origin",
        "host",
        "path",
        "first",
        "count",
        "_matched_doc_id",
    ),
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "12 + 34 = 46"),
    (None, None),
    (None, generate_text(904, 40)),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 40)),
    (-908, "nul\x00 and 🦩 and é and ﻿ and İ"),
    (2**62, generate_text(909, 30_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples, converting array values to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def has_python_operator(log: EventLog) -> bool:
    """Return whether any recorded plan has a Python operator. Requires at least one plan."""
    assert log.operators()
    return any(re.search("Python|Arrow|Pandas|RDD", name) for name in log.operators())


def min_component_ids(
    ids: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component, or None if all its ids are null.

    Each edge is a pair of row indices.
    """
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]

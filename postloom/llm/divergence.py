"""Measure term distribution divergence between corpus sources and find their distinctive terms.

A group is a (language, source) pair. Its distribution assigns a smoothed share to every term in the
language's vocabulary, so it is dense, but it is fully determined by the sparse term counts. Groups
are compared using only those counts: their sorted arrays of term ids and counts are cogrouped, a
galloping intersection finds the shared terms, and the contribution of all terms absent from both is
computed in one step. Large vocabularies are sharded so that each array fits in a task. Arrays are
packed first because each is shuffled once per group it is compared with.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import split_words, rebatch_by_text_size
from postloom.llm.corpus import text_or_empty, workspace
from postloom.llm.galloping import intersect
from postloom.llm.sparse_counts import pack_counts, unpack_counts
from postloom.llm.tallies import combine_counts, document_counts
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import repartition_by_keys
from postloom.storage import materialize

GROUP_KEY = ["lang", "source"]
PAIR_SHARD_KEY = ["lang", "first", "second", "shard"]
# Every non-letter ASCII character is a term delimiter.
SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
TERMS_PER_SHARD = 1 << 17

COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "term": pa.string(),
        "occurrences": pa.int64(),
        "documents": pa.int64(),
    }
)
PARTIAL_DISTANCES_SCHEMA = pa.schema(
    dict.fromkeys(["lang", "first", "second"], pa.string())
    | dict.fromkeys(
        ["shared_terms", "in_both", "in_first", "in_second", "in_neither"], pa.int64()
    )
)


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing: `share = 1 + floor(scale * (count + prior) / (total + prior * terms))`.

    `terms` is the vocabulary size and `total` is the sum of all term counts. Shares are exact for
    any counts.
    """

    prior: int = 5
    scale: int = 10**9

    def column(self, count_col: str, total_col: str, terms_col: str) -> Column:
        smoothed = f"(CAST({count_col} AS decimal(19, 0)) + {self.prior})"
        return F.expr(
            f"1 + {smoothed} * {self.scale} DIV ({total_col} + {self.prior} * {terms_col})"
        )

    def shares(self, counts: np.ndarray, total: int, num_terms: int) -> np.ndarray:
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        smoothed = (unique_counts.astype(object) + self.prior) * self.scale
        return (1 + smoothed // max(total + self.prior * num_terms, 1)).astype(
            np.int64
        )[inverse]


class Divergence(NamedTuple):
    """The result tables of a divergence audit. Ranks start at 1 for each `lang` and `source`.

    `pairs` has a row for each `other` source in the language. `distance` is the L1 distance between
    the two sources' shares over the vocabulary. It is the sum of four parts, based on where a term
    occurs: `in_both` (covering `shared_terms` terms), `only_here`, `only_there` and `in_neither`.

    `terms` lists the terms that occur in the group and whose `share` most exceeds their
    `lang_share`, ranked by `excess`. Ties are broken by the UTF-8 order of `other` or `term`.
    """

    pairs: DataFrame
    terms: DataFrame


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    top_terms: int = 50,
    smoothing: Smoothing = Smoothing(),
    terms_per_shard: int = TERMS_PER_SHARD,
) -> Divergence:
    """Compare the sources within each language of `docs`, a table with `text`, `lang` and `source`.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts are never
    truncated. A language's vocabulary is the terms found in at least `min_documents` of its rows,
    counting duplicate rows. Nulls in all three columns are treated as empty strings. A group with
    no terms has a uniform distribution, and an empty vocabulary makes all distances 0.
    """
    key_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEY
    )
    keyed_docs = docs.select(*key_cols, text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as store:
        partial_counts = keyed_docs.mapInArrow(
            _count_terms, from_arrow_schema(COUNTS_SCHEMA)
        )
        counts = store(_frequent_term_counts(partial_counts, min_documents))
        group_stats = store(_compute_group_stats(counts, terms_per_shard))
        term_stats = lookup_join(
            counts.dropna(subset="term"),
            group_stats,
            GROUP_KEY,
            "inner",
            salt_by="term_id",
        )
        pairs = materialize(
            _pairs(store(_build_sparse_arrays(term_stats, group_stats)), smoothing)
        )
        return Divergence(
            pairs, materialize(_top_distinctive_terms(term_stats, smoothing, top_terms))
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial counts by group and term. Null-term placeholder rows preserve empty groups."""

    def iter_batch_counts() -> Iterator[pa.Table]:
        for batch in rebatch_by_text_size(batches):
            langs, sources = (
                batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY
            )
            _, first_indices, row_group_ids = np.unique(
                langs.astype(np.int64) << 32 | sources,
                return_index=True,
                return_inverse=True,
            )
            group_keys = batch.select(GROUP_KEY).take(first_indices)
            words = split_words(batch["text"], SEPARATORS)
            group_ids, codes, *counts = document_counts(words, row_group_ids)
            terms = words.vocabulary.cast(pa.string()).take(codes)
            yield pa.table(
                [*group_keys.take(group_ids).columns, terms, *counts],
                schema=COUNTS_SCHEMA,
            )
            placeholders = [
                pa.nulls(len(group_keys), pa.string()),
                *np.zeros((2, len(group_keys)), np.int64),
            ]
            yield pa.table([*group_keys.columns, *placeholders], schema=COUNTS_SCHEMA)

    return combine_counts(iter_batch_counts(), [*GROUP_KEY, "term"])


def _frequent_term_counts(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Aggregate each frequent term's count per group, adding `term_id` and its language-wide count.

    Both aggregations share one shuffle, and a term's window has one row per source. Ids only need
    to be unique, and are stable once the rows are stored. `is_first` flags one row per term.
    """
    term_window = Window.partitionBy("term", "lang")
    return (
        partial_counts.repartition("term", "lang")
        .groupBy("term", *GROUP_KEY)
        .agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("cell", F.monotonically_increasing_id())
        .withColumns(
            {
                "term_id": F.min("cell").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "documents": F.sum("documents").over(term_window),
            }
        )
        .where(f"term IS NULL OR documents >= {min_documents}")
        .selectExpr(
            *GROUP_KEY,
            "term",
            "term_id",
            "count",
            "lang_count",
            "cell = term_id AS is_first",
        )
    )


def _compute_group_stats(counts: DataFrame, terms_per_shard: int) -> DataFrame:
    """Compute each group's `total` and 1-based source index (`seat`), plus per-language stats."""
    lang_window = Window.partitionBy("lang")
    return (
        counts.groupBy(GROUP_KEY)
        .agg(
            F.sum("count").alias("total"),
            F.expr("count(term) FILTER (WHERE is_first) AS terms"),
        )
        .withColumns(
            {
                "seat": F.row_number().over(lang_window.orderBy("source")),
                "sources": F.count("*").over(lang_window).cast("int"),
                "lang_total": F.sum("total").over(lang_window),
                "terms": F.sum("terms").over(lang_window),
            }
        )
        .withColumn("shards", F.expr(f"terms DIV {terms_per_shard} + 1"))
    )


def _build_sparse_arrays(term_stats: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Build the packed `counts` for every group and shard, empty where no terms occur."""

    @F.arrow_udf("binary")
    def pack_entries(shards: pa.Array) -> pa.Array:
        columns = (
            (column.to_numpy() for column in shard.values.flatten()) for shard in shards
        )
        return pa.array(
            [pack_counts(*ids_and_counts) for ids_and_counts in columns], pa.binary()
        )

    entries = term_stats.selectExpr(
        *group_stats.columns,
        "pmod(xxhash64(term_id), shards) AS shard",
        "(term_id, count) AS entry",
    )
    placeholders = group_stats.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    return (
        entries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(placeholders.columns)
        .agg(F.collect_list("entry").alias("entries"))
        .select(*placeholders.columns, pack_entries("entries").alias("counts"))
    )


def _pairs(sparse_arrays: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Replicate arrays per source pair, compute each distance once, and emit both directions."""
    replicated = sparse_arrays.withColumn(
        "partner", F.expr("explode(sequence(1, sources))")
    ).selectExpr(
        "*", "least(seat, partner) AS first", "greatest(seat, partner) AS second"
    )
    first_grouped, second_grouped = (
        repartition_by_keys(
            replicated.where(condition).toDF(*replicated.columns), *PAIR_SHARD_KEY
        ).groupBy(PAIR_SHARD_KEY)
        for condition in ("seat < partner", "seat > partner")
    )
    partial_distances = first_grouped.cogroup(second_grouped).applyInArrow(
        lambda first, second: _compute_partial_distance(smoothing, first, second),
        from_arrow_schema(PARTIAL_DISTANCES_SCHEMA),
    )
    both_directions_expr = """stack(2, first, second, in_first, in_second, second, first, in_second, in_first)
        AS (source, other, only_here, only_there)"""
    distance_expr = "in_both + in_first + in_second + in_neither AS distance"
    return (
        partial_distances.groupBy(PARTIAL_DISTANCES_SCHEMA.names[:3])
        .agg(*(F.sum(name).alias(name) for name in PARTIAL_DISTANCES_SCHEMA.names[3:]))
        .selectExpr(
            "lang",
            both_directions_expr,
            "in_both",
            "in_neither",
            "shared_terms",
            distance_expr,
        )
        .withColumn("rank", _rank("distance", "other"))
    )


def _compute_partial_distance(
    smoothing: Smoothing, first: pa.Table, second: pa.Table
) -> pa.Table:
    """Compute one shard's contribution to the distance between two groups, given one row each.

    To count the terms absent from both groups, shard 0 contributes the full vocabulary size and
    every shard subtracts the terms it contains.
    """

    def unpack_shares(group: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        ids, counts = unpack_counts(group["counts"][0].as_py())
        sizes = (group[name][0].as_py() for name in ("total", "terms"))
        shares = smoothing.shares(np.append(counts, 0), *sizes)
        return ids, shares[:-1], int(shares[-1])

    (ids, shares, unseen_share), (other_ids, other_shares, other_unseen_share) = (
        unpack_shares(first),
        unpack_shares(second),
    )
    common_idx, other_common_idx = intersect(ids, other_ids)
    num_absent = 0 if first["shard"][0].as_py() else first["terms"][0].as_py()
    num_absent -= len(ids) + len(other_ids) - len(common_idx)
    metrics = (
        len(common_idx),
        np.abs(shares[common_idx] - other_shares[other_common_idx]).sum(),
        np.abs(np.delete(shares, common_idx) - other_unseen_share).sum(),
        np.abs(np.delete(other_shares, other_common_idx) - unseen_share).sum(),
        num_absent * abs(unseen_share - other_unseen_share),
    )
    key_cols = [first["lang"], first["source"], second["source"]]
    return pa.table(
        [*key_cols, *([value] for value in metrics)], schema=PARTIAL_DISTANCES_SCHEMA
    )


def _top_distinctive_terms(
    term_stats: DataFrame, smoothing: Smoothing, top_k: int
) -> DataFrame:
    """Return each group's `top_k` terms. Each task keeps only its local top-k before the shuffle."""
    return (
        term_stats.select(
            *GROUP_KEY,
            "term",
            "count",
            smoothing.column("count", "total", "terms").alias("share"),
            smoothing.column("lang_count", "lang_total", "terms").alias("lang_share"),
        )
        .withColumn("excess", F.expr("share - lang_share"))
        .where("excess > 0")
        .withColumn("rank", _rank("excess", "term"))
        .where(F.col("rank") <= top_k)
    )


def _rank(value_col: str, tiebreak_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(GROUP_KEY).orderBy(F.desc(value_col), tiebreak_col)
    )

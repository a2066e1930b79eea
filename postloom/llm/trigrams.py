"""Build an inverted trigram index and translate regular expressions into Boolean queries over it.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts are indexed in lower case,
so one index supports both case-sensitive and case-insensitive patterns. The index and its queries
are Spark expressions.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.corpus import text_or_empty

# Disjunctive normal form: a matching text must contain all trigrams of at least one clause.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

# A query with more alternatives than this is relaxed, which can only add candidates.
MAX_ALTERNATIVES = 32
# Class unions and intersections, Unicode case folding, free spacing, and the escapes \v and \0
# behave differently in Java, which runs the patterns, and Python, which analyses them.
DIALECT_DIFFERENCES = re.compile(r"\[(\\.|[^\]\\])*(\[|&&)|\(\?[a-zA-Z]*[uUx]|\\[v0]")
CHUNK_BYTES = 1024


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that all matching texts satisfy, or `MATCH_ALL` if no trigram is required."""
    if DIALECT_DIFFERENCES.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def id_block(doc_id: Column) -> Column:
    """Return the id's block number. Each posting bitmap covers 64 ids; a null id maps to id 0."""
    return F.shiftright(F.coalesce(doc_id.cast("long"), F.lit(0)), 6)


def id_bit(doc_id: Column) -> Column:
    bit_index = F.coalesce(doc_id.cast("long"), F.lit(0)).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a bitmap of the `documents` that contain each byte `trigram`, per `block` of ids.

    The index can be persisted and reused across searches. Otherwise, Spark pushes a query's trigram
    filter below the aggregation and builds only the postings it needs.
    """

    def split_into_chunks(text: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(text, start, CHUNK_BYTES + 2)
        )

    doc_id = F.col("doc_id")
    lowercased = F.lower(text_or_empty()).cast("binary")
    # Bind the text to a lambda variable to avoid copying it out of the row for every chunk.
    chunks = F.transform(F.array(lowercased), split_into_chunks)[0]
    return (
        docs.select(id_block(doc_id), id_bit(doc_id), F.explode(chunks))
        .toDF("block", "bit", "chunk")
        .where("length(chunk) >= 3")
        .selectExpr("*", "explode(sequence(1, length(chunk) - 2)) AS start")
        .groupBy(F.expr("string(substring(chunk, start, 3)) AS trigram"), "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `block` that has candidates, with one candidate bitmap column per query.

    Rows with the same id share their trigrams, which can cause false positives but never false
    negatives.
    """
    trigrams = sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
    columns = {trigram: f"holding_{i}" for i, trigram in enumerate(trigrams)}
    postings = (
        F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("documents")).otherwise(0)
        ).alias(column)
        for trigram, column in columns.items()
    )

    def build_bitmap_expr(query: TrigramQuery) -> str:
        clauses = sorted(
            " & ".join(sorted(map(columns.get, clause))) for clause in query
        )
        return " | ".join(f"({clause})" for clause in clauses)

    return (
        index.where(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(*postings)
        .selectExpr(
            "block",
            *(
                f"{build_bitmap_expr(query)} AS {name}"
                for name, query in queries.items()
            ),
        )
        .where(f"({' | '.join(queries)}) != 0")
    )


def _required_trigrams(nodes: Sequence[tuple]) -> TrigramQuery:
    """Expand runs of regex nodes into at most `MAX_ALTERNATIVES` strings; require one per run."""
    query, prefixes = MATCH_ALL, {""}
    for node in nodes:
        matches = _enumerate_matches([node])
        if matches and len(prefixes) * len(matches) <= MAX_ALTERNATIVES:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in matches}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(prefixes)),
                _required_trigrams_for_node(*node),
            )
            prefixes = matches or {""}
    return _and_queries(query, _query_from_strings(prefixes))


def _required_trigrams_for_node(opcode: int, args: tuple) -> TrigramQuery:
    match opcode, args:
        case syntax.SUBPATTERN, (*_, inner):
            return _required_trigrams(inner)
        case syntax.BRANCH, (_, branches):
            return _simplify_query(
                clause for branch in branches for clause in _required_trigrams(branch)
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, _, inner) if min_count:
            return _required_trigrams([*inner] * min(min_count, 3))
    return MATCH_ALL


def _enumerate_matches(nodes: Sequence[tuple]) -> set[str] | None:
    """Return all matching strings in lower case, or None if non-ASCII, unsupported or too many."""
    strings = {""}
    for opcode, args in nodes:
        match opcode, args:
            case syntax.LITERAL, code if code < 0x80:
                choices = [{chr(code).lower()}]
            case syntax.IN, members:
                choices = [_enumerate_matches([member]) for member in members]
            case syntax.SUBPATTERN, (*_, inner):
                choices = [_enumerate_matches(inner)]
            case syntax.BRANCH, (_, branches):
                choices = [_enumerate_matches(branch) for branch in branches]
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
                min_count,
                max_count,
                inner,
            ) if (
                max_count <= 3
            ):
                choices = [
                    _enumerate_matches([*inner] * n)
                    for n in range(min_count, max_count + 1)
                ]
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
                choices = [{""}]
            case _:
                return None
        if None in choices:
            return None
        strings = {
            prefix + suffix
            for prefix in strings
            for choice in choices
            for suffix in choice
        }
        if len(strings) > MAX_ALTERNATIVES:
            return None
    return strings


def _query_from_strings(strings: Iterable[str]) -> TrigramQuery:
    return _simplify_query(
        frozenset(map("".join, zip(text, text[1:], text[2:]))) for text in strings
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    combined = _simplify_query(a | b for a in left for b in right)
    return combined if len(combined) <= MAX_ALTERNATIVES or left == MATCH_ALL else left


def _simplify_query(clauses: Iterable[frozenset[str]]) -> TrigramQuery:
    """Remove redundant clauses that are strict supersets of another clause."""
    clauses = set(clauses)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )

"""Fuzzy-match unknown words to the nearest known word by edit distance, without a cross join.

Each known word is split into `max_distance + 1` segments, so any word within that distance contains
one segment unchanged at nearly the same position. An equi-join on segments therefore finds every
such pair. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_nearest_words(
    unknown_words: DataFrame, known_words: DataFrame, max_distance: int
) -> DataFrame:
    """Return `nearest` and `distance` for each unknown `word` with a match within `max_distance`.

    Both inputs have one text column. Case is ignored, and ties go to the word that sorts first.
    """
    num_segments = max_distance + 1
    segment_no_expr = f"explode(sequence(0, {max_distance})) AS segment_no"
    segment_start = f"(segment_no * size DIV {num_segments})"
    segment_length = f"((segment_no + 1) * size DIV {num_segments} - {segment_start})"

    segment_index = (
        known_words.toDF("nearest")
        .distinct()
        .selectExpr("nearest", "lower(nearest) AS target")
        .selectExpr("*", "length(target) AS size", segment_no_expr)
        .selectExpr(
            "*", f"substring(target, {segment_start} + 1, {segment_length}) AS segment"
        )
    )
    # It is sufficient to probe the positions reachable with at most `segment_no` edits before the
    # segment and at most `max_distance - segment_no` edits after it.
    probes = (
        unknown_words.toDF("word")
        .selectExpr("word", "lower(word) AS text")
        .selectExpr(
            "*", f"explode(sequence(-{max_distance}, {max_distance})) AS surplus"
        )
        .selectExpr("*", "length(text) - surplus AS size", segment_no_expr)
        .selectExpr("*", "explode(sequence(-segment_no, segment_no)) AS shift")
        .where(f"size >= 0 AND abs(surplus - shift) <= {max_distance} - segment_no")
        .selectExpr(
            "*",
            f"substring(text, {segment_start} + shift + 1, {segment_length}) AS segment",
        )
    )
    return (
        probes.join(segment_index, ["size", "segment_no", "segment"])
        .withColumn("distance", F.levenshtein("text", "target", max_distance))
        .where("distance >= 0")
        .groupBy("word")
        .agg(F.min(F.struct("distance", "nearest")).alias("best"))
        .select("word", "best.nearest", "best.distance")
    )

"""Encode conversations as paths of fixed-width steps, split into segments to bound row size.

The segment at `level` k starts after the first k * segment_length turns. Only a conversation's last
segment is shorter than segment_length, and it may be empty.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.corpus import Store
from postloom.operators.heavy_keys import KeySample
from postloom.operators.ordering import with_rank

# A step is the SHA-224 of a turn's role and text, followed by its token count.
STEP_DTYPE = np.dtype([("digest", "V28"), ("tokens", ">u4")])
SEGMENT_KEY = ["conv_id", "level"]


def build_turn_steps(
    turns: DataFrame, conversations: DataFrame | None, token_count: Column | None
) -> DataFrame:
    """Return `conv_id`, `turn`, `step` and `row`, plus a null step per id in `conversations`."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    size = (
        F.octet_length(text)
        if token_count is None
        else F.greatest(token_count.cast("int"), F.lit(0))
    )
    content_hash = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 224)
    step = F.unhex(F.concat(content_hash, F.lpad(F.hex(size), 8, "0")))
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(conv_id, "turn", step.alias("step"))
    if conversations is not None:
        conversation_ids = conversations.select(conv_id).distinct()
        steps = steps.unionByName(conversation_ids, allowMissingColumns=True)
    return steps.dropna(subset="conv_id").withColumn(
        "row", F.monotonically_increasing_id()
    )


def build_segments(steps: DataFrame, segment_length: int, store: Store) -> DataFrame:
    """Build the `path` for each `SEGMENT_KEY` from materialized `build_turn_steps` output.

    Conversations that are too long for a single task are sorted across multiple tasks.
    """
    skewed_keys = F.broadcast(store(KeySample(steps, "row").heavy_keys(["conv_id"])))
    if skewed_keys.isEmpty():
        return _split_paths(steps, segment_length)
    regular, skewed = (
        steps.join(skewed_keys, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    return _split_paths(regular, segment_length).unionByName(
        _aggregate_segments(skewed, segment_length)
    )


def build_segment_prefixes(long_segments: DataFrame) -> DataFrame:
    """Hash all earlier turns into one `stem` step per `SEGMENT_KEY`; needs whole conversations."""

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zero_token_count = bytes(STEP_DTYPE["tokens"].itemsize)
        for batch in batches:
            prefixes = []
            for level, digest in zip(
                batch["level"].to_pylist(), batch["digest"].to_pylist()
            ):
                if level == 0:
                    running_hash = hashlib.sha224()
                prefixes.append(running_hash.digest() + zero_token_count)
                running_hash.update(digest)
            yield batch.select(SEGMENT_KEY).append_column(
                "stem", pa.array(prefixes, pa.binary())
            )

    return (
        long_segments.select(*SEGMENT_KEY, F.unhex(F.sha2("path", 224)).alias("digest"))
        .repartition("conv_id")
        .sortWithinPartitions(SEGMENT_KEY)
        .mapInArrow(hash_prefixes, "conv_id long, level long, stem binary")
    )


def _split_paths(steps: DataFrame, segment_length: int) -> DataFrame:
    byte_width = segment_length * STEP_DTYPE.itemsize
    return (
        steps.groupBy("conv_id")
        .agg(_path("step", "turn, step"))
        .selectExpr(
            "*", f"explode(sequence(0, length(path) DIV {byte_width})) AS level"
        )
        .selectExpr(
            *SEGMENT_KEY,
            f"substr(path, level * {byte_width} + 1, {byte_width}) AS path",
        )
    )


def _aggregate_segments(steps: DataFrame, segment_length: int) -> DataFrame:
    """Rank turns and group them into segments. Each full one has a successor, possibly empty."""
    levels = f"explode(sequence((place - 1) DIV {segment_length}, place DIV {segment_length})) AS level"
    return (
        with_rank(
            steps.dropna(subset="step"), "place", ["conv_id"], ["turn", "step", "row"]
        )
        .selectExpr("conv_id", "place", "step", levels)
        .groupBy(SEGMENT_KEY)
        .agg(_path(f"IF(place > level * {segment_length}, step, NULL)", "place"))
    )


def _path(step_sql: str, order_by: str) -> Column:
    return F.expr(
        f"coalesce(listagg({step_sql}) WITHIN GROUP (ORDER BY {order_by}), X'') AS path"
    )

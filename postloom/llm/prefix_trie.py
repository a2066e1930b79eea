"""Build a prefix trie of all conversations to measure the savings from a shared prefix cache.

Each conversation is encoded as a path of fixed-width steps, one per turn. Sorting by path makes the
conversations under any node contiguous. Sampled path prefixes serve as boundaries that
range-partition the paths into shards. A node that spans shards must lie on a boundary's path, so
the trie of the boundaries (the skeleton) contains all such nodes. The skeleton is broadcast. Each
shard computes all other nodes locally and emits partial sums for the skeleton nodes, which are
combined in a single aggregation.

Ties between equal paths are broken by id, so even heavily duplicated conversations are distributed
across shards.

Long conversations are split into segments (see `conversation_paths`), so they are distributed too.
Segments preceded by the same turns form a subtree under a common prefix node (`stem`). The
subtree's sums are propagated upward via its minimum `conv_id`, which belongs to every ancestor.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    text_bytes,
)
from postloom.llm.conversation_paths import (
    SEGMENT_KEY,
    STEP_DTYPE,
    build_segments,
    build_segment_prefixes,
    build_turn_steps,
)
from postloom.llm.corpus import Store, workspace
from postloom.storage import materialize, materialized, observe_totals, scratch_scope

TURNS_PER_SEGMENT = 1 << 10
TURNS_PER_SHARD = 1 << 19
SAMPLES_PER_SHARD = 16
ROWS_PER_BATCH = 10_000
# Maximum total steps across all boundary paths, which caps the broadcast at 80 MB.
SKELETON_TURNS = 1 << 21

NODE_KEY = ["conv_id", "depth"]
SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# Totals that the subtrees below a segment contribute to the segment's last node.
DESCENDANT_COLUMNS = ["children_below", "leaves_below", "saved_below"]
PARTIAL_NODES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "bone", "parent_bone", "level", *NODE_KEY, "parent_conv_id"],
        pa.int64(),
    )
    | dict.fromkeys(["tokens", *SUM_COLUMNS], pa.int64())
    | {"ends": pa.list_(pa.int64())}
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by `depth` and `conv_id`, the minimum id sharing that prefix.

    `nodes` holds each node's `parent_conv_id` (null for the root), the `tokens` in its last turn,
    its conversation count `n_convs` and its `n_children`. It also has two totals over the node's
    subtree, including the node itself: `n_leaves`, and `saved_tokens`, the tokens saved by
    processing each node once for all of its conversations.

    `endings` holds the `conv_ids` that end at each node, in ascending order. Long lists are split
    across multiple rows, ordered by `piece`.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, a table with `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn`, nulls first, with ties broken deterministically by content.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and turns with
    a null `conv_id` are dropped. `conversations` may supply additional `conv_id` values, which have
    no turns and end at the root. With no conversations, the trie has no root.

    `tokens` computes a turn's size from its role and text, and defaults to the text's byte length.
    Texts can be any length and are never shuffled; each turn is encoded in 32 bytes. There is no
    limit on the number of turns per conversation.
    """
    segment_length = turns_per_segment
    with workspace(turns.sparkSession) as store:
        with scratch_scope(), materialized(
            build_turn_steps(turns, conversations, tokens)
        ) as steps:
            paths, observation = observe_totals(
                build_segments(steps, segment_length, store),
                first=F.sum(F.when(F.col("level") == 0, _path_weight())),
                later=F.sum(F.when(F.col("level") > 0, _path_weight())),
            )
            paths = store(paths)
        build_head_trie, build_tail_trie = (
            partial(_build_sharded_trie, observation.get[name] or 0, turns_per_shard)
            for name in ("first", "later")
        )
        if observation.get["later"]:
            nodes, endings = _merge_tries(
                paths, segment_length, build_head_trie, build_tail_trie, store
            )
        else:
            nodes, endings = build_head_trie(_with_zero_descendant_counts(paths))
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", *SUM_COLUMNS, "tokens"),
        endings.selectExpr(*NODE_KEY, "shard AS piece", "ends AS conv_ids"),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the comma-separated ids ending at each node.

    SHA-256 digests cannot be merged, so the chunks of a long list are hashed sequentially.
    """

    def hash_node(
        node_key: tuple[int, int], chunks: Iterator[tuple]
    ) -> tuple[int, int, str]:
        sha256 = hashlib.sha256(next(chunks)[-1])
        for *_, joined_ids in chunks:
            sha256.update(b"," + joined_ids)
        return *node_key, sha256.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for digest_rows in batched(
            starmap(hash_node, groupby(rows, itemgetter(0, 1))), ROWS_PER_BATCH
        ):
            yield pa.record_batch(
                list(map(list, zip(*digest_rows))), [*NODE_KEY, "ends_sha256"]
            )

    with workspace(trie.nodes.sparkSession):
        digests = materialize(
            trie.endings.repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "piece")
            .selectExpr(*NODE_KEY, "binary(array_join(conv_ids, ',')) AS listed")
            .mapInArrow(hash_partition, "conv_id long, depth long, ends_sha256 string")
        )
    empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(empty_digest)


def _build_sharded_trie(
    weight: int, turns_per_shard: int, paths: DataFrame
) -> PrefixTrie:
    """Build the trie of `paths`, given their total `weight`.

    The output has the columns of `PARTIAL_NODES_SCHEMA`, with depth measured in path steps.
    """
    boundaries = _sample_shard_boundaries(paths, weight, turns_per_shard)
    skeleton = paths.sparkSession.sparkContext.broadcast(
        (boundaries, _build_skeleton(boundaries))
    )
    partial_nodes = materialize(
        paths.mapInArrow(
            partial(_assign_shards, skeleton), f"{paths.schema.toDDL()}, shard int"
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_nodes(skeleton, shard),
            from_arrow_schema(PARTIAL_NODES_SCHEMA),
        )
    )
    skeleton.destroy()
    skeleton_nodes = materialize(
        partial_nodes.where("bone IS NOT NULL")
        .groupBy("bone", "parent_bone", "level", "depth", "tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        """Set `id_col` to the minimum id across shards where `join_key` matches a skeleton node."""
        min_ids = F.broadcast(
            skeleton_nodes.selectExpr(f"bone AS {join_key}", "conv_id AS smallest")
        )
        return df.join(min_ids, join_key, "left").withColumn(
            id_col, F.coalesce("smallest", id_col)
        )

    nodes = partial_nodes.where("bone IS NULL").unionByName(
        skeleton_nodes, allowMissingColumns=True
    )
    return PrefixTrie(
        resolve_conv_ids(nodes, "parent_bone", "parent_conv_id"),
        resolve_conv_ids(partial_nodes.where("size(ends) > 0"), "bone", "conv_id"),
    )


def _merge_tries(
    paths: DataFrame,
    segment_length: int,
    build_head_trie: Callable[[DataFrame], PrefixTrie],
    build_tail_trie: Callable[[DataFrame], PrefixTrie],
    store: Store,
) -> PrefixTrie:
    """Build and merge the tries of the first (head) and subsequent (tail) segments.

    Each tail segment starts at a prefix node (`stem`), which has the same conversations as the last
    node of the previous segment. Only the latter is included in `nodes`, while the prefix node
    supplies the conversations that end there.
    """
    prefixes = store(
        build_segment_prefixes(
            paths.where((F.col("level") > 0) | (_path_weight() > segment_length))
        )
    )
    tails = paths.where("level > 0").join(prefixes, SEGMENT_KEY)
    tails = store(tails.selectExpr(*SEGMENT_KEY, "stem || path AS path"))
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("level"))
    with scratch_scope():
        subtree_roots = build_tail_trie(
            _with_zero_descendant_counts(tails)
        ).nodes.where("depth = 1")
        descendant_counts = store(
            prefixes.join(
                subtree_roots.withColumn("level", F.col("level") - 1),
                SEGMENT_KEY,
                "left",
            ).select(
                *SEGMENT_KEY,
                F.col("n_children").alias("children_below"),
                F.sum(F.col("n_leaves") - 1)
                .over(bottom_up_window)
                .alias("leaves_below"),
                F.sum("saved_tokens").over(bottom_up_window).alias("saved_below"),
            )
        )
    head_trie, tail_trie = (
        build(
            segments.join(descendant_counts, SEGMENT_KEY, "left").fillna(
                0, DESCENDANT_COLUMNS
            )
        )
        for build, segments in (
            (build_head_trie, paths.where("level = 0")),
            (build_tail_trie, tails),
        )
    )
    absolute_depth = {"depth": F.expr(f"level * {segment_length} + depth - 1")}
    return PrefixTrie(
        head_trie.nodes.unionByName(
            tail_trie.nodes.where("depth > 1").withColumns(absolute_depth)
        ),
        head_trie.endings.where(f"depth < {segment_length}").unionByName(
            tail_trie.endings.where(f"depth <= {segment_length}").withColumns(
                absolute_depth
            )
        ),
    )


def _with_zero_descendant_counts(paths: DataFrame) -> DataFrame:
    return paths.withColumns(dict.fromkeys(DESCENDANT_COLUMNS, F.lit(0).cast("long")))


def _path_weight() -> Column:
    """Return a path's processing cost: its node count, including the root."""
    return F.expr(f"length(path) DIV {STEP_DTYPE.itemsize} + 1")


def _sample_shard_boundaries(
    paths: DataFrame, weight: int, turns_per_shard: int
) -> list[tuple[bytes, int]]:
    """Return the sorted (path, id) lower bounds of all shards except the first.

    Shards are sized so that every core gets one, and paths are sampled in proportion to weight.
    Each boundary is truncated after the first step that differs from the previous sample, so long
    conversations do not produce long boundaries. The choice of boundaries does not affect the trie,
    so if they still exceed `SKELETON_TURNS`, the longest are dropped and their shards are merged.
    """
    cores = paths.sparkSession.sparkContext.defaultParallelism
    shard_weight = min(turns_per_shard, weight // cores + 1)
    stride = max(shard_weight // SAMPLES_PER_SHARD, 1)
    sample_weight = F.greatest(_path_weight(), F.lit(stride))
    path_window = Window.orderBy("path", "conv_id")
    step_bytes = STEP_DTYPE.itemsize
    first_mismatch = F.expr(
        f"""array_position(transform(
        sequence(1, length(path) + 1, {step_bytes}),
        n -> n > length(path) OR substr(path, n, {step_bytes}) != substr(before, n, {step_bytes})), true)"""
    )
    boundaries = (
        paths.where(F.pmod(F.xxhash64(*SEGMENT_KEY), F.lit(stride)) < _path_weight())
        .withColumn("through", F.sum(sample_weight).over(path_window))
        .withColumn("before", F.coalesce(F.lag("path").over(path_window), F.lit(b"")))
        .where(F.col("through") % shard_weight < sample_weight)
        .withColumn(
            "path", F.substr("path", F.lit(1), first_mismatch.cast("int") * step_bytes)
        )
        .withColumn(
            "spent",
            F.sum(_path_weight()).over(Window.orderBy(_path_weight(), *SEGMENT_KEY)),
        )
        .where(F.col("spent") <= SKELETON_TURNS)
    )
    return sorted((bytes(row.path), row.conv_id) for row in boundaries.collect())


def _build_skeleton(boundaries: list[tuple[bytes, int]]) -> list[np.ndarray]:
    """Return the skeleton node ids along each boundary's path, starting at the root."""
    steps, offsets = _unpack_steps(
        pa.array([path for path, _ in boundaries], pa.large_binary())
    )
    skeleton_paths = [np.empty(0, np.int64)]
    next_id = 0
    for lcp, length in zip(_common_prefix_lengths(steps, offsets), np.diff(offsets)):
        skeleton_paths.append(
            np.append(skeleton_paths[-1][: lcp + 1], next_id + np.arange(length - lcp))
        )
        next_id += length - lcp
    return skeleton_paths[1:]


def _assign_shards(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    boundaries, _ = skeleton.value
    for batch in batches:
        keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
        shards = pa.array([bisect_right(boundaries, key) for key in keys], pa.int32())
        yield batch.append_column("shard", shards)


def _unpack_steps(paths: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(paths)
    return data.view(STEP_DTYPE), offsets // STEP_DTYPE.itemsize


def _common_prefix_lengths(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each path's longest common prefix (LCP) length with the previous path, in steps.

    The first path gets -1 because it does not even share the root.
    """
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    differs = (
        steps[concat_ranges(offsets[:-2], min_lengths)]
        != steps[concat_ranges(offsets[1:-1], min_lengths)]
    )
    starts = lengths_to_offsets(min_lengths)[:-1]
    mismatches = np.flatnonzero(np.append(differs, True))
    match_lengths = mismatches[mismatches.searchsorted(starts)] - starts
    return np.append(-1, np.minimum(match_lengths, min_lengths))


def _build_shard_nodes(skeleton: Broadcast, rows: pa.Table) -> pa.Table:
    """Return a shard's nodes in preorder, with partial sums over the shard's conversations.

    To avoid double counting, a skeleton node is counted as a child or leaf, and its token cost is
    deducted from the savings, only in the last shard that contains it.
    """
    boundaries, skeleton_paths = skeleton.value
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    shard = rows["shard"][0].as_py()
    conv_ids = rows["conv_id"].to_numpy()
    steps, offsets = _unpack_steps(rows["path"])
    lengths = np.diff(offsets)
    lcp_prev = _common_prefix_lengths(steps, offsets)

    # Each node covers the rows [start_row, end_row). A row starts the nodes it does not share with
    # the previous row and ends those it does not share with the next. At each depth, starts and
    # ends alternate.
    node_offsets = lengths_to_offsets(lengths - lcp_prev)
    lcp_next = np.append(lcp_prev[1:], -1)
    start_row = offsets_to_row_indices(node_offsets)
    depth = concat_ranges(lcp_prev + 1, lengths - lcp_prev)
    by_depth = np.argsort(depth, kind="stable")
    end_row = np.empty_like(start_row)
    end_order = np.argsort(
        concat_ranges(lcp_next + 1, lengths - lcp_next), kind="stable"
    )
    end_row[by_depth] = (
        offsets_to_row_indices(lengths_to_offsets(lengths - lcp_next))[end_order] + 1
    )
    n_convs = end_row - start_row
    node_idx = np.arange(len(depth))
    parent_idx = by_depth[
        (depth << 32 | node_idx)[by_depth].searchsorted((depth - 1) << 32 | node_idx)
        - 1
    ]
    min_conv_id = np.minimum.reduceat(
        conv_ids[concat_ranges(start_row, n_convs)], lengths_to_offsets(n_convs)[:-1]
    )
    tokens = np.append(0, steps["tokens"][(offsets[start_row] + depth - 1)[1:]])

    skeleton_id = np.full(len(node_idx), -1)
    spans_next_shard = np.zeros(len(node_idx), bool)
    if shard > 0:
        skeleton_id[: len(skeleton_paths[shard - 1])] = skeleton_paths[shard - 1]
    if shard < len(boundaries):
        boundary_pair = pa.array([rows["path"][-1].as_py(), boundaries[shard][0]])
        spans_next_shard = (end_row == len(conv_ids)) & (
            depth <= _common_prefix_lengths(*_unpack_steps(boundary_pair))[1]
        )
        skeleton_id[spans_next_shard] = skeleton_paths[shard][depth[spans_next_shard]]

    def sum_over_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[node_offsets[end_row]] - prefix_sums[:-1]

    is_root = depth == 0
    is_local_leaf = node_offsets[end_row] == node_idx + 1
    ending_offsets = lengths_to_offsets(
        np.bincount(node_offsets[1:] - 1, minlength=len(node_idx))
    )
    children_below, leaves_below, saved_below = (
        row_sums(rows[name].to_numpy(), ending_offsets) for name in DESCENDANT_COLUMNS
    )
    columns = [
        np.full(len(node_idx), shard),
        pa.array(skeleton_id, mask=skeleton_id < 0),
        pa.array(skeleton_id[parent_idx], mask=is_root | (skeleton_id[parent_idx] < 0)),
        np.where(is_root, 0, rows["level"].to_numpy()[start_row]),
        min_conv_id,
        depth,
        pa.array(min_conv_id[parent_idx], mask=is_root),
        tokens,
        n_convs,
        children_below
        + np.bincount(
            parent_idx[~is_root & ~spans_next_shard], minlength=len(node_idx)
        ),
        sum_over_subtree(leaves_below + (is_local_leaf & ~spans_next_shard)),
        sum_over_subtree(saved_below + (n_convs - ~spans_next_shard) * tokens),
        pa.ListArray.from_arrays(ending_offsets, conv_ids),
    ]
    return pa.table(columns, schema=PARTIAL_NODES_SCHEMA)

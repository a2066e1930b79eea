"""Exact substring deduplication: find repeated passages and keep only their first occurrence.

The corpus suffix array is partitioned by anchor (see `fragments`), so suffixes with a long common
prefix go to the same task and unique text is never sorted. Each task scans its partition's interval
tree for maximal repeats and all their occurrences (see `suffix_array`). Identical fragments are
deduplicated within each block before the shuffle. An anchor that is too frequent for one task is
skewed (the `crowded` column). Its fragments are deduplicated across the whole corpus, which leaves
few inside a frequent passage. Where many remain, such as at the passage boundaries, they are split
again with a longer anchor to distribute the scan over many tasks. Matches are always confirmed by
comparing bytes, so the result is exact.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
    text_bytes,
    rebatch_by_key,
)
from postloom.llm.corpus import Store, select_texts, workspace
from postloom.llm.fragments import (
    BLOCKS_SCHEMA,
    FRAGMENTS_PER_PROBE,
    Block,
    hash_anchors,
    anchor_lengths,
    split_into_fragments,
    pack_blocks,
)
from postloom.llm.suffix_array import (
    find_maximal_repeats,
    filter_repeats_with_unique_window,
)
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import repartition_by_keys, stored_spread
from postloom.operators.sieve import bloom_semi_join
from postloom.storage import materialize

FRAGMENT_SKEW_THRESHOLD = 4096
ANCHORS_SCHEMA = pa.schema({"anchor": pa.int64(), "block": pa.int64()})
# Identifies a piece of a block, which represents all identical pieces in that block.
PIECE_FIELDS = {"block": pa.int64(), "offset": pa.int64(), "anchor": pa.int64()}
# Identifies a group by its first occurrence.
GROUP_FIELDS = {
    "first_block": pa.int64(),
    "first_offset": pa.int64(),
    "length": pa.int64(),
}
# `shift` is the offset of `bytes` within the piece. It is 0 unless the piece was split further.
PIECES_SCHEMA = pa.schema(
    {
        **PIECE_FIELDS,
        **dict.fromkeys(["shift", "doc_id", "copies"], pa.int64()),
        "crowded": pa.bool_(),
        "bytes": pa.binary(),
    }
)
MEMBERS_SCHEMA = pa.schema({**PIECE_FIELDS, "shift": pa.int64(), **GROUP_FIELDS})
# `byte_before` and `byte_after` are -1 at a document boundary.
OCCURRENCES_SCHEMA = pa.schema(
    {
        **GROUP_FIELDS,
        **dict.fromkeys(["block", "offset", "doc_id", "start"], pa.int64()),
        **dict.fromkeys(["byte_before", "byte_after"], pa.int16()),
    }
)
# The context bytes on one `side` of an occurrence (-1 for left, 1 for right), read outwards.
CONTEXT_SCHEMA = pa.schema({**GROUP_FIELDS, "side": pa.int32(), "bytes": pa.binary()})
# Groups that share this key are the same distance apart in every occurrence.
CHAIN_KEY = ["first_block", "occurrences", "distances"]
CONTEXT_GROWTH_FACTOR = 16
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    crowded_fragments: int = FRAGMENT_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Null ids sort last, and rows with
    the same id keep their input order, so one copy of a duplicated row is retained.
    Returns `doc_id`, `n_bytes`, the `removed` byte spans (maximal, sorted, end exclusive) and the
    `kept` bytes for each row. Removal may split a multi-byte character. Texts that are null, empty
    or shorter than `min_length` are left unchanged, and long texts are searched in full.
    """
    blocks, members = _find_group_members(
        docs, min_length, crowded_fragments, in_all_copies=False
    )
    return _cogroup_by_block(
        blocks, members, min_length, _remove_block_repeats, CLEANED_SCHEMA
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 100,
    crowded_fragments: int = FRAGMENT_SKEW_THRESHOLD,
) -> DataFrame:
    """Find all occurrences of the maximal repeat around each repeated window of `min_length` bytes.

    Returns one row per occurrence: `group`, `length`, the number of `occurrences`, `doc_id` and
    `start`. The groups are exactly the strings obtained by extending a repeated window in both
    directions as far as possible without losing an occurrence, so the row count is bounded by the
    corpus size in bytes. Any other maximal repeat is composed of more frequent groups and is
    omitted, because such occurrences can be quadratic in the text length. Input rows are treated as
    in `remove_repeats`. Texts that are null, empty or shorter than `min_length` are in no group.
    """
    # Every step below rereads the blocks, so store them with the partitioning those steps use.
    store_by_block = partial(stored_spread, key="block")
    blocks, members = _find_group_members(
        docs,
        min_length,
        crowded_fragments,
        in_all_copies=True,
        keep_blocks=store_by_block,
    )
    occurrences = materialize(
        _cogroup_by_block(
            blocks, members, min_length, _list_occurrences, OCCURRENCES_SCHEMA
        )
    )
    segments = occurrences.groupBy(*GROUP_FIELDS).agg(
        F.count("*").alias("occurrences"),
        F.expr("bit_xor(xxhash64(block, offset - first_offset)) AS distances"),
        F.expr("first_offset AS low"),
        F.expr("first_offset + length AS high"),
        F.expr("min(byte_before) = greatest(max(byte_before), 0) AS low_open"),
        F.expr("min(byte_after) = greatest(max(byte_after), 0) AS high_open"),
    )
    boundary_aggs = {
        "low_open": F.min_by("low_open", "low"),
        "high_open": F.max_by("high_open", "high"),
    }
    with workspace(docs.sparkSession) as store:
        chains = store(_merge_into_chains(segments, **boundary_aggs))
        extensions = _extend_chains(chains, occurrences, blocks, min_length, store)
        maximal_repeats = materialize(
            _merge_into_chains(reduce(DataFrame.unionByName, extensions, chains))
        )
    return lookup_join(
        occurrences, maximal_repeats, list(GROUP_FIELDS), "inner", salt_by="block"
    ).selectExpr(
        "concat_ws(':', first_block, low, high) AS `group`",
        "high - low AS length",
        "occurrences",
        "doc_id",
        "start + low - first_offset AS start",
    )


def _merge_into_chains(segments: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge overlapping [`low`, `high`) spans that share a `CHAIN_KEY`.

    Each chain keeps the `GROUP_FIELDS` of its first segment, whose occurrences represent the whole
    chain. `aggregates` are additional aggregations over the chain's segments.
    """
    chain_window = Window.partitionBy(CHAIN_KEY).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = F.coalesce(F.col("low") >= prev_max_high, F.lit(True))
    head = F.min(F.struct("first_offset", "length")).alias("head")
    aggregates = {"low": F.min("low"), "high": F.max("high"), **aggregates}
    return (
        segments.withColumn(
            "chain", F.sum(is_chain_start.cast("int")).over(chain_window)
        )
        .groupBy(*CHAIN_KEY, "chain")
        .agg(head, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*CHAIN_KEY, "head.*", *aggregates)
    )


def _extend_chains(
    chains: DataFrame,
    occurrences: DataFrame,
    blocks: DataFrame,
    window: int,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield DataFrames of chains, each extended at one end by the context all its occurrences share.

    A chain stops short when it borders a more frequent substring. Most ends are resolved by the
    single context byte stored with each occurrence. For the open ends, each iteration reads a longer
    context. `room` limits an extension to the next chain with the same `CHAIN_KEY`, which avoids
    comparing the same text repeatedly.
    """
    chain_window = Window.partitionBy(CHAIN_KEY).orderBy("low")
    gaps = {
        "before": F.col("low") - F.lag("high").over(chain_window),
        "after": F.lead("low").over(chain_window) - F.col("high"),
    }
    open_ends = store(
        chains.withColumns(gaps)
        .selectExpr("*", "stack(2, -1, before + 1, 1, after + 1) AS (side, room)")
        .where("IF(side < 0, low_open, high_open)")
        .drop(*gaps)
    )
    # The longest common prefix of a set of strings is that of its lexicographic min and max.
    common_prefix_length = F.expr("""aggregate(
        transform(sequence(30, 0), power -> shiftleft(1, power)), 0,
        (n, step) -> IF(
            n + step <= length(one) AND substr(one, n + 1, step) = substr(other, n + 1, step),
            n + step, n))""")
    updated_bounds = {
        "low": F.expr("low - IF(side < 0, agreed, 0)"),
        "high": F.expr("high + IF(side > 0, agreed, 0)"),
        "room": F.expr("room - agreed"),
    }
    context_length = CONTEXT_GROWTH_FACTOR
    end_key = [*GROUP_FIELDS, "side"]
    while not open_ends.isEmpty():
        ends_to_read = open_ends.withColumn(
            "reach", F.least("room", F.lit(context_length))
        )
        unresolved = bloom_semi_join(
            occurrences, open_ends, list(GROUP_FIELDS), salt_by="block"
        )
        requests = store(
            lookup_join(
                unresolved, ends_to_read, list(GROUP_FIELDS), "inner", salt_by="block"
            )
        )
        requested_blocks = lookup_join(
            blocks, store(requests.select("block").distinct()), ["block"], "left_semi"
        )
        prefix_lengths = (
            _cogroup_by_block(
                requested_blocks, requests, window, _read_context_bytes, CONTEXT_SCHEMA
            )
            .groupBy(end_key)
            .agg(F.min("bytes").alias("one"), F.max("bytes").alias("other"))
            .select(*end_key, common_prefix_length.alias("agreed"))
        )
        extended = store(
            open_ends.join(prefix_lengths, end_key)
            .where("agreed > 0")
            .withColumns(updated_bounds)
        )
        yield extended.select(chains.columns)
        open_ends = extended.where(
            f"agreed = {context_length} AND NOT room <=> 0"
        ).drop("agreed")
        context_length *= CONTEXT_GROWTH_FACTOR


def _read_context_bytes(block: Block, asked: pa.Table) -> pa.Table:
    """Read up to `reach` bytes past one end of each occurrence, stopping at the document boundary.

    Only the lexicographic min and max context are returned for each group and side.
    """
    column_names = "offset", "first_offset", "low", "high", "side", "reach"
    offset, first_offset, low, high, side, reach = (
        asked[name].to_numpy() for name in column_names
    )
    boundary = offset - first_offset + np.where(side < 0, low, high)
    lengths = np.minimum(
        reach, abs(block.bounds[block.document_at(offset) + (side > 0)] - boundary)
    )
    steps = concat_ranges(np.zeros_like(lengths), lengths) * np.repeat(side, lengths)
    context = block.data[np.repeat(boundary - (side < 0), lengths) + steps]
    columns = [
        *asked.select([*GROUP_FIELDS, "side"]).columns,
        binary_array(context, lengths_to_offsets(lengths)),
    ]
    grouped = pa.table(columns, schema=CONTEXT_SCHEMA).group_by(
        [*GROUP_FIELDS, "side"], use_threads=False
    )
    min_max_tables = (
        grouped.aggregate([("bytes", agg_name)]) for agg_name in ("min", "max")
    )
    return pa.concat_tables(
        table.rename_columns(CONTEXT_SCHEMA.names) for table in min_max_tables
    )


def _find_group_members(
    docs: DataFrame,
    window: int,
    crowded_fragments: int,
    in_all_copies: bool,
    keep_blocks: Store = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks, and member rows giving each group's shift in a piece and its duplicates."""
    with workspace(docs.sparkSession) as store:
        packed = select_texts(docs).mapInArrow(
            partial(pack_blocks, window), from_arrow_schema(BLOCKS_SCHEMA)
        )
        blocks = keep_blocks(packed)
        shared_anchors = _find_shared_anchors(blocks, window, crowded_fragments, store)
        pieces = store(
            _cogroup_by_block(
                blocks, shared_anchors, window, _distinct_pieces, PIECES_SCHEMA
            )
        )
        scan = partial(_scan_fragments, window=window, in_all_copies=in_all_copies)
        members = scan(pieces.where("NOT crowded"))
        if not (skewed := pieces.where("crowded")).isEmpty():
            splitters = [
                partial(_refine_fragments, window, length)
                for length in anchor_lengths(window)[1:]
            ]
            skewed_members = _scan_skewed_fragments(
                store(skewed), scan, splitters, crowded_fragments, store
            )
            members = members.union(store(skewed_members))
        return blocks, materialize(members)


def _scan_fragments(
    fragments: DataFrame, window: int, in_all_copies: bool
) -> DataFrame:
    return (
        repartition_by_keys(fragments, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_scan_anchors, window, in_all_copies),
            from_arrow_schema(MEMBERS_SCHEMA),
        )
    )


def _scan_skewed_fragments(
    fragments: DataFrame,
    scan: Callable[[DataFrame], DataFrame],
    splitters: Sequence[Callable],
    skew_threshold: int,
    store: Store,
) -> DataFrame:
    """Deduplicate and `scan` the fragments, then propagate the groups to every duplicate.

    Anchors that are still skewed are first split by the next of the `splitters`. The last splitter
    uses the whole window as the anchor, so no skew remains.
    """
    deduplicated = store(_merged(fragments))
    hot_keys = (
        deduplicated.groupBy("anchor")
        .count()
        .where(F.col("count") > skew_threshold)
        .drop("count")
    )
    if splitters and not (hot_keys := store(hot_keys)).isEmpty():
        regular, skewed = (
            lookup_join(deduplicated, hot_keys, ["anchor"], how, "offset")
            for how in ("anti", "semi")
        )
        refined = store(
            skewed.mapInArrow(splitters[0], from_arrow_schema(PIECES_SCHEMA))
        )
        members = scan(regular).union(
            _scan_skewed_fragments(refined, scan, splitters[1:], skew_threshold, store)
        )
    else:
        members = scan(deduplicated)
    return _propagate_to_duplicates(members, deduplicated, fragments, store)


def _find_shared_anchors(
    blocks: DataFrame, window: int, skew_threshold: int, store: Store
) -> DataFrame:
    """Return each block's anchors that are skewed or also occur in another block.

    Probes only determine whether identical fragments are deduplicated before or during the scan.
    """

    def extract_distinct_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                Block(batch.slice(row, 1), window) for row in range(len(batch))
            ):
                anchors = pa.array(block.anchors).unique()
                yield pa.record_batch(
                    [anchors, np.full(len(anchors), block.number)], ANCHORS_SCHEMA
                )

    probe_counts = (
        blocks.select(F.explode("probes").alias("anchor")).groupBy("anchor").count()
    )
    hot_keys = store(
        probe_counts.where(F.col("count") * FRAGMENTS_PER_PROBE > skew_threshold)
    )
    anchors = blocks.mapInArrow(
        extract_distinct_anchors, from_arrow_schema(ANCHORS_SCHEMA)
    )
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("crowded"), F.col("block"))
    )
    return (
        lookup_join(anchors, hot_keys, ["anchor"], salt_by="block")
        .select("anchor", "block", F.isnotnull("count").alias("crowded"))
        .withColumn("holders", F.count("*").over(anchor_window))
        .where("crowded OR holders > 1")
        .drop("holders")
    )


def _merged(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments, keeping the first occurrence as a piece and summing `copies`."""
    first_occurrence = (
        "min(struct(doc_id IS NULL, doc_id, block, offset + shift AS offset)) AS first"
    )
    return (
        fragments.groupBy("anchor", "bytes")
        .agg(F.expr(first_occurrence), F.sum("copies").alias("copies"))
        .selectExpr(
            "anchor", "bytes", "copies", "first.doc_id", "first.block", "first.offset"
        )
        .withColumn("shift", F.lit(0).cast("long"))
    )


def _refine_fragments(
    window: int, short: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split fragments into smaller ones using anchors of `short` bytes."""
    for batch in batches:
        data, bounds = text_bytes(batch["bytes"])
        starts, lengths, anchor_positions = split_into_fragments(
            data, bounds, window, short
        )
        parent_rows = bounds.searchsorted(starts, side="right") - 1
        columns = {
            **{
                name: batch[name].take(parent_rows)
                for name in ("block", "offset", "doc_id", "copies")
            },
            "anchor": hash_anchors(data, anchor_positions, short),
            "shift": starts - bounds[parent_rows],
            "crowded": np.ones(len(starts), bool),
            "bytes": binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(columns, schema=PIECES_SCHEMA)


def _propagate_to_duplicates(
    members: DataFrame, deduplicated: DataFrame, fragments: DataFrame, store: Store
) -> DataFrame:
    """Expand the `MEMBERS_SCHEMA` rows of deduplicated fragments to all the original fragments."""
    group_list = F.collect_list(
        F.struct(F.col("shift").alias("inside"), *GROUP_FIELDS)
    ).alias("held")
    groups = (
        members.groupBy("block", "offset")
        .agg(group_list)
        .join(deduplicated, ["block", "offset"])
    )
    return (
        lookup_join(
            fragments,
            store(groups.select("bytes", "held")),
            ["bytes"],
            "inner",
            "offset",
        )
        .selectExpr(*PIECE_FIELDS, "shift", "inline(held)")
        .selectExpr(*PIECE_FIELDS, "shift + inside AS shift", *GROUP_FIELDS)
    )


def _cogroup_by_block(
    blocks: DataFrame,
    records: DataFrame,
    window: int,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    def apply_to_block(block_row: pa.Table, block_records: pa.Table) -> pa.Table:
        return func(Block(block_row, window), block_records)

    inputs = blocks.drop("probes"), records
    left, right = (repartition_by_keys(df, "block").groupBy("block") for df in inputs)
    return left.cogroup(right).applyInArrow(apply_to_block, from_arrow_schema(schema))


def _distinct_pieces(block: Block, shared: pa.Table) -> pa.Table:
    hot_keys = shared["anchor"].filter(shared["crowded"]).to_numpy()
    local_anchors, counts = np.unique(block.anchors, return_counts=True)
    pieces = block.pieces(
        np.append(shared["anchor"].to_numpy(), local_anchors[counts > 1])
    )
    starts, leader_idx, copies = np.unique(
        pieces.leaders, return_index=True, return_counts=True
    )
    columns = {
        "block": np.full(len(starts), block.number),
        "offset": starts,
        "anchor": pieces.anchors[leader_idx],
        "shift": np.zeros_like(starts),
        "crowded": np.isin(pieces.anchors[leader_idx], hot_keys),
        "doc_id": block.doc_ids.take(block.document_at(starts)),
        "copies": copies,
        "bytes": pa.array(
            block.stretches(starts, pieces.lengths[leader_idx]), pa.binary()
        ),
    }
    return pa.table(columns, schema=PIECES_SCHEMA)


def _scan_anchors(
    window: int, in_all_copies: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `MEMBERS_SCHEMA` batches for fragments that are already sorted by anchor.

    A later copy of a fragment is an occurrence of the group spanning that whole fragment. Shorter
    groups inside it cover no additional bytes, so they are emitted for that copy only if
    `in_all_copies` is set. That mode applies `filter_repeats_with_unique_window`, so a fragment
    has no more groups than windows.
    """
    for batch in rebatch_by_key(batches, "anchor"):
        rows = batch.sort_by(
            [(name, "ascending") for name in ("doc_id", "block", "offset")]
        )
        fragments = rows["bytes"].dictionary_encode()
        codes = fragments.indices.to_numpy()
        row_order = np.argsort(codes, kind="stable")
        row_offsets = lengths_to_offsets(np.bincount(codes))
        data, bounds = text_bytes(fragments.dictionary)
        is_duplicated = np.bincount(codes, rows["copies"].to_numpy()) > 1
        repeats = find_maximal_repeats(data, bounds, is_duplicated, window)
        starts, lengths, first_starts = (
            filter_repeats_with_unique_window(*repeats, window)
            if in_all_copies
            else repeats
        )
        fragment_idx, first_idx = (
            bounds.searchsorted(pos, side="right") - 1 for pos in (starts, first_starts)
        )
        emit_all_copies = in_all_copies | (lengths == np.diff(bounds)[fragment_idx])
        counts = np.where(emit_all_copies, np.diff(row_offsets)[fragment_idx], 1)
        first_row = row_order[row_offsets[first_idx]]
        first_offset = (
            rows["offset"].to_numpy()[first_row] + first_starts - bounds[first_idx]
        )
        groups = (
            starts - bounds[fragment_idx],
            rows["block"].take(first_row),
            first_offset,
            lengths,
        )
        pieces = rows.select(list(PIECE_FIELDS)).take(
            row_order[concat_ranges(row_offsets[fragment_idx], counts)]
        )
        group_columns = (np.repeat(np.asarray(column), counts) for column in groups)
        yield pa.record_batch([*pieces.columns, *group_columns], MEMBERS_SCHEMA)


def _expand_members(block: Block, members: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the `GROUP_FIELDS` and block offset of every occurrence represented by `members`."""
    pieces = block.pieces(members["anchor"].unique().to_numpy())
    order, offsets = np.argsort(pieces.leaders), members["offset"].to_numpy()
    low, high = (
        pieces.leaders[order].searchsorted(offsets, side) for side in ("left", "right")
    )
    member_idx = np.repeat(np.arange(len(members)), high - low)
    offsets = (
        pieces.starts[order[concat_ranges(low, high - low)]]
        + members["shift"].to_numpy()[member_idx]
    )
    return members.select(list(GROUP_FIELDS)).take(member_idx), offsets


def _list_occurrences(block: Block, members: pa.Table) -> pa.Table:
    groups, offsets = _expand_members(block, members)
    doc_idx = block.document_at(offsets)
    doc_columns = [block.doc_ids.take(doc_idx), offsets - block.bounds[doc_idx]]
    block_columns = [np.full(len(offsets), block.number), offsets]
    doc_start = block.bounds[doc_idx]
    doc_end = block.bounds[doc_idx + 1]
    adjacent_bytes = [
        np.where(
            (doc_start <= pos) & (pos < doc_end),
            block.data.take(pos, mode="clip").astype(np.int16),
            -1,
        )
        for pos in (offsets - 1, offsets + groups["length"].to_numpy())
    ]
    return pa.table(
        [*groups.columns, *block_columns, *doc_columns, *adjacent_bytes],
        schema=OCCURRENCES_SCHEMA,
    )


def _remove_block_repeats(block: Block, members: pa.Table) -> pa.Table:
    groups, offsets = _expand_members(block, members)
    first_block, first_offset, lengths = (
        column.to_numpy() for column in groups.columns
    )
    is_duplicate = (first_block != block.number) | (first_offset != offsets)
    # Leave a one-position gap between documents so that spans never merge across them.
    padded_offsets = offsets[is_duplicate] + block.document_at(offsets[is_duplicate])
    starts, ends = merge_spans(padded_offsets, padded_offsets + lengths[is_duplicate])
    padded_bounds = block.bounds + np.arange(len(block.bounds))
    list_offsets = starts.searchsorted(padded_bounds)
    doc_idx = padded_bounds.searchsorted(starts, "right") - 1
    span_bounds = np.array([starts, ends]) - padded_bounds[doc_idx]
    split_points = (span_bounds + block.bounds[doc_idx]).T.ravel()
    run_lengths = np.diff(split_points, prepend=0, append=len(block.data))
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, type=SPAN_TYPE)
    columns = {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.bounds),
        "removed": pa.ListArray.from_arrays(list_offsets, spans),
        "kept": binary_array(
            kept_bytes, block.bounds - lengths_to_offsets(ends - starts)[list_offsets]
        ),
    }
    return pa.table(columns, schema=CLEANED_SCHEMA)

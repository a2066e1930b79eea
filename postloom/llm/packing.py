"""Pack documents into fixed-length sequences using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces together with the gaps (remaining capacity) of the
open sequences, largest first. In that order, each piece is assigned to the nearest preceding free
gap, which is the smallest that fits. If several pieces compete for a gap, the first by rank gets it
and the others fall back to larger ones. This is equivalent to bracket matching, so a running sum
finds all matches at once. Large gaps are split into slots the size of the longest pending piece to
reduce the number of iterations. New sequences are opened only for the longest pieces left without a
gap, each holding as many pieces as fit. See Ding et al., "Fewer Truncations Improve Language
Modeling" (ICML 2024), for why documents are kept whole.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from postloom.llm.corpus import Store, select_texts, workspace
from postloom.llm.encoding import SharedEncoder
from postloom.operators.partitioning import coalesce_if_small
from postloom.storage import materialize

# Pieces are deferred to the gaps an iteration leaves, unless those could hold less than this
# fraction of all tokens. A value of 0 closely follows best-fit decreasing but needs many iterations.
NEGLIGIBLE_FRACTION = 0.003

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the token `ids` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Duplicate rows yield duplicate pieces.
    """
    split_batches = partial(
        _encode_and_split,
        SharedEncoder(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    return select_texts(docs).mapInArrow(
        split_batches, from_arrow_schema(PIECES_SCHEMA)
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` based on its `length`.

    Sequences are filled contiguously from offset 0 up to at most `capacity`. Ties are broken by
    input order. Existing `sequence_id` and `offset` columns are replaced; other columns are joined
    back after the iterations. Rows whose length is null or outside 1 to `capacity` get nulls.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "bigint(length)"
    )
    with workspace(spark) as store:
        items = materialize(rows.withColumn("item", F.monotonically_increasing_id()))
        # A state row holds a pending item, a placed item, a sequence's gap, or both of the last two.
        null_columns = dict.fromkeys(
            ["sequence_id", "offset", "gap"], F.lit(None).cast("long")
        )
        states = [
            items.drop("row")
            .where(f"length BETWEEN 1 AND {capacity}")
            .withColumns(null_columns)
        ]
        num_sequences, negligible_tokens = 0, None
        while (size_counts := _size_counts(states[-1], capacity))[0].any():
            negligible_tokens = negligible_tokens or NEGLIGIBLE_FRACTION * (
                size_counts[0] @ np.arange(capacity + 1)
            )
            new_sequences = _plan_new_sequences(*size_counts, negligible_tokens)
            min_length, max_length = np.flatnonzero(size_counts[0])[[0, -1]]
            events = _build_bracket_events(
                states[-1], min_length, max_length
            ).unionByName(
                _create_sequence_slots(spark, new_sequences, num_sequences, capacity)
            )
            states.append(
                store(_apply_matches(_match_brackets(events, store), capacity))
            )
            num_sequences += new_sequences.total()
        placed_items = reduce(DataFrame.unionByName, states).where("offset IS NOT NULL")
        assignments = materialize(placed_items.select("item", "sequence_id", "offset"))
    return items.join(assignments, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `doc_ids` and `offsets` in offset order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _encode_and_split(
    encoder: SharedEncoder,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(piece_offsets),
        ]
        yield pa.record_batch(
            [*columns, binary_array(token_ids.astype("<u4"), piece_offsets)],
            PIECES_SCHEMA,
        )


def _size_counts(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms, up to `capacity`, of pending items (row 0) and gaps (row 1)."""
    sizes = coalesce_if_small(state).selectExpr(
        "int(sequence_id IS NOT NULL) AS is_gap",
        "IF(sequence_id IS NULL, length, gap) AS size",
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in (
        sizes.dropna().groupBy("is_gap", "size").count().collect()
    ):
        counts[is_gap, size] = count
    return counts


def _min_sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending items.

    Items of a given size or larger must fit, by volume and by count, into gaps of that size or
    larger. This ensures that no unnecessary sequence is opened and the longest item always fits.
    """
    capacity = len(pending_counts) - 1

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess_volume = reverse_cumsum(
        (pending_counts - gap_counts) * np.arange(capacity + 1)
    )
    cumulative_items = reverse_cumsum(pending_counts)
    cumulative_gaps = reverse_cumsum(gap_counts)
    bounds_by_count = (
        -(
            (cumulative_gaps[size::size].sum() - cumulative_items[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(pending_counts)
    )
    return int(max(0, -(-excess_volume.max() // capacity), *bounds_by_count))


def _plan_new_sequences(
    pending_counts: np.ndarray, gap_counts: np.ndarray, negligible_tokens: float
) -> Counter[int]:
    """Return the number of sequences to open in this iteration, keyed by slots per sequence.

    The histograms determine exactly how many pieces of each size will be left without a gap. Those
    get new sequences, longest first, until the lower bound is reached or a size is better deferred
    to the gaps that this iteration leaves.
    """
    capacity = len(pending_counts) - 1
    sizes = np.flatnonzero(pending_counts).tolist()
    slot_groups = []
    for gap in np.flatnonzero(gap_counts).tolist():
        num_slots = max(gap // sizes[-1], 1)
        slot_groups.append(
            [gap - (num_slots - 1) * sizes[-1], gap, num_slots, gap_counts[gap]]
        )
        slot_groups.append(
            [sizes[-1], gap, num_slots, gap_counts[gap] * (num_slots - 1)]
        )
    slot_groups.sort()

    new_sequences = Counter()
    free_groups = []
    spare_slots = 0
    leftover_gaps = np.zeros(capacity + 1)
    num_needed = _min_sequences_needed(pending_counts, gap_counts)
    for size in reversed(sizes):
        while slot_groups and slot_groups[-1][0] >= size:
            free_groups.append(slot_groups.pop())
        num_pieces = pending_counts[size]
        while num_pieces and free_groups:
            _, gap, num_slots, count = slot_group = free_groups.pop()
            num_assigned = min(num_pieces, count)
            num_pieces, slot_group[-1] = num_pieces - num_assigned, count - num_assigned
            leftover_gaps[gap - num_slots * size] += num_assigned / num_slots
            if num_assigned < count:
                free_groups.append(slot_group)
        if num_pieces > spare_slots:
            if (
                not num_needed
                or leftover_gaps @ (np.arange(capacity + 1) // size * size)
                > negligible_tokens
            ):
                break
            num_slots = capacity // size
            count = min(int(-((spare_slots - num_pieces) // num_slots)), num_needed)
            new_sequences[num_slots] += count
            spare_slots = spare_slots + count * num_slots
            num_needed = num_needed - count
            leftover_gaps[capacity % size] += count
        spare_slots -= num_pieces
    return new_sequences


def _create_sequence_slots(
    spark: SparkSession, new_sequences: Counter, start_id: int, capacity: int
) -> DataFrame:
    """Create slot events for new sequences, with ids starting at `start_id`.

    These slots sort as larger than any existing gap, so they are used last, in descending id order.
    """
    slot_counts = sorted(new_sequences, reverse=True)
    id_bounds = start_id + np.cumsum([0, *map(new_sequences.get, slot_counts)])
    when_clauses = "".join(
        f" WHEN id < {end} THEN {count}"
        for end, count in zip(id_bounds, [0, *slot_counts])
    )
    return spark.range(start_id, int(id_bounds[-1])).selectExpr(
        "id",
        f"{capacity}L AS gap",
        f"explode(sequence(1L, CASE{when_clauses} END)) AS slot",
        "1 AS step",
        f"{capacity}L AS size",
    )


def _build_bracket_events(
    state: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Build an opening bracket (`step` 1) per gap slot and a closing one (-1) per pending item."""
    slot_events = (
        state.where(f"gap >= {min_length}")
        .selectExpr("sequence_id AS id", "gap")
        .withColumn("slots", F.expr(f"greatest(gap DIV {max_length}, 1)"))
        .selectExpr("*", "explode(sequence(1, slots)) AS slot", "1 AS step")
        .withColumn(
            "size",
            F.expr(f"IF(slot = 1, gap - (slots - 1) * {max_length}, {max_length})"),
        )
    )
    pending_items = state.where("sequence_id IS NULL")
    item_events = pending_items.selectExpr("item AS id", "-1 AS step", "length AS size")
    return slot_events.drop("slots").unionByName(item_events, allowMissingColumns=True)


def _match_brackets(events: DataFrame, store: Store) -> DataFrame:
    """Add a `partner` column holding each bracket's match, or null if it has none.

    Matching brackets are adjacent within their nesting level. A run of equal `size` and `step`
    crosses a level only once, so each level's window partition has at most two brackets per size.
    """
    sort_keys = [F.desc("size"), F.desc("step"), "id", "slot"]
    ranked_events = store(
        events.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    run_keys = ["range", "size", "step"]
    run_depths = (
        coalesce_if_small(ranked_events)
        .groupBy(run_keys)
        .agg(F.min("rank").alias("first"), F.sum("step").alias("rise"))
        .withColumn(
            "depth", F.sum("rise").over(Window.orderBy("first")) - F.col("rise")
        )
    )
    level_window = Window.partitionBy("level").orderBy("rank")
    bracket = F.struct("id", "size")
    partner = F.when(F.col("step") > 0, F.lead(bracket).over(level_window))
    # Small enough to broadcast: at most two runs per size, plus one per range partition.
    return (
        ranked_events.join(F.broadcast(run_depths), run_keys)
        .withColumn(
            "level", F.expr("depth + step * (rank - first) + greatest(step, 0)")
        )
        .withColumn("partner", partner.otherwise(F.lag(bracket).over(level_window)))
    )


def _apply_matches(matched_events: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: placed items with their offsets, remaining gaps and unmatched items."""
    sequence_window = Window.partitionBy("id", "step").orderBy(F.desc("slot"))
    return (
        matched_events.where("step > 0 OR partner IS NULL")
        .withColumn(
            "filled", F.coalesce(F.sum("partner.size").over(sequence_window), F.lit(0))
        )
        .selectExpr(
            "IF(step > 0, partner.id, id) AS item",
            "IF(step > 0, partner.size, size) AS length",
            "IF(step > 0, id, NULL) AS sequence_id",
            f"{capacity} - gap + filled - partner.size AS offset",
            "IF(slot = 1, gap - filled, NULL) AS gap",
        )
        .where("item IS NOT NULL OR gap > 0")
    )

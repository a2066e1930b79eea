"""Map-side aggregation of word counts, so that only partial sums are shuffled."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from postloom.llm.arrays import (
    EncodedWords,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)

# Approximate limit on the rows of partial sums buffered per task.
HELD_ROWS = 1 << 19
ROWS_PER_BATCH = 1 << 16


def document_counts(
    words: EncodedWords, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the group, word code, term frequency and document frequency of each observed pair.

    `group_ids` maps each text to its group index.
    """
    order = np.argsort(group_ids, kind="stable")
    doc_ranks = np.argsort(order)
    keys = np.sort(
        words.codes.astype(np.int64) << 32
        | doc_ranks[offsets_to_row_indices(words.bounds)]
    )
    key_offsets = run_offsets(keys)
    unique_keys = keys[key_offsets[:-1]]
    codes = unique_keys >> 32
    groups = group_ids[order][unique_keys & 0xFFFFFFFF]
    pair_offsets = run_offsets(codes << 32 | groups)
    return (
        groups[pair_offsets[:-1]],
        codes[pair_offsets[:-1]],
        row_sums(np.diff(key_offsets), pair_offsets),
        np.diff(pair_offsets),
    )


def combine_counts(
    partial_counts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by key in bounded memory. A key may be emitted more than once."""
    buffer: list[pa.Table] = []
    for table in partial_counts:
        buffer.append(table)
        if sum(map(len, buffer)) > HELD_ROWS:
            buffer = [_sum_by_key(buffer, keys)]
            if len(buffer[0]) > HELD_ROWS // 2:
                yield from buffer.pop().to_batches(ROWS_PER_BATCH)
    if buffer:
        yield from _sum_by_key(buffer, keys).to_batches(ROWS_PER_BATCH)


def _sum_by_key(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    names = tables[0].column_names
    rename_map = {f"{name}_sum": name for name in names if name not in keys}
    grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
    summed = grouped.aggregate([(name, "sum") for name in rename_map.values()])
    return summed.rename_columns(rename_map).select(names)

"""Ragged array utilities for use inside tasks.

A ragged array is a flat array of values plus the `offsets` that delimit its rows: row `i` is
`values[offsets[i]:offsets[i + 1]]`. Arrow uses this layout for strings and lists, so whole batches
can be processed without creating a Python object per value.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text processed per batch, which bounds a task's working memory.
BATCH_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: a ragged array of `codes` that index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def stretches(
    offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk rows every `length` values; return chunk starts, lengths and per-row chunk offsets."""
    counts = -(-np.diff(offsets) // length)
    starts = np.repeat(offsets[:-1], counts) + length * concat_ranges(
        np.zeros_like(counts), counts
    )
    return (
        starts,
        np.minimum(np.repeat(offsets[1:], counts) - starts, length),
        lengths_to_offsets(counts),
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that each weigh under `limit` without their last item."""
    return pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged byte array, treating null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as a binary value."""
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix. Requires at least one row."""
    return text_bytes(column)[0].view(dtype).reshape(len(column), -1)


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` bytes each, without splitting any text.

    Afterwards, release unused memory to the OS so idle workers do not retain their peak allocation.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from starmap(slice, chunk_by_weight(sizes, batch_bytes))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's `text` column holds about `batch_bytes` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], batch_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8).reshape(
        data.shape
    )


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return translate_bytes(data, bytes(byte in values for byte in range(256))).view(
        bool
    )


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> EncodedWords:
    """Split texts into words at the start of each text and wherever `is_start` is true."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = binary_array(data, word_offsets).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def split_words(texts: pa.Array, separators: bytes) -> EncodedWords:
    """Split texts into words on ASCII `separators`, lowercasing A-Z."""
    data, offsets = text_bytes(texts)
    is_word_byte = ~bytes_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(
        data.tobytes().lower().translate(None, separators), np.uint8
    )
    words = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )

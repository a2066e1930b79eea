"""Split texts so that identical substrings of a given length always get the same key.

The *anchor* of a window of that length is its minimum-hash n-gram, as in Schleimer, Wilkerson and
Aiken, "Winnowing" (SIGMOD 2003). A *fragment* is a run of consecutive windows with the same anchor.
Identical windows have identical anchors, so duplicates can be found independently per anchor, and a
fragment whose anchor occurs once has no duplicate windows. Texts are stored in compressed *blocks*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from postloom.llm.arrays import run_offsets, mix64, rebatch_by_text_size, text_bytes
from postloom.llm.corpus import task_id_offset
from postloom.llm.suffix_array import doubling_steps, window_hashes

BLOCK_BYTES = 1 << 20
MAX_ANCHOR_BYTES = 32
WINDOWS_PER_BATCH = 1 << 15
# One in this many fragments is sampled as a probe to estimate which anchors are hot keys.
FRAGMENTS_PER_PROBE = 64

BLOCKS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "bounds": pa.list_(pa.int64()),
        "text": pa.binary(),
        "fragments": pa.binary(),
        "probes": pa.list_(pa.int64()),
    }
)


class Pieces(NamedTuple):
    """Ordered byte spans of a block. `leaders` holds the start of each span's first occurrence."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    leaders: np.ndarray


def pack_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack documents into `BLOCKS_SCHEMA` rows, sorted by id (nulls last) within each block."""
    anchor_length = anchor_lengths(window)[0]
    for block_id, batch in enumerate(
        rebatch_by_text_size(batches, BLOCK_BYTES), task_id_offset()
    ):
        batch = batch.sort_by("doc_id")
        data, offsets = text_bytes(batch["text"])
        starts, lengths, anchor_starts = split_into_fragments(
            data, offsets, window, anchor_length
        )
        layout = np.array(
            [np.diff(starts, prepend=0), lengths, anchor_starts - starts], "<i4"
        )
        byte_planes = layout.view(np.uint8).reshape(-1, 4).T
        is_sampled = (
            np.random.default_rng(block_id).random(len(anchor_starts))
            < 1 / FRAGMENTS_PER_PROBE
        )
        compressed = [
            zstandard.compress(part.tobytes(), level=1) for part in (data, byte_planes)
        ]
        probes = hash_anchors(data, anchor_starts[is_sampled], anchor_length)
        row = [block_id, batch["doc_id"].to_pylist(), offsets, *compressed, probes]
        yield pa.record_batch([[value] for value in row], BLOCKS_SCHEMA)


class Block:
    """A decompressed `BLOCKS_SCHEMA` row."""

    def __init__(self, row: pa.Table | pa.RecordBatch, window: int):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = row["bounds"][0].values.to_numpy()
        self.text = zstandard.decompress(row["text"][0].as_buffer())
        self.data = np.frombuffer(self.text, np.uint8)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["fragments"][0].as_buffer()), np.uint8
        )
        start_deltas, self._lengths, anchor_offsets = (
            byte_planes.reshape(4, -1).T.ravel().view("<i4").reshape(3, -1)
        )
        self._starts = np.cumsum(start_deltas)
        self.anchors = hash_anchors(
            self.data, self._starts + anchor_offsets, anchor_lengths(window)[0]
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(positions, side="right") - 1

    def pieces(self, anchors: np.ndarray) -> Pieces:
        """Return the fragments with the given anchors."""
        mask = np.isin(self.anchors, anchors)
        starts = self._starts[mask]
        lengths = self._lengths[mask]
        return Pieces(
            starts, lengths, self.anchors[mask], self._first_equal(starts, lengths)
        )

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        return map(
            self.text.__getitem__,
            map(slice, starts.tolist(), (starts + lengths).tolist()),
        )

    def _first_equal(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        seen: dict[bytes, int] = {}
        first_starts = map(
            seen.setdefault, self.stretches(starts, lengths), starts.tolist()
        )
        return np.fromiter(first_starts, np.int64, len(starts))


def anchor_lengths(window: int) -> list[int]:
    """Return the default anchor length, followed by longer ones that split fragments further."""
    base_length = min(max(window // 3, 1), MAX_ANCHOR_BYTES)
    return sorted({base_length, window - (window - base_length) // 4, window})


def hash_anchors(
    data: np.ndarray, anchor_starts: np.ndarray, anchor_length: int
) -> np.ndarray:
    """Compute 64-bit anchor hashes. Collisions are safe: the anchors just share a suffix array."""
    padded_length = -(-anchor_length // 8) * 8
    ngrams = sliding_window_view(np.pad(data, (0, padded_length)), padded_length)[
        anchor_starts
    ]
    ngrams[:, anchor_length:] = 0
    hashes = np.zeros(len(anchor_starts), np.uint64)
    for word in ngrams.view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes.view(np.int64)


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return each fragment's start, length and anchor position. Fragments never span documents."""
    num_windows = len(data) - window + 1
    runs = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, num_windows, WINDOWS_PER_BATCH):
        hashes = window_hashes(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + window - 1],
            anchor_length,
        )
        min_keys = hashes.astype(np.int64) << 31 | np.arange(
            batch_start, batch_start + len(hashes)
        )
        for step in doubling_steps(window - anchor_length + 1):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        run_starts = run_offsets(min_keys)[:-1]
        runs.append(
            np.array([batch_start + run_starts, min_keys[run_starts] & (2**31 - 1)])
        )
    starts, anchor_starts = np.hstack(runs)
    run_indices = run_offsets(anchor_starts)
    boundaries = np.append(starts, num_windows)[run_indices]
    anchor_starts = anchor_starts[run_indices[:-1]]
    doc_indices = offsets.searchsorted(anchor_starts, side="right") - 1
    starts = np.maximum(boundaries[:-1], offsets[doc_indices])
    lengths = np.minimum(boundaries[1:] + window - 1, offsets[doc_indices + 1]) - starts
    return np.array([starts, lengths, anchor_starts])[:, lengths >= window]

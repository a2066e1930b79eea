"""Find maximal repeats in short strings using an enhanced suffix array.

Suffixes with a common prefix are adjacent in the array. These longest common prefix (LCP) intervals
form a tree, which is traversed bottom-up in one pass with a stack. An interval is a maximal repeat
if it is left-diverse: the bytes preceding its suffixes are not all equal. See Abouelhoda, Kurtz and
Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# This byte never occurs in valid UTF-8.
PADDING = 0xFF


def doubling_steps(width: int) -> Iterator[int]:
    """Yield increments that grow a window from size 1 to `width`, at most doubling it each time."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each sliding window of `width` bytes."""
    hashes = data.astype(np.uint32)
    for step in doubling_steps(width):
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        mixed ^= mixed >> 15
        mixed += hashes[step:]
        hashes = mixed
    return hashes


def find_maximal_repeats(
    data: np.ndarray, bounds: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all occurrences of maximal repeats of at least `min_length` bytes in a ragged array.

    Strings must be at least that long, and `is_duplicated` flags those that represent multiple
    copies. Returns each occurrence's position in `data`, its length, and the position of the first
    occurrence of the same repeat.
    """
    original_suffixes = concat_ranges(bounds[:-1], np.diff(bounds) - min_length + 1)
    suffixes = np.append(original_suffixes, bounds[:-1][is_duplicated])
    # Each string start gets a unique sentinel as its left context, distinct even from its copy's.
    preceding = np.roll(data, 1).astype(np.int32)
    preceding[bounds[:-1]] = 256 + np.arange(len(is_duplicated))
    left_context = np.append(
        preceding[original_suffixes],
        -1 - np.arange(is_duplicated.sum(), dtype=np.int32),
    )
    candidates = _left_diverse_candidates(
        window_hashes(data, min_length)[suffixes], left_context
    )
    order, lcp = _enhanced_suffix_array(data, bounds, suffixes[candidates])
    candidates = candidates[order]
    intervals = _left_diverse_intervals(
        np.where(lcp >= min_length, lcp, 0), left_context[candidates]
    )
    starts, sizes, lengths = np.array(list(intervals), np.int64).reshape(-1, 3).T
    members = candidates[concat_ranges(starts, sizes)]
    first_positions = np.minimum.reduceat(
        suffixes[members], lengths_to_offsets(sizes)[:-1]
    )
    is_original = members < len(original_suffixes)
    return (
        suffixes[members][is_original],
        np.repeat(lengths, sizes)[is_original],
        np.repeat(first_positions, sizes)[is_original],
    )


def filter_repeats_with_unique_window(
    positions: np.ndarray, lengths: np.ndarray, first_positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep repeats that contain a substring of `window` bytes that occurs nowhere else.

    Expects the full output of `find_maximal_repeats`. A window occurs as often as the most frequent
    repeat that contains it.
    """
    _, group_ids, sizes = np.unique(
        first_positions << 32 | lengths, return_inverse=True, return_counts=True
    )
    repeat_counts = sizes[group_ids]
    last_starts = positions + lengths - window
    shifts = range(lengths.max(initial=0) - window + 1)
    window_counts = np.zeros(last_starts.max(initial=0) + 1, repeat_counts.dtype)
    keep_mask = np.zeros(len(positions), bool)
    for shift in shifts:
        np.maximum.at(
            window_counts, np.minimum(positions + shift, last_starts), repeat_counts
        )
    for shift in shifts:
        keep_mask |= (
            window_counts[np.minimum(positions + shift, last_starts)] == repeat_counts
        )
    return positions[keep_mask], lengths[keep_mask], first_positions[keep_mask]


def _left_diverse_candidates(
    hashes: np.ndarray, left_context: np.ndarray
) -> np.ndarray:
    """Return indices of suffixes that share a prefix hash with one whose left context differs."""
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    min_left, max_left = (
        ufunc.reduceat(left_context[order], group_offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return order[np.repeat(min_left != max_left, np.diff(group_offsets))]


def _enhanced_suffix_array(
    data: np.ndarray, bounds: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and the LCP length of each adjacent pair."""
    width = int(np.diff(bounds).max()) + 1
    lengths = bounds[bounds.searchsorted(suffixes, side="right")] - suffixes
    rows = sliding_window_view(np.pad(data, (0, width)), width)[suffixes]
    rows[np.arange(width) >= lengths[:, None]] = PADDING
    order = np.argsort(rows.view(f"S{width}").ravel())
    rows = rows[order]
    return order, ((rows[:-1] != rows[1:]) | (rows[1:] == PADDING)).argmax(axis=1)


def _left_diverse_intervals(
    lcp: np.ndarray, left_context: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (start index, size, prefix length) for each left-diverse LCP interval."""
    changes = lengths_to_offsets(left_context[1:] != left_context[:-1]).tolist()
    open_intervals = [(0, 0)]
    for last, length in enumerate([*lcp.tolist(), 0]):
        first = last
        while length < open_intervals[-1][0]:
            closed_length, first = open_intervals.pop()
            if changes[first] != changes[last]:
                yield first, last - first + 1, closed_length
        if length > open_intervals[-1][0]:
            open_intervals.append((length, first))

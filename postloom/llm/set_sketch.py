"""Word shingling and SetSketch construction for Jaccard similarity estimation.

Each set element generates points with exponential spacings, each assigned to a pseudorandom
register, and a register stores the truncated logarithm of its minimum point. The probability that
two sets match in a register approximates their Jaccard similarity, and the sketch of a union is the
element-wise maximum of the sketches. See Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog" (VLDB 2021).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from postloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
    split_words,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
REGISTERS = 256
# Logarithm base and exponential rate that the paper uses for 16-bit registers.
BASE, RATE = 1.001, 20
REGISTER_TYPE = np.dtype("<u2")
# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
POINTS_PER_BATCH = 1 << 15
# Reject a pair if its log-likelihood at the threshold is this far below the maximum. This is five
# standard deviations: a false negative rate of one in three million for pairs at the threshold.
LOG_LIKELIHOOD_MARGIN = 12.5


class Shingles(NamedTuple):
    """Sets of shingles as a ragged array of `codes`, with the 64-bit hash of each code.

    Codes are collision-free, but only comparable within one batch of texts.
    `hashes` are stable across batches.
    """

    codes: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> Shingles:
    """Return the distinct shingles of `width` words in each text.

    A text with fewer words has one shingle, and a text without words has none.
    """
    words = split_words(texts, WHITE_SPACE)
    lengths = np.diff(words.bounds)
    pad_code = len(words.vocabulary)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(words.codes, np.repeat(words.bounds[1:], width - 1), pad_code)
    starts = concat_ranges(
        words.bounds[:-1] + (width - 1) * np.arange(len(counts)), counts
    )
    codes, num_distinct = _encode_ngrams(padded, pad_code + 1, starts, width)

    start_by_code = np.empty(num_distinct, np.int64)
    start_by_code[codes] = starts
    word_hashes = np.array(
        [*map(xxh3_64_intdigest, np.asarray(words.vocabulary)), 0], np.uint64
    )
    hashes = np.zeros(num_distinct, np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[padded[step:][start_by_code]]

    keys = np.sort(offsets_to_row_indices(lengths_to_offsets(counts)) << 32 | codes)
    keys = keys[run_offsets(keys)[:-1]]
    bounds = keys.searchsorted(np.arange(len(counts) + 1) << 32)
    return Shingles(keys.astype(np.uint32), bounds, hashes)


def _encode_ngrams(
    digits: np.ndarray, base: int, starts: np.ndarray, width: int
) -> tuple[np.ndarray, int]:
    """Dictionary-encode the n-grams at `starts`, returning zero-based codes and the distinct count.

    Each n-gram of `width` digits is packed into one integer. Prefixes are re-encoded whenever the
    next digit could cause an overflow.
    """
    packed, limit = np.zeros(len(starts), np.int64), 1
    for step in range(width):
        if limit * base >= 1 << 63:
            packed, prefixes = pd.factorize(packed)
            limit = len(prefixes)
        packed = packed * base + digits[step:][starts]
        limit = limit * base
    codes, unique_ngrams = pd.factorize(packed)
    return codes, len(unique_ngrams)


def sketch(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a row of registers for each set in a ragged array; all zeros for an empty set.

    An element stops generating points once they exceed every register minimum of its set, so a
    large set costs about one point per element.
    """
    minima = np.full((len(bounds) - 1, REGISTERS), np.inf)
    set_ids = offsets_to_row_indices(bounds)
    states = mix64(elements)
    last_points = np.zeros(len(elements))
    while len(set_ids):
        for start in range(0, len(set_ids), POINTS_PER_BATCH):
            batch = slice(start, start + POINTS_PER_BATCH)
            num_draws = min(max(POINTS_PER_BATCH // len(set_ids), 1), REGISTERS)
            next_states = (
                states[batch]
                + GOLDEN_GAMMA * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
            )
            bits = mix64(next_states)
            points = -np.log(((bits >> 12).view(np.int64) + 0.5) / 2**52)
            points[0] += last_points[batch]
            if num_draws > 1:
                points = points.cumsum(axis=0)
            registers = set_ids[batch] * REGISTERS + (bits & (REGISTERS - 1)).view(
                np.int64
            )
            np.minimum.at(minima.ravel(), registers.ravel(), points.ravel())
            states[batch], last_points[batch] = next_states[-1], points[-1]
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        states = states[active]
        last_points = last_points[active]
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def band_length(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band length that meets `max_miss_rate` at `similarity`, or else 1."""
    lengths = range(1, REGISTERS + 1)
    return max(
        (
            n
            for n in lengths
            if (1 - similarity**n) ** (REGISTERS // n) <= max_miss_rate
        ),
        default=1,
    )


class JointEstimate:
    """Jaccard similarity estimates between one set and many others, from sketches and exact sizes.

    A query register is higher, lower or equal depending on whether the union's minimum point comes
    from only the query set, only the candidate, or both. The three counts are multinomial in the
    Jaccard `similarity`, whose maximum-likelihood estimate is the root of a quadratic because
    `BASE` is close to 1.
    """

    def __init__(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ):
        higher, lower = (
            np.bitwise_count(np.packbits(mask, axis=1).view(np.uint64)).sum(
                axis=1, dtype=np.int64
            )
            for mask in (query > candidates, query < candidates)
        )
        self._counts = np.array([higher, lower, REGISTERS - higher - lower])
        self._shares = u, v = size / (size + sizes), sizes / (size + sizes)
        u_term = u**2 * (REGISTERS - higher)
        v_term = v**2 * (REGISTERS - lower)
        root = np.sqrt((u_term - v_term) ** 2 + 4 * higher * lower * (u * v) ** 2)
        self.similarity = (u_term + v_term - root) / (2 * REGISTERS * u * v)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where sizes or a likelihood-ratio test rule out `threshold` and above."""
        passes_size_filter = (
            np.minimum(*self._shares) / np.maximum(*self._shares) >= threshold - 1e-9
        )
        log_ratio = self._log_likelihood(self.similarity) - self._log_likelihood(
            threshold
        )
        return passes_size_filter & (
            (self.similarity >= threshold) | (log_ratio <= LOG_LIKELIHOOD_MARGIN)
        )

    def _log_likelihood(self, similarity: float | np.ndarray) -> np.ndarray:
        u, v = self._shares
        probabilities = np.array(
            [u - v * similarity, v - u * similarity, (u + v) * similarity]
        )
        return (self._counts * np.log(probabilities.clip(1e-12))).sum(axis=0)

"""Count SentencePiece BPE tokens with merges vectorized across all words in a batch.

The distinct words of a batch are stored in one ragged array of symbols. In each iteration, every
sequence merges its lowest-ranked pair, and sequences with no mergeable pair are dropped. A word's
token count is the number of symbols left after merging. Three optimizations keep the iteration
count low for words of any length, without changing the result:

- A word is split into sequences wherever no piece can span two adjacent symbols.
- Pairs of equal rank merge in the same iteration, until one creates a pair that takes priority.
- A pair merges early if no higher-priority merge could ever consume one of its symbols.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postloom.llm.arrays import (
    lengths_to_offsets,
    split_at_boundaries,
    offsets_to_row_indices,
    chunk_by_weight,
    concat_ranges,
    row_sums,
    run_offsets,
    rebatch_by_text_size,
    text_bytes,
)
from postloom.llm.corpus import select_texts

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max
# Sentinel link between two symbols that no piece can span.
BROKEN = -1
SYMBOLS_PER_BATCH = 1 << 18
COUNTING_BATCH_BYTES = 8 << 20
PROBE_TEXT = "  A ﬁne   test,\n\tof 12 345 untokenisable words 🦩" + " " * 999


class PieceModel:
    """Merge tables for a word-splitting BPE model with byte fallback and no text normalization.

    Raises `ValueError` for any other kind of model.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        symbols = {piece: symbol for symbol, piece in enumerate(scores)}
        # Placeholder symbol for unknown characters; it never merges.
        self._inert = len(symbols)
        self._characters = {
            ord(piece): symbols[piece] for piece in symbols if len(piece) == 1
        }
        _, ranks = np.unique(-np.array([*scores.values()]), return_inverse=True)
        self._tabulate_links(symbols, ranks)
        # The middle of a long run of spaces repeats one piece, and each repetition adds one token.
        self._run_ends = 4 * max(map(len, symbols))
        space_pieces = model.encode(" " * 4 * self._run_ends, out_type=str) or [
            SPACE_MARK
        ]
        self._run_piece = len(space_pieces[len(space_pieces) // 2])
        spans_words = any(" " in piece.lstrip(" ") for piece in symbols)
        if spans_words or self.count(pa.array([PROBE_TEXT]))[0] != len(
            model.encode(PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} is not a word-splitting BPE model that keeps text as it is"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, bounds = text_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        is_space = data == ord(" ")
        words = split_at_boundaries(
            data,
            bounds + lengths_to_offsets(is_nonempty),
            is_space & ~np.roll(is_space, 1),
        )
        chunks = chunk_by_weight(
            pc.binary_length(words.vocabulary).to_numpy(), SYMBOLS_PER_BATCH
        )
        token_counts = [
            self._word_tokens(words.vocabulary[start:end]) for start, end in chunks
        ]
        return row_sums(np.concatenate([*token_counts, [0]])[words.codes], words.bounds)

    def _tabulate_links(self, symbols: dict[str, int], ranks: np.ndarray) -> None:
        """Build lookup tables of links: adjacent symbol pairs that a piece could eventually span.

        Each link stores the rank and result of merging the pair, if it forms a piece, and the
        minimum rank of any merge across that boundary, including after either side merges further.
        The last entry is for `BROKEN`.
        """
        merges, min_ranks = {}, {}
        for (piece, symbol), rank in zip(symbols.items(), ranks.tolist()):
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in symbols and right in symbols:
                    merges[symbols[left], symbols[right]] = rank, symbol
                    suffixes = {symbols.get(left[i:]) for i in range(len(left))} - {
                        None
                    }
                    prefixes = {
                        symbols.get(right[: i + 1]) for i in range(len(right))
                    } - {None}
                    for pair in product(suffixes, prefixes):
                        min_ranks[pair] = min(rank, min_ranks.get(pair, NO_MERGE_RANK))
        self._pairs = pd.Index(
            [left << 32 | right for left, right in min_ranks], dtype=np.int64
        )
        no_merge = NO_MERGE_RANK, self._inert
        links = [
            (*merges.get(pair, no_merge), rank) for pair, rank in min_ranks.items()
        ]
        columns = np.array([*links, (*no_merge, NO_MERGE_RANK)], np.int32).T.copy()
        self._ranks, self._products, self._soonest = columns

    def _links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _word_tokens(self, words: pa.Array) -> np.ndarray:
        strings = words.cast(pa.string())
        lengths = pc.utf8_length(strings).to_numpy()
        leading_spaces = (
            lengths - pc.utf8_length(pc.ascii_ltrim(strings, " ")).to_numpy()
        )
        repeats = np.maximum(leading_spaces - self._run_ends, 0) // self._run_piece
        trimmed_lengths = lengths - repeats * self._run_piece
        code_points = np.frombuffer(
            text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        codes, distinct = pd.factorize(
            code_points[
                concat_ranges(
                    lengths_to_offsets(lengths)[1:] - trimmed_lengths, trimmed_lengths
                )
            ]
        )
        symbol_by_code = [
            self._characters.get(point, self._inert) for point in distinct.tolist()
        ]
        symbols = np.array(symbol_by_code, np.int32)[codes]
        bounds = lengths_to_offsets(trimmed_lengths)
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], distinct, side="right"
        )[codes]
        extra_byte_tokens = row_sums(
            continuation_bytes * (symbols == self._inert), bounds
        )
        return (
            repeats
            + trimmed_lengths
            + extra_byte_tokens
            - self._merge_in_step(symbols, bounds)
        )

    def _merge_in_step(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the number of merges per word. `links[i]` connects symbols `i` and `i + 1`."""
        links = self._links(symbols, np.roll(symbols, -1))
        word_ids = offsets_to_row_indices(bounds)
        links[bounds[1:] - 1] = BROKEN
        merge_counts = np.zeros(len(bounds) - 1, np.int64)
        while len(symbols):
            ranks = self._ranks[links]
            min_ranks = self._soonest[links]
            seq_offsets = np.append(0, np.flatnonzero(links == BROKEN) + 1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, seq_offsets[:-1]), np.diff(seq_offsets)
            )
            is_active = best_ranks < NO_MERGE_RANK
            merge_mask = (ranks < np.roll(min_ranks, 1)) & (
                ranks <= np.roll(min_ranks, -1)
            )
            candidates = np.flatnonzero(is_active & (ranks == best_ranks))
            merge_mask[self._undisturbed(candidates, seq_offsets, symbols, links)] = (
                True
            )

            selected = np.flatnonzero(merge_mask)
            merge_counts += np.bincount(word_ids[selected], minlength=len(merge_counts))
            symbols[selected], links[selected] = (
                self._products[links[selected]],
                links[selected + 1],
            )
            is_active[selected + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            links = links[active]
            word_ids = word_ids[active]
            merge_mask = merge_mask[active]
            changed = np.flatnonzero(
                (merge_mask | np.roll(merge_mask, -1)) & (links != BROKEN)
            )
            links[changed] = self._links(symbols[changed], symbols[changed + 1])
        return merge_counts

    def _undisturbed(
        self,
        candidates: np.ndarray,
        seq_offsets: np.ndarray,
        symbols: np.ndarray,
        links: np.ndarray,
    ) -> np.ndarray:
        """Select each sequence's lowest-ranked pairs that sequential BPE would merge consecutively.

        Merges apply left to right, so every second pair in an overlapping run is selected. If a
        merge creates a pair of equal or lower rank, that pair takes priority and the remaining
        candidates are deferred to a later iteration.
        """
        indices = np.arange(len(candidates))
        overlap_offsets = run_offsets(candidates - indices)
        candidates = candidates[
            (indices - np.repeat(overlap_offsets[:-1], np.diff(overlap_offsets))) % 2
            == 0
        ]
        seq_ids = seq_offsets.searchsorted(candidates, "right")
        merged_symbols = self._products[links[candidates]]
        non_final = np.flatnonzero(seq_ids[:-1] == seq_ids[1:])
        positions = candidates[non_final]
        new_symbols = merged_symbols[non_final]
        prev_symbols = np.where(
            candidates[non_final - 1] == positions - 2,
            merged_symbols[non_final - 1],
            symbols[positions - 1],
        )
        new_links = self._links(prev_symbols, new_symbols), self._links(
            new_symbols, symbols[positions + 2]
        )
        preempts_next = (
            self._ranks[np.array(new_links)].min(axis=0)
            <= self._ranks[links[positions]]
        )
        deferred_seq_ids = np.zeros_like(seq_ids)
        deferred_seq_ids[non_final[preempts_next] + 1] = seq_ids[
            non_final[preempts_next]
        ]
        return candidates[np.maximum.accumulate(deferred_seq_ids) < seq_ids]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, including duplicates.

    Counts exclude BOS and EOS tokens and match the SentencePiece library for texts of any length.
    A null or empty text has no tokens, and special token names are treated as ordinary text.
    """
    model = PieceModel(model_path)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, COUNTING_BATCH_BYTES):
            token_counts = pa.array(model.count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", token_counts)

    docs_with_size = select_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return docs_with_size.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )

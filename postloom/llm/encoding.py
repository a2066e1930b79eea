"""Encode text to token ids with the `tokenizers` library, tokenizing each distinct word once."""

import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postloom.llm.arrays import (
    lengths_to_offsets,
    split_at_boundaries,
    bytes_isin,
    text_bytes,
)

# Size limit of each worker's word-to-ids cache. There is no eviction: frequent words appear early.
MEMORY_BYTES = 16 << 20
# The UTF-8 lead bytes of all whitespace characters.
WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
PUNCTUATION = b".,:;!?"
# The Latin-1 letters. A run of them, with an optional leading space, is a single pre-token.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
PROBE_TEXT = (
    f"It's a  test,\n\nof 12 345 words .\n{LETTERS} \u00a0 x\t y \n z of the end... "
)
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


class Encoder:
    """Encodes texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does.

    Texts are split at boundaries that no token of a word-splitting tokenizer can span: before the
    last space or newline preceding a word, after that newline, and between a letter and
    punctuation. If splitting changes the encoding of a probe text, texts are encoded whole instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._spelling = {
            ord(character): self._spell(character) for character in f" {LETTERS}"
        }
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], TOKEN_IDS_TYPE)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace before a special token is treated as trailing, so it must not be split.
        self._no_word_leads = WHITE_SPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        probe = pa.array([PROBE_TEXT, *(f"a\n\n{token} b" for token in added_tokens)])
        self.splits_words = self._by_words(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by `eos_id`, as a ragged array (ids, offsets)."""
        id_lists = (
            self._by_words(texts)
            if self.splits_words
            else self._whole(texts.fill_null(""))
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        is_word_start = bytes_isin(data, b" \n")
        is_word_start[offsets[offsets > 0] - 1] = False
        is_word_start[:-1] &= ~bytes_isin(data, self._no_word_leads)[1:]
        is_word_start[1:] |= (is_word_start & (data == ord("\n")))[:-1]
        is_word_start[1:] |= (
            bytes_isin(data, ascii_letters.encode())[:-1]
            & bytes_isin(data, PUNCTUATION)[1:]
        )
        words = split_at_boundaries(data, offsets, is_word_start)
        id_lists = self._recall(words.vocabulary).take(words.codes)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(words.bounds), id_lists.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using the cache where possible."""
        hits = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).cast(pa.string())
        is_pretoken = np.asarray(
            pc.match_substring_regex(new_words, f"^ ?[{LETTERS}]+$")
        )
        ordered_misses = np.concatenate([misses[is_pretoken], misses[~is_pretoken]])
        cache_indices[ordered_misses] = len(self._known_words) + np.arange(
            len(ordered_misses)
        )
        new_ids = [
            self._plain(new_words.filter(is_pretoken)),
            self._whole(new_words.filter(~is_pretoken)),
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= MEMORY_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(ordered_misses)]
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def _plain(self, words: pa.Array) -> pa.ListArray:
        """Encode single pre-tokens directly with the tokenizer's model, which is 3x as fast."""
        tokenize = self._tokenizer.model.tokenize
        normalized = (word.translate(self._spelling) for word in np.asarray(words))
        lengths, ids = [], []
        for tokens in map(tokenize, normalized):
            lengths.append(len(tokens))
            ids += [token.id for token in tokens]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, np.int32)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize a text into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(
                pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)
            )
        return text


class SharedEncoder:
    """Broadcasts a tokenizer file so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """See `Encoder.encode`. Each worker caches its encoder in the broadcast across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # A task has one core; the library's own threads would compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, eos_id)

"""Language identification by Ziv-Merhav cross-parsing.

A text is greedily parsed into the longest phrases that occur in a language's sample. Encoding a
reference to a phrase costs log2(sample length) bits, so the phrase count times that cost estimates
the cross-entropy. The language with the lowest cost is predicted. See Ziv and Merhav, "A Measure of
Relative Entropy Between Individual Sequences with Application to Universal Classification" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from postloom.llm.arrays import (
    bytes_isin,
    offsets_to_row_indices,
    stretches,
    rebatch_by_text_size,
    text_bytes,
    iter_text_slices,
    translate_bytes,
)
from postloom.llm.corpus import text_or_empty
from postloom.llm.suffix_automaton import CrossParser, Lanes, automaton_edges
from postloom.operators.partitioning import repartition_by_keys

UNDETERMINED = "und"
LETTER = r"\p{L}"
SAMPLE_PASSAGE_BYTES = 256
PARSING_BATCH_BYTES = 8 << 20
UNKNOWN_BYTE_BITS = 24
# Saving this many bits (about one phrase) multiplies a language's odds by e.
BITS_PER_LOG_ODDS = 16
# Maps non-letter ASCII characters to spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)

SAMPLE_SCHEMA = pa.schema(
    {"lang": pa.string(), "draw": pa.binary(), "passage": pa.binary()}
)
AUTOMATON_SCHEMA = pa.schema(
    {"lang": pa.string(), "sample_bytes": pa.int64(), "edges": pa.binary()}
)
PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "mean_match": pa.float64()}
)


class LanguageModel:
    """Language classifier with one suffix automaton per language in `labelled_df` (`text`, `lang`).

    Each automaton is built from the `sample_passages` distinct 256-byte passages with the smallest
    hashes, so the sample is independent of duplicates and partitioning. Rows with a null language
    or no letters are ignored. The broadcast size is bounded: an automaton takes at most 36 bytes
    per sample byte, and more than `max_languages` labels raise a ValueError.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        sample_passages: int = 192,
        max_languages: int = 256,
    ):
        automata = (
            _build_automata(labelled_df, sample_passages)
            .limit(max_languages + 1)
            .collect()
        )
        if len(automata) > max_languages:
            raise ValueError(
                f"there are more than {max_languages} languages; raise max_languages"
            )
        self.languages = sorted(row.lang for row in automata)
        self._shared = labelled_df.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, automata))
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `mean_match` (mean phrase length in bytes).

        The score, from 0 to 1, is a softmax over all languages and a raw-bytes baseline, so it is
        low for ties and unknown scripts. Ties resolve to the first language by name. The result is
        `und` with a score of 0 if the text is null or has no letters, or if the model has no
        languages. Texts are never truncated.
        """
        broadcast_automata = self._shared

        @F.arrow_udf(from_arrow_schema(PREDICTION_SCHEMA))
        def identify(texts: pa.Array) -> pa.Array:
            chunks = iter_text_slices(texts, PARSING_BATCH_BYTES)
            return pa.concat_arrays(
                [
                    _predict_languages(broadcast_automata.value, texts[chunk])
                    for chunk in chunks
                ]
            )

        return identify(text)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows identified as one of the model's languages with at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(LETTER))
    return docs.where(model.predict(text_or_empty())["score"] >= min_score)


def _build_automata(labelled_df: DataFrame, passages: int) -> DataFrame:
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    hash_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "passage")
    )
    sample_df = (
        valid_df.mapInArrow(
            partial(_sample_passages, passages), from_arrow_schema(SAMPLE_SCHEMA)
        )
        .distinct()
        .withColumn("place", hash_rank)
        .where(F.col("place") <= passages)
    )
    return (
        repartition_by_keys(sample_df, "lang")
        .groupBy("lang")
        .applyInArrow(_build_automaton, from_arrow_schema(AUTOMATON_SCHEMA))
    )


def _sample_passages(
    passages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's bottom-k sample: the passages with the smallest hashes per language."""
    samples: dict[str, set[bytes]] = defaultdict(set)
    for batch in rebatch_by_text_size(batches):
        batch = batch.filter(pc.match_substring_regex(batch["text"], LETTER))
        data, offsets = _normalize_texts(batch["text"])
        starts, lengths, passage_offsets = stretches(offsets, SAMPLE_PASSAGE_BYTES)
        buffer = data.tobytes()
        languages = np.asarray(batch["lang"])[offsets_to_row_indices(passage_offsets)]
        for language, start, end in zip(
            languages, starts.tolist(), (starts + lengths).tolist()
        ):
            samples[language].add(buffer[start:end])
        for language, sample in samples.items():
            samples[language] = set(heapq.nsmallest(passages, sample, xxh3_64_digest))
    for language, sample in samples.items():
        columns = [
            [language] * len(sample),
            list(map(xxh3_64_digest, sample)),
            list(sample),
        ]
        yield pa.record_batch(columns, SAMPLE_SCHEMA)


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample = b" " + b" ".join(passages.sort_by("place")["passage"].to_pylist())
    edges = automaton_edges(sample).tobytes()
    return pa.table(
        [passages["lang"][:1], [len(sample)], [edges]], schema=AUTOMATON_SCHEMA
    )


def _predict_languages(
    automata: list[tuple[str, int, bytes]], texts: pa.Array
) -> pa.StructArray:
    data, offsets = _normalize_texts(texts)
    lanes = Lanes(data, offsets)
    # The last row is the `und` fallback, used only if there are no languages or no letters.
    bit_costs = np.full((len(automata) + 1, len(texts)), np.inf)
    phrase_counts = bit_costs.copy()
    for lang_idx, (_, sample_bytes, edges) in enumerate(automata):
        parser = CrossParser(np.frombuffer(edges, np.int32).reshape(-1, 3))
        phrase_counts[lang_idx] = parser.phrases(lanes)
        unknown_counts = np.diff(
            np.flatnonzero(~bytes_isin(data, parser.alphabet)).searchsorted(offsets)
        )
        bit_costs[lang_idx] = (phrase_counts[lang_idx] - unknown_counts) * np.log2(
            sample_bytes
        ) + unknown_counts * UNKNOWN_BYTE_BITS
    has_letter = np.asarray(pc.match_substring_regex(texts, LETTER).fill_null(False))
    best_indices = np.where(
        has_letter, bit_costs.argmin(axis=0), len(automata)
    ), np.arange(len(texts))
    log_odds = -np.vstack([bit_costs, 8 * np.diff(offsets)]) / BITS_PER_LOG_ODDS
    scores = np.exp(log_odds[best_indices] - np.logaddexp.reduce(log_odds))
    labels = pa.array([*(language for language, *_ in automata), UNDETERMINED])
    columns = [
        labels.take(best_indices[0]),
        scores,
        np.diff(offsets) / phrase_counts[best_indices],
    ]
    return pa.record_batch(columns, PREDICTION_SCHEMA).to_struct_array()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, collapse runs of ASCII non-letters to one space and strip leading spaces."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = translate_bytes(data, BYTE_NORMALIZATION_TABLE)
    is_space = data == ord(" ")
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    is_extra_space = is_space & follows_space[:-1]
    return data[~is_extra_space], offsets - np.flatnonzero(is_extra_space).searchsorted(
        offsets
    )

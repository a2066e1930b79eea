"""A positional inverted index over the words of a corpus, with phrase and proximity search.

The index is stored as a table. Documents are indexed in segments of a few megabytes, with one
posting list per term and segment, so the segment size bounds the list length even for frequent
terms. Phrases are matched within a segment, so only the posting lists of query terms are shuffled.
Each phrase is routed only to the segments that contain its rarest term.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    merge_spans,
    offsets_to_row_indices,
    chunk_by_weight,
    concat_ranges,
    run_offsets,
    split_words,
    rebatch_by_text_size,
    text_bytes,
)
from postloom.llm.corpus import (
    ascii_lower,
    task_id_offset,
    select_keyed_texts,
    workspace,
)
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import repartition_by_keys
from postloom.operators.sieve import bloom_lookup_join
from postloom.storage import materialize

# Words are delimited by non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 8 << 20
CANDIDATES_PER_BATCH = 1 << 20
POSITION_BITS = 32

# Each row holds either a term's delta-encoded positions or the metadata of a segment's document.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "gaps": pa.binary(),
        "document": pa.int64(),
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_words": pa.int64(),
    }
)
PASSAGES_SCHEMA = pa.schema(
    {
        "document": pa.int64(),
        "doc_id": pa.int64(),
        "query": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def extract_terms(text: Column) -> Column:
    """Tokenize `text` into terms using the same normalization as the index."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def build_index(docs: DataFrame) -> DataFrame:
    """Build a positional index of every word in `docs`. Write it to a table before searching."""
    return select_keyed_texts(docs).mapInArrow(
        _index_segments, from_arrow_schema(INDEX_SCHEMA)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return `document` (a surrogate key), `doc_id`, `digest` and `n_words` per indexed row."""
    return index.where("document IS NOT NULL").select(
        "document", "doc_id", "digest", "n_words"
    )


def find_passages(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search the index for `phrases`, each a `query` name with a non-empty array of `terms`.

    A match contains the terms in order, with at most `slop` other words between them in total.
    Overlapping or adjacent matches of one query may be merged into one passage. Returns `document`,
    `doc_id`, `query`, and the word positions `start` and `end` (exclusive). Any number of phrases
    is supported: they stay in a DataFrame and require no additional index scans.
    """
    with workspace(index.sparkSession) as store:
        phrases = store(
            phrases.selectExpr("query", "terms", "monotonically_increasing_id() AS id")
        )
        phrase_terms = phrases.select(
            "id", F.explode(F.array_distinct("terms")).alias("term")
        )
        # Include a null term so that the document metadata rows are always selected.
        lookup_terms = store(
            phrase_terms.selectExpr("explode(array(term, NULL)) AS term").distinct()
        )
        filtered_index = store(
            bloom_lookup_join(
                index.drop("digest"), lookup_terms, ["term"], "left_semi", "segment"
            )
        )

        term_rows = filtered_index.dropna(subset="term")
        posting_sizes = store(
            term_rows.groupBy("term").agg(F.sum(F.length("gaps")).alias("size"))
        )
        rarest_terms = (
            lookup_join(phrase_terms, posting_sizes, ["term"], salt_by="id")
            .groupBy("id")
            .agg(F.min(F.struct("size", "term"))["term"].alias("term"))
        )
        keyed_phrases = store(phrases.join(rarest_terms, "id"))
        routed_phrases = lookup_join(
            term_rows.select("segment", "term"),
            keyed_phrases,
            ["term"],
            "inner",
            "segment",
        )
        cogroup_inputs = filtered_index, routed_phrases.select(
            "segment", "query", "terms"
        ).toDF("segment", "query", "terms")
        left, right = (
            repartition_by_keys(df, "segment").groupBy("segment")
            for df in cogroup_inputs
        )
        return materialize(
            left.cogroup(right).applyInArrow(
                lambda segment, segment_phrases: _search_segment(
                    segment, segment_phrases, slop
                ),
                from_arrow_schema(PASSAGES_SCHEMA),
            )
        )


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build index segments, each keyed by its first `document`, with segment-wide word positions."""
    segment_id = task_id_offset()
    for batch in rebatch_by_text_size(batches, SEGMENT_BYTES):
        words = split_words(batch["text"], SEPARATORS)
        keys = np.sort(
            words.codes.astype(np.int64) << POSITION_BITS | np.arange(len(words.codes))
        )
        list_offsets = run_offsets(keys >> POSITION_BITS)
        positions = keys.astype("<u4")
        gaps = positions - np.roll(positions, 1)
        gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
        terms = words.vocabulary.cast(pa.string())
        yield _index_rows(segment_id, term=terms, gaps=binary_array(gaps, list_offsets))
        yield _index_rows(
            segment_id,
            document=segment_id + np.arange(len(batch)),
            doc_id=batch["doc_id"],
            digest=batch["digest"],
            n_words=np.diff(words.bounds),
        )
        segment_id += len(batch)


def _index_rows(segment_id: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    num_rows = max(map(len, columns.values()))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in INDEX_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(num_rows, segment_id)},
        schema=INDEX_SCHEMA,
    )


class _Postings:
    """A subset of a segment's posting lists, decoded into a sorted array of (list id, position)."""

    def __init__(self, gaps: pa.ChunkedArray):
        data, byte_offsets = text_bytes(gaps)
        self.bounds = byte_offsets // 4
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        list_ids = offsets_to_row_indices(self.bounds)
        self.positions = prefix_sums[1:] - prefix_sums[self.bounds[list_ids]]
        self._keys = np.append(
            list_ids << POSITION_BITS | self.positions, np.iinfo(np.int64).max
        )

    def successor(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position >= the given one, or a value past the segment's end."""
        base = list_ids << POSITION_BITS
        return self._keys[self._keys.searchsorted(base + positions)] - base


def _search_segment(segment: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    documents = segment.filter(pc.is_null(segment["term"])).sort_by("document")
    term_rows = segment.filter(pc.is_valid(segment["term"]))
    if not len(phrases):
        return PASSAGES_SCHEMA.empty_table()
    list_ids = pc.index_in(
        pc.list_flatten(phrases["terms"]), term_rows["term"]
    ).fill_null(-1)
    phrase_offsets = lengths_to_offsets(
        pc.list_value_length(phrases["terms"]).to_numpy()
    )
    queries = (
        phrases["query"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
    matches = _match_phrases(
        _Postings(term_rows["gaps"]),
        list_ids.to_numpy().astype(np.int64),
        phrase_offsets,
        slop,
    )
    # Map all spans onto one axis, with a separate range per query and one position of padding
    # between documents, so that spans never merge across queries or documents.
    starts = ends = np.empty(0, np.int64)
    for phrase_idx, start, end in matches:
        doc_idx = doc_offsets.searchsorted(start, side="right") - 1
        within_doc = end <= doc_offsets[doc_idx + 1]
        shift = (
            queries.indices.to_numpy()[phrase_idx].astype(np.int64) << POSITION_BITS
        ) + doc_idx
        starts, ends = merge_spans(
            np.append(starts, (start + shift)[within_doc]),
            np.append(ends, (end + shift)[within_doc]),
        )
    query_idx, padded_starts = np.divmod(starts, 1 << POSITION_BITS)
    padded_doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    doc_idx = padded_doc_offsets.searchsorted(padded_starts, side="right") - 1
    start = padded_starts - padded_doc_offsets[doc_idx]
    matched_docs = documents.take(doc_idx)
    columns = [
        matched_docs["document"],
        matched_docs["doc_id"],
        queries.dictionary.take(query_idx),
        start,
    ]
    return pa.table([*columns, start + ends - starts], schema=PASSAGES_SCHEMA)


def _match_phrases(
    postings: _Postings, list_ids: np.ndarray, phrase_offsets: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (phrase index, start, end) arrays.

    Phrases are given as a ragged array of posting list ids, with -1 for terms not in the segment.
    """
    frequency = np.append(np.diff(postings.bounds), 0)[list_ids]
    lengths = np.diff(phrase_offsets)
    term_to_phrase = offsets_to_row_indices(phrase_offsets)
    offset_in_phrase = np.arange(len(list_ids)) - phrase_offsets[term_to_phrase]
    rarest_first = np.lexsort((frequency, term_to_phrase))
    rarest_terms = rarest_first[phrase_offsets[:-1]]
    for low, high in chunk_by_weight(
        frequency[rarest_terms], CANDIDATES_PER_BATCH // (slop + 1) + 1
    ):
        seed_terms = rarest_terms[low:high]
        seed_positions = postings.positions[
            concat_ranges(postings.bounds[list_ids[seed_terms]], frequency[seed_terms])
        ]
        seed_terms = np.repeat(seed_terms, frequency[seed_terms])
        start = np.subtract.outer(
            seed_positions - offset_in_phrase[seed_terms], np.arange(slop + 1)
        ).ravel()
        phrase_idx = np.repeat(term_to_phrase[seed_terms], slop + 1)[start >= 0]
        start = start[start >= 0]
        # Intersect with the other posting lists, rarest first, adjusting for each term's offset.
        for rank in range(1, lengths[low:high].max()):
            term_idx = rarest_first[
                phrase_offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            expected_positions = start + offset_in_phrase[term_idx]
            within_slop = (
                postings.successor(list_ids[term_idx], expected_positions)
                <= expected_positions + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        # Terms within the slop may still be out of order, so verify each remaining candidate.
        end = start
        for step in range(lengths[low:high].max()):
            term_idx = phrase_offsets[phrase_idx] + np.minimum(
                step, lengths[phrase_idx] - 1
            )
            last_positions = np.where(
                step < lengths[phrase_idx],
                postings.successor(list_ids[term_idx], end),
                end - 1,
            )
            within_slop = last_positions <= start + (step + slop if step else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = last_positions[within_slop] + 1
        yield phrase_idx, start, end

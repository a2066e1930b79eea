"""Redact personal data and the terms that would let a reader of the corpus infer it.

Detectors find the protected entities. The information content of an entity c is
IC(c) = -log p(c) bits, of which a term t discloses PMI(c, t) = log p(c, t) / (p(c) p(t)), with all
probabilities computed over the whole corpus. A term that discloses too large a fraction is replaced
by its first safe generalization, or removed if there is none. See Sánchez and Batet,
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016).
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    EncodedWords,
    offsets_to_row_indices,
    chunk_by_weight,
    concat_ranges,
    run_offsets,
    split_words,
    rebatch_by_text_size,
)
from postloom.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_texts,
    workspace,
)
from postloom.llm.detectors import (
    PII_DETECTORS,
    TERM_CHARACTER,
    Detector,
    Mention,
    find_mentions,
)
from postloom.llm.tallies import combine_counts
from postloom.operators.joins import lookup_join
from postloom.operators.sieve import bloom_lookup_join
from postloom.storage import materialize, observe_totals

TERM_PATTERN = re.compile(f"{TERM_CHARACTER}+")
SEPARATORS = bytes(byte for byte in range(0x80) if not TERM_PATTERN.match(chr(byte)))
LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
GENERALIZED, REMOVED = "generalized", "removed"
MENTIONS_AT_A_TIME = 10_000

TERM_COUNTS_SCHEMA = pa.schema(
    {"entity": pa.string(), "term": pa.string(), "documents": pa.int64()}
)
FORMS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.binary(), "forms": pa.list_(pa.string())}
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
SANITIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(SPAN_TYPE), "text": pa.string()}
)


@dataclass(frozen=True)
class SanitizationPolicy:
    """Configuration for which entities to protect and how much a term may disclose about them.

    A term co-occurs with an entity if it is within `window` terms of a mention. It is revealing if
    they co-occur in at least `min_support` documents and it discloses more than `max_disclosure` of
    the entity's information content. Its generalizations are the `taxonomy` entries for the
    lowercased term, most specific first, then the term truncated to each length in `prefixes` with
    a trailing `*`.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.8
    min_support: int = 2
    window: int = 10
    taxonomy: Mapping[str, Sequence[str]] = field(default_factory=dict)
    prefixes: Sequence[int] = (3, 1)

    def forms(self, term: str) -> list[str]:
        """Return the term followed by its generalizations, from most to least specific."""
        prefix_forms = [
            term[:length] + "*" for length in self.prefixes if length < len(term)
        ]
        return [term, *self.taxonomy.get(term, ()), *prefix_forms]


def find_revealing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each revealing `term` or generalization with its highest `disclosure` and that `entity`.

    Counts cover the full text of every row, including duplicate rows. A generalization occurs
    wherever any of its terms does. Text inside mentions is not counted as terms, and an entity
    mentioned in every row has no information to disclose. Ties are broken by higher `support`, then
    by the entity that sorts last. The result contains the entities, so treat it as sensitive data.
    """
    with workspace(docs.sparkSession) as store:
        partial_counts = select_texts(docs).mapInArrow(
            partial(_count_cooccurrences, policy), from_arrow_schema(TERM_COUNTS_SCHEMA)
        )
        counts, observation = observe_totals(
            partial_counts.groupBy("entity", "term").agg(
                F.sum("documents").alias("support")
            ),
            documents=F.max("support"),
        )
        counts = store(counts.where(F.col("support") >= policy.min_support))
        entity_counts = counts.where("term IS NULL").selectExpr(
            "entity", "support AS with_entity"
        )
        term_counts = counts.where("entity IS NULL").selectExpr(
            "term", "support AS with_term"
        )
        pair_counts = lookup_join(
            counts.dropna(), entity_counts, ["entity"], "inner", salt_by="term"
        )
        information_content = f"log2({observation.get['documents'] or 0} / with_entity)"
        disclosure = f"1 + try_divide(log2(support / with_term), {information_content})"
        return materialize(
            lookup_join(
                store(pair_counts), term_counts, ["term"], "inner", salt_by="entity"
            )
            .withColumn("disclosure", F.expr(disclosure))
            .where(F.col("disclosure") > policy.max_disclosure)
            .groupBy("term")
            .agg(F.max(F.struct("disclosure", "support", "entity")).alias("worst"))
            .select("term", "worst.*")
        )


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    revealing: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, the redacted `spans` and the sanitized `text` per row, including duplicates.

    In a text that mentions a protected entity, each mention is replaced by `[<kind>]`, and every
    occurrence of a revealing term is generalized or removed. Other texts are unchanged, except that
    null becomes the empty string. Span offsets are in code points. Spans are ordered by kind, then
    by start: first the detectors' kinds, which may overlap, then `generalized` and `removed`. Texts
    may have any length. By default the `revealing` terms are learned from `docs`.
    """
    if revealing is None:
        revealing = find_revealing_terms(docs, policy)
    keyed_docs = select_keyed_texts(docs)
    with workspace(docs.sparkSession):
        forms = keyed_docs.mapInArrow(
            partial(_list_forms, policy), from_arrow_schema(FORMS_SCHEMA)
        )
        forms = forms.select(*DOCUMENT_KEY, F.explode("forms").alias("term"))
        matches = bloom_lookup_join(
            forms, revealing.select("term"), ["term"], "inner", "doc_id"
        )
        unsafe_forms = materialize(
            matches.groupBy(DOCUMENT_KEY).agg(F.collect_set("term").alias("unsafe"))
        )
    annotated_docs = bloom_lookup_join(
        keyed_docs, unsafe_forms, DOCUMENT_KEY, "left"
    ).drop("digest")
    return annotated_docs.mapInArrow(
        partial(_sanitize_batches, policy), from_arrow_schema(SANITIZED_SCHEMA)
    )


def _gaps_between_mentions(
    mentions: Sequence[Mention], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the possibly empty span before each mention, in start order, then the trailing span."""
    end = 0
    for mention in _sort_spans(mentions):
        yield end, max(end, mention.start)
        end = max(end, mention.end)
    yield end, length


def _sort_spans[T: tuple](spans: Sequence[T]) -> list[T]:
    return sorted(spans, key=lambda span: (span[1], -span[2]))


def _count_cooccurrences(
    policy: SanitizationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = (
        t
        for batch in rebatch_by_text_size(batches)
        for t in _count_batch_cooccurrences(policy, batch["text"])
    )
    return combine_counts(counts, ["entity", "term"])


def _count_batch_cooccurrences(
    policy: SanitizationPolicy, texts: pa.Array
) -> Iterator[pa.Table]:
    """Yield document counts: in total, per form, per entity and per co-occurring entity-form pair."""
    mentions_by_row = find_mentions(texts, policy.detectors)
    segments = []
    first_segments = []
    next_segments = {}
    for text_idx, (row, mentions) in enumerate(mentions_by_row.items()):
        text = texts[row].as_py()
        first_segments.append(len(segments))
        for segment_idx, mention in enumerate(
            _sort_spans(mentions), start=len(segments) + 1
        ):
            next_segments.setdefault((text_idx, mention.entity), []).append(segment_idx)
        segments += [
            text[start:end]
            for start, end in _gaps_between_mentions(mentions, len(text))
        ]
    unmatched_texts = texts.filter(~_indices_to_mask(mentions_by_row, len(texts)))
    words = split_words(
        pa.concat_arrays([pa.array(segments, texts.type), unmatched_texts]), SEPARATORS
    )
    bounds = np.append(words.bounds[first_segments], words.bounds[len(segments) :])
    forms = _expand_term_forms(policy, words.vocabulary)

    def build_counts_table(
        entities: pa.Array | None, codes: np.ndarray | None, counts: np.ndarray
    ) -> pa.Table:
        nulls = pa.nulls(len(counts), pa.string())
        terms = nulls if codes is None else forms.vocabulary.take(codes)
        return pa.table(
            [nulls if entities is None else entities, terms, counts],
            schema=TERM_COUNTS_SCHEMA,
        )

    yield build_counts_table(None, None, np.array([len(texts)]))
    doc_frequencies = np.bincount(
        _distinct_forms(forms, offsets_to_row_indices(bounds), words.codes)[1]
    )
    yield build_counts_table(None, np.arange(len(doc_frequencies)), doc_frequencies)

    entities = pa.array([entity for _, entity in next_segments], pa.string())
    yield build_counts_table(entities, None, np.ones(len(entities), np.int64))
    text_indices = np.array([text_idx for text_idx, _ in next_segments], np.int64)
    segment_lists = list(next_segments.values())
    for low, high in chunk_by_weight(
        np.array(list(map(len, segment_lists))), MENTIONS_AT_A_TIME
    ):
        entity_idx = np.repeat(
            np.arange(low, high), list(map(len, segment_lists[low:high]))
        )
        positions = words.bounds[np.concatenate(segment_lists[low:high])]
        starts = np.maximum(positions - policy.window, bounds[text_indices[entity_idx]])
        lengths = (
            np.minimum(positions + policy.window, bounds[text_indices[entity_idx] + 1])
            - starts
        )
        context_codes = words.codes[concat_ranges(starts, lengths)]
        pair_entity_idx, codes = _distinct_forms(
            forms, np.repeat(entity_idx, lengths), context_codes
        )
        yield build_counts_table(
            entities.take(pair_entity_idx), codes, np.ones(len(codes), np.int64)
        )


def _expand_term_forms(
    policy: SanitizationPolicy, vocabulary: pa.Array
) -> EncodedWords:
    """Return a ragged array of the forms of each term."""
    form_lists = pa.array(
        map(policy.forms, vocabulary.cast(pa.string()).to_pylist()),
        FORMS_SCHEMA[2].type,
    )
    forms = form_lists.flatten().dictionary_encode()
    return EncodedWords(
        forms.dictionary, forms.indices.to_numpy(), form_lists.offsets.to_numpy()
    )


def _distinct_forms(
    forms: EncodedWords, group_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand (group id, term) pairs into distinct (group id, form) pairs."""

    def deduplicate_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = np.sort(high << 32 | low)
        return np.divmod(keys[run_offsets(keys)[:-1]], 1 << 32)

    group_ids, terms = deduplicate_pairs(group_ids, terms)
    lengths = np.diff(forms.bounds)[terms]
    return deduplicate_pairs(
        np.repeat(group_ids, lengths),
        forms.codes[concat_ranges(forms.bounds[terms], lengths)],
    )


def _terms_outside_mentions(
    text: str, mentions: Sequence[Mention]
) -> Iterator[re.Match]:
    lowered = text.translate(LOWER_CASE)
    return (
        term
        for gap in _gaps_between_mentions(mentions, len(text))
        for term in TERM_PATTERN.finditer(lowered, *gap)
    )


def _list_forms(
    policy: SanitizationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct forms of all terms in each text that mentions an entity."""
    for batch in rebatch_by_text_size(batches):
        mentions_by_row = find_mentions(batch["text"], policy.detectors)
        form_lists = []
        for row, mentions in mentions_by_row.items():
            terms = {
                term[0]
                for term in _terms_outside_mentions(
                    batch["text"][row].as_py(), mentions
                )
            }
            form_lists.append(
                list({form for term in terms for form in policy.forms(term)})
            )
        keys = batch.select(DOCUMENT_KEY).take(
            pa.array(list(mentions_by_row), pa.int64())
        )
        yield pa.record_batch([*keys.columns, form_lists], FORMS_SCHEMA)


def _sanitize_batches(
    policy: SanitizationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        mentions_by_row = dict(
            sorted(find_mentions(batch["text"], policy.detectors).items())
        )
        spans, redacted = [[]] * len(batch), []
        for row, mentions in mentions_by_row.items():
            text = batch["text"][row].as_py()
            unsafe_forms = set(batch["unsafe"][row].as_py() or ())
            spans[row] = [(*mention[:3], f"[{mention.kind}]") for mention in mentions]
            if unsafe_forms:
                spans[row] += sorted(
                    _term_spans(
                        policy, _terms_outside_mentions(text, mentions), unsafe_forms
                    )
                )
            redacted.append(_replace_spans(text, spans[row]))
        redacted = pa.array(redacted, batch["text"].type)
        sanitized = pc.replace_with_mask(
            batch["text"], _indices_to_mask(mentions_by_row, len(batch)), redacted
        )
        yield pa.record_batch([batch["doc_id"], spans, sanitized], SANITIZED_SCHEMA)


def _term_spans(
    policy: SanitizationPolicy, terms: Iterator[re.Match], unsafe_forms: set[str]
) -> Iterator[tuple]:
    for term in terms:
        if term[0] in unsafe_forms:
            safe_form = next(
                (form for form in policy.forms(term[0]) if form not in unsafe_forms), ""
            )
            yield GENERALIZED if safe_form else REMOVED, *term.span(), safe_form


def _replace_spans(text: str, spans: Sequence[tuple]) -> str:
    """Replace spans, merging overlaps and using the replacement of the earliest, then longest, span."""
    parts, cursor = [], 0
    for _, start, end, replacement in _sort_spans(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _indices_to_mask(indices: Mapping[int, object], rows: int) -> np.ndarray:
    return np.isin(np.arange(rows), list(indices))

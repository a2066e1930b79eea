"""Test PII and revealing-term detection against reference implementations. All PII is synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm import sanitization
from postloom.llm.arrays import BATCH_BYTES
from postloom.llm.detectors import PII_DETECTORS, find_mentions, build_term_detector
from postloom.llm.queries import personal_data_spans
from postloom.llm.sanitization import SanitizationPolicy, find_revealing_terms, sanitize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"
PHONE = "+1 (555) 010-0199"
EMAIL = "jq@example.org"
FRAGMENTS = [
    *"a.@-_+ ()0🦩٣",
    "1.",
    "255",
    "256",
    "00",
    "x.y",
    "1.2.3.4",
    CARD,
    PHONE,
    EMAIL,
]
BACKGROUND_DOCUMENTS = [
    (n, f"{generate_text(n, 30)} or write to a zealous friend in town")
    for n in range(100, 300)
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(digits[::2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def scan_with_regex(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def compute_expected_disclosures(
    rows: list[tuple], policy: SanitizationPolicy
) -> tuple[dict[str, float], list[list[tuple]]]:
    """Return the maximum disclosure score per revealing term form, and all spans per row."""
    entity_counts = Counter()
    form_counts = Counter()
    pair_counts = Counter()
    parsed = []
    for text in (text or "" for _, text in rows):
        spans, masked, pairs = (
            scan_with_regex(text),
            text.encode().lower().decode(),
            set(),
        )
        for _, start, end in spans:
            masked = masked[:start] + " " * (end - start) + masked[end:]
        terms = list(re.finditer(r"[a-z0-9\x80-\U0010ffff]+", masked))
        for kind, start, end in spans:
            position = sum(term.start() < start for term in terms)
            context = terms[max(position - policy.window, 0) : position + policy.window]
            pairs |= {
                ((kind, text[start:end]), f)
                for term in context
                for f in policy.forms(term[0])
            }
        entity_counts.update({(kind, text[start:end]) for kind, start, end in spans})
        form_counts.update(
            {form for term in {t[0] for t in terms} for form in policy.forms(term)}
        )
        pair_counts.update(pairs)
        parsed.append((spans, terms if spans else []))

    disclosures = {}
    for (entity, form), pair_count in pair_counts.items():
        self_information = math.log2(len(rows) / entity_counts[entity])
        pmi = math.log2(
            pair_count * len(rows) / (entity_counts[entity] * form_counts[form])
        )
        if (
            pair_count >= policy.min_support
            and pmi > policy.max_disclosure * self_information
        ):
            disclosures[form] = max(disclosures.get(form, 0), pmi / self_information)

    def to_redaction_span(term: re.Match) -> tuple:
        all_forms_unsafe = disclosures.keys() >= set(policy.forms(term[0]))
        return "removed" if all_forms_unsafe else "generalized", *term.span()

    return disclosures, [
        s + sorted(to_redaction_span(t) for t in terms if t[0] in disclosures)
        for s, terms in parsed
    ]


def generate_pii_documents(count: int) -> list[tuple]:
    rng, rows = random.Random(count), []
    pii_snippets = [
        f"Ødegård {EMAIL}",
        f"{PHONE} Quux",
        f"{CARD} thx",
        "10.0.0.1 thed",
        "+10.0.0.123456",
    ]
    for n in range(count):
        words = generate_text(n, rng.randint(0, 60)).split() + rng.choices(
            pii_snippets, k=n % 7 // 5 * 2
        )
        rows.append(
            (n, " ".join(rng.sample(words, len(words))) + " quux" * (n % 90 == 0))
        )
    return (
        rows
        + EDGE_CASE_DOCUMENTS
        + [(None, f"ØDEGåRD, {EMAIL}")] * 2
        + [(5, "+1.22.33.144")]
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_detectors_match_reference_regexes(text):
    mentions = find_mentions(pa.array([text]), PII_DETECTORS).get(0, [])
    assert [mention[:3] for mention in mentions] == scan_with_regex(text)


def test_detectors_scan_long_runs_in_linear_time():
    runs = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 10**6,
        "+1" + "(" * 10**6,
        "1.2.3." + "0" * 10**6,
    ]
    start = time.process_time()
    mentions = find_mentions(
        pa.array([f"{run} @ 1.2.3.4" for run in runs]), PII_DETECTORS
    )
    assert [len(mentions[row]) for row in range(5)] == [1, 1, 1, 1, 2]
    assert time.process_time() - start < 20


def test_personal_data_spans_matches_reference_on_edge_cases_and_long_rows(
    spark, tmp_path
):
    oversized_text = (generate_text(1, 1000) + " ") * (
        BATCH_BYTES // 6000
    ) + f"🦩 {PHONE} quux"
    rows = [*generate_pii_documents(300), (7, oversized_text)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = Counter()
    for (doc_id, _), spans in zip(
        rows, compute_expected_disclosures(rows, SanitizationPolicy())[1]
    ):
        kind_counts, serialized_spans = Counter(kind for kind, *_ in spans), [
            ":".join(map(str, s)) for s in spans
        ]
        pii_counts = [kind_counts[kind] for kind in PATTERNS]
        digest = hashlib.sha256(
            ",".join(serialized_spans[: sum(pii_counts)]).encode()
        ).hexdigest()
        expected[doc_id, *pii_counts, digest, ",".join(serialized_spans)] += 1
    assert to_multiset(personal_data_spans(spark, str(tmp_path))) == expected
    assert all(
        any(kind in row[-1] for row in expected) for kind in ("generalized", "removed")
    )


@pytest.mark.usefixtures("at_scale")
def test_salted_and_prefiltered_joins_preserve_disclosures_and_spans(
    spark, monkeypatch
):
    monkeypatch.setattr(sanitization, "MENTIONS_AT_A_TIME", 3)
    rows = generate_pii_documents(150)
    policy = SanitizationPolicy(max_disclosure=0.45, min_support=3, window=4)
    docs_df, (expected_disclosures, expected_spans) = create_documents_df(
        spark, rows
    ), compute_expected_disclosures(rows, policy)
    revealing_df = find_revealing_terms(docs_df, policy)

    assert dict(revealing_df.select("term", "disclosure").collect()) == pytest.approx(
        expected_disclosures
    )
    sanitized = sanitize(docs_df, policy, revealing_df).collect()
    assert Counter(
        (row.doc_id, *(span[:3] for span in row.spans)) for row in sanitized
    ) == Counter(
        (doc_id, *doc_spans) for (doc_id, _), doc_spans in zip(rows, expected_spans)
    )


def test_generalizes_terms_to_most_specific_safe_form_and_preserves_clean_text(spark):
    texts = [
        f"Write to Zealotti in Tromsø: {email}, or to Xq."
        for email in (EMAIL, EMAIL.upper())
    ]
    distant_term_text = f"{CARD} {'a friend ' * 20}Zealotti"
    rows = [*enumerate(texts * 2), (9, distant_term_text), *BACKGROUND_DOCUMENTS]
    policy = SanitizationPolicy(taxonomy={"tromsø": ["troms", "town"]})

    sanitized = dict(
        sanitize(create_documents_df(spark, rows), policy)
        .select("doc_id", "text")
        .collect()
    )
    assert sanitized[0] == "Write to zea* in town: [email], or to ."
    assert sanitized[9] == f"[card] {'a friend ' * 20}zea*"
    assert sanitized.items() >= set(BACKGROUND_DOCUMENTS)


def test_redacts_custom_terms_and_terms_that_reveal_them(spark):
    rows = [
        (1, "a friend in Blue Fever: zorbex"),
        (2, "zorbex or blue fever"),
        *BACKGROUND_DOCUMENTS,
    ]
    policy = SanitizationPolicy(
        [build_term_detector("illness", ["blue", "blue fever"])], prefixes=[]
    )
    redacted_df = sanitize(create_documents_df(spark, rows), policy).where(
        "size(spans) > 0"
    )
    assert {row.text for row in redacted_df.collect()} == {
        " or [illness]",
        "a friend in [illness]: ",
    }


def test_entity_in_every_row_has_no_revealing_terms_and_overlapping_spans_merge(spark):
    row, _ = sanitize(
        create_documents_df(spark, [(1, "ring +1.22.33.144 now")] * 2)
    ).collect()
    assert [span.kind for span in row.spans] == [
        "ip",
        "phone",
    ] and row.text == "ring [phone] now"


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert to_multiset(sanitize(create_documents_df(spark, rows))) == Counter(
        (doc_id, (), "") for doc_id, _ in rows
    )

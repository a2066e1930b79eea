"""Test the source divergence audit against a dense pure-Python reference. All text is synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm import tallies
from postloom.llm.arrays import BATCH_BYTES
from postloom.llm.divergence import Smoothing, compute_source_divergence
from postloom.llm.galloping import intersect
from postloom.llm.queries import source_divergence_audit
from postloom.llm.sparse_counts import pack_counts, unpack_counts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support.events import recorded
from tests.support.results import configured

SCHEMA = "lang string, source string, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DIVERGENCE_COMPONENTS = ["in_both", "only_here", "only_there", "in_neither"]


def generate_corpus(size: int) -> list[tuple]:
    rng = random.Random(size)
    sources = ["web", "web", "web", "Web", "books", "ü", "🦩", "Ａ", "", None]
    rows = [
        (
            lang,
            rng.choice(sources),
            generate_text(n, rng.randint(0, 60), lang or "dd").title(),
        )
        for n, lang in enumerate(rng.choices(["aa", "bb", "", None], k=size))
    ]
    edge_cases = [("aa", "odd", text) for _, text in EDGE_CASE_DOCUMENTS]
    duplicates = [("aa", source, "th er") for source in ("twin 1", "twin 2")]
    return [
        *rows,
        *edge_cases,
        *duplicates,
        ("aa", "mute", "1 2"),
        ("cc", "a", "rare"),
        ("cc", "b", None),
    ]


def compute_dense_distributions(rows: list[tuple], min_documents: int) -> dict:
    """Return each language's smoothed term distribution and per-source counts and distributions."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.decode()
            for term in TERM_PATTERN.findall((text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(lang: str, term_counts: Counter) -> dict[str, int]:
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    return {
        lang: (
            compute_distribution(lang, sum(sources.values(), Counter())),
            {
                source: (term_counts, compute_distribution(lang, term_counts))
                for source, term_counts in sources.items()
            },
        )
        for lang, sources in counts.items()
    }


def compute_expected_audit(rows: list[tuple]) -> Counter:
    result = Counter()
    for lang, (q, sources) in compute_dense_distributions(rows, 30).items():
        for source, (term_counts, p) in sources.items():
            others = {
                name: distribution
                for name, (_, distribution) in sources.items()
                if name != source
            }
            distances = {
                name: sum(abs(p[t] - other[t]) for t in p)
                for name, other in others.items()
            }
            term_excess = {t: p[t] - q[t] for t in p if term_counts[t] and p[t] > q[t]}
            for part, values, limit in (
                ("pair", distances, None),
                ("term", term_excess, 50),
            ):
                items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                    :limit
                ]
                result.update(
                    (lang, source, part, i, values[i], rank)
                    for rank, i in enumerate(items, 1)
                )
    return result


@settings(max_examples=300)
@given(st.integers(0, 3000), st.integers(0, 3000), st.integers(1, 50), st.randoms())
def test_galloping_intersection_matches_numpy(
    left_size, right_size, sparsity, seed_rng
):
    rng = np.random.default_rng(seed_rng.randrange(2**32))
    left, right = (
        np.unique(rng.integers(0, 100 * sparsity, n)) for n in (left_size, right_size)
    )
    _, *expected = np.intersect1d(left, right, return_indices=True)
    assert all(map(np.array_equal, intersect(left, right), expected))


@settings(max_examples=200)
@given(st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**63 - 1)))
def test_packed_counts_round_trip_in_sorted_order(counts):
    packed = pack_counts(
        *(np.fromiter(values, np.int64) for values in (counts, counts.values()))
    )
    assert list(zip(*unpack_counts(packed))) == sorted(counts.items())


def test_large_vocabulary_packs_to_under_two_bytes_per_term():
    rng = np.random.default_rng(1)
    ids = np.unique(
        rng.integers(0, 8, 100_000) << 33 | rng.integers(0, 500_000, 100_000)
    )
    assert len(pack_counts(ids, rng.zipf(2, len(ids)))) < 2 * len(ids)


def test_audit_matches_dense_reference_on_edge_cases_and_long_texts(spark, tmp_path):
    oversized_text = generate_text(1, 1000) * (BATCH_BYTES // 5000)
    long_rows = [("bb", "books", generate_text(n, 1000, "bb")) for n in range(50)]
    rows = [*generate_corpus(900), *long_rows, ("aa", "books", oversized_text)]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    audit_df = source_divergence_audit(spark, str(tmp_path))
    assert to_multiset(audit_df) == compute_expected_audit(rows)
    assert ("cc", "a", "pair", "b", 0, 1) in to_multiset(audit_df) and audit_df.where(
        "rank = 50"
    ).count()


@pytest.mark.usefixtures("at_scale")
def test_distance_components_sum_across_shards_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(tallies, "HELD_ROWS", 100)
    rows, expected = generate_corpus(120), Counter()
    for lang, (_, sources) in compute_dense_distributions(rows, 3).items():
        for source, (source_counts, p) in sources.items():
            for other, (other_counts, q) in sources.items():
                components = [0] * 4
                for term in p:
                    components[
                        2 * (not source_counts[term]) + (not other_counts[term])
                    ] += abs(p[term] - q[term])
                num_shared = sum(
                    bool(source_counts[term] and other_counts[term]) for term in p
                )
                expected[lang, source, other, *components, num_shared] += (
                    source != other
                )

    pairs_df = compute_source_divergence(
        spark.createDataFrame(rows, SCHEMA), 3, terms_per_shard=9
    ).pairs
    assert (
        to_multiset(
            pairs_df.select(
                "lang", "source", "other", *DIVERGENCE_COMPONENTS, "shared_terms"
            )
        )
        == +expected
    )


def test_smoothing_is_exact_when_products_exceed_int64(spark):
    counts = [0, 9_223_372_037, 7 * 10**15 + 1]
    total = 9 * 10**15 + 7
    vocab_size = 10**8
    expected = [1 + 10**9 * (count + 5) // (total + 5 * vocab_size) for count in counts]
    df = spark.createDataFrame(
        [(c, total, vocab_size) for c in counts], "c long, n long, v long"
    )

    assert [
        share for (share,) in df.select(Smoothing().column(*"cnv")).collect()
    ] == expected
    assert Smoothing().shares(np.array(counts), total, vocab_size).tolist() == expected


@pytest.mark.usefixtures("at_scale")
def test_skewed_source_is_distributed_across_tasks(spark, tmp_path):
    rows = [
        ("aa", "hot" if n % 50 else "cold", generate_text(n, 100)) for n in range(600)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, shuffle_conf), recorded(spark, tmp_path) as log:
        compute_source_divergence(
            spark.createDataFrame(rows, SCHEMA), 1, terms_per_shard=200
        )
    assert log.largest_share(of_at_least=5_000) < 1 / 5


def test_empty_table_returns_empty_results(spark):
    pairs_df, terms_df = compute_source_divergence(spark.createDataFrame([], SCHEMA))
    assert pairs_df.isEmpty() and terms_df.isEmpty()

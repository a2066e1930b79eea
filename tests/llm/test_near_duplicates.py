import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import set_sketch
from postloom.llm.arrays import BATCH_BYTES, lengths_to_offsets
from postloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from postloom.llm.queries import document_duplicates
from postloom.llm.set_sketch import JointEstimate, merge, shingle_sets, sketch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
    min_component_ids,
)


def compute_sketches(*sets):
    elements = np.concatenate([np.array(members, np.uint64) for members in sets])
    return sketch(elements, lengths_to_offsets([len(members) for members in sets]))


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(docs, width, threshold_pct):
    ids = [doc_id for doc_id, _ in docs]
    sets = [extract_shingles(text, width) for _, text in docs]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    )
    return Counter(zip(ids, map(len, sets), min_component_ids(ids, edges)))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(3)}"
    return " ".join(words)


def run_clustering(spark, docs, *args, **kwargs):
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, docs), *args, **kwargs
    )
    return to_multiset(clusters_df.select("doc_id", "n_shingles", "component_id"))


@pytest.mark.parametrize("width", [1, 3, 5, 30])
def test_shingle_sets_are_exact_when_all_hashes_collide(monkeypatch, width):
    monkeypatch.setattr(set_sketch, "xxh3_64_intdigest", lambda word: 0)
    rng = random.Random(width)
    text = generate_text(1, 400)
    texts = [
        None,
        "a",
        "A a",
        "",
        "a " * 50,
        *(apply_random_edits(text, n, rng) for n in range(5)),
        " ",
    ]
    codes, offsets, hashes = shingle_sets(pa.array(texts), width)
    actual = [set(codes[start:end]) for start, end in pairwise(offsets)]
    expected = [extract_shingles(text, width) for text in texts]

    def count_overlaps(sets):
        return [len(left & right) for left, right in product(sets, repeat=2)]

    assert not hashes.any()
    assert list(np.diff(offsets)) == list(map(len, expected))
    assert count_overlaps(actual) == count_overlaps(expected)


def test_shingle_hashes_are_batch_independent():
    texts = [generate_text(1, 50), "two words", generate_text(2, 9_000), ""]
    codes, offsets, hashes = shingle_sets(pa.array(texts), 5)
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert set(hashes[codes[start:end]]) == set(
            shingle_sets(pa.array([text]), 5).hashes
        )


def test_sketches_are_mergeable_and_batch_independent():
    left, right, union, empty = compute_sketches(
        range(40_000), range(39_999, 40_002), range(40_002), []
    )
    assert (merge(left, right) == union).all()
    assert (merge(left, empty) == left).all()
    assert (compute_sketches(range(39_999, 40_002))[0] == right).all()


@pytest.mark.parametrize(
    ("size", "start", "end"), [(90, 10, 100), (1_000, 0, 800), (9, 1, 10)]
)
def test_joint_estimate_is_unbiased_and_retains_pairs_at_threshold(size, start, end):
    estimates = []
    for base in range(0, 2_000_000, 10_000):
        left, right = compute_sketches(
            range(base, base + size), range(base + start, base + end)
        )
        estimates.append(
            JointEstimate(left, size, right[None], np.array([end - start]))
        )
    assert np.mean([estimate.similarity for estimate in estimates]) == pytest.approx(
        0.8, abs=0.01
    )
    assert all(
        estimate.may_reach(0.8) and not estimate.may_reach(0.98)
        for estimate in estimates
    )


def test_applies_exact_jaccard_threshold_and_handles_edge_cases(spark):
    words = [f"w{n}" for n in range(202)]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, " ".join(words[:102])), (2, " ".join(words[:87]))],
        *[(3, " ".join(words[100:])), (4, " ".join(words[100:186]))],
        *[
            (5, "Two Words"),
            (6, "two\x0b\r\nwords "),
            (7, "two\xa0words"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, "two"),
            (None, generate_text(905, 40).upper()),
            (11, ""),
            (12, generate_text(909, 29_000)),
        ],
    ]
    expected = brute_force_clusters(docs, 3, 85)
    assert expected[2, 85, 1] == expected[4, 84, 4] == expected[None, 38, 905] == 1
    assert run_clustering(spark, docs, 3, 85) == expected


def test_dense_clusters_and_chains_match_brute_force(spark, at_scale):
    rng = random.Random(1)
    chain = [generate_text(2, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(generate_text(1, 100), rng.randint(0, 5), rng)
        for _ in range(80)
    ]
    near_duplicates = [apply_random_edits(text, 1, rng) for text in cluster[:20]]
    texts = [
        *chain,
        *cluster,
        *near_duplicates,
        *[generate_text(3, 50)] * 30,
        *(generate_text(n, 60) for n in range(4, 30)),
    ]
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    assert run_clustering(spark, docs, block_weight=30_000) == brute_force_clusters(
        docs, 5, 80
    )


def test_query_matches_brute_force_on_texts_exceeding_batch_size(spark, tmp_path):
    rng = random.Random(2)
    prefix = f"{generate_text(1, 100)} " * (BATCH_BYTES // 700)
    texts = [
        prefix + generate_text(seed, num_words)
        for seed, num_words in [(2, 900), (2, 890), (3, 900)]
    ]
    texts += [
        apply_random_edits(generate_text(4, 100), rng.randint(0, 6), rng)
        for _ in range(30)
    ]
    docs = list(enumerate(texts))
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")

    expected = Counter(
        (*row, row[0] == row[2]) for row in brute_force_clusters(docs, 3, 85)
    )
    assert (
        len(prefix) > BATCH_BYTES
        and to_multiset(document_duplicates(spark, str(tmp_path))) == expected
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(906, 41)),
        (None, generate_text(907, 41)),
    ]
    duplicates = [
        (905, generate_text(905, 40)),
        (906, generate_text(906, 40)),
        (None, generate_text(907, 41)),
    ]
    expected = to_multiset(create_documents_df(spark, docs)) - to_multiset(
        create_documents_df(spark, duplicates)
    )
    assert (
        to_multiset(drop_near_duplicates(create_documents_df(spark, docs))) == expected
    )


def test_empty_table(spark):
    assert run_clustering(spark, []) == Counter()

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm.arrays import text_bytes, rebatch_by_key
from postloom.llm.fragments import BLOCK_BYTES
from postloom.llm.queries import repeated_passage_groups, repeated_passages
from postloom.llm.repeats import remove_repeats, find_repeat_groups
from postloom.llm.suffix_array import find_maximal_repeats
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.support.events import recorded
from tests.support.results import configured


def brute_force_repeats(docs, length):
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduplicated = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        )
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"x+", mask)
        ), deduplicated


def generate_overlapping_documents(seed, count):
    """Generate documents with a random mix of shared passages, periodic runs and near-duplicates."""
    rng = random.Random(seed)
    shared = [generate_text(seed + n, rng.randint(3, 50), "bb") for n in range(6)] + [
        "a" * 150,
        "ab" * 90,
    ]
    for doc_id in rng.sample(range(800), count):
        parts = [*rng.choices(shared, k=3), generate_text(doc_id, rng.randint(0, 20))]
        trimmed = (
            part[rng.randint(0, 9) :] for part in rng.sample(parts, rng.randint(1, 4))
        )
        yield doc_id, rng.choice(["", " ", "\0"]).join(trimmed)


@pytest.mark.parametrize("seed", range(30))
def test_find_maximal_repeats_matches_brute_force(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"ab\0", [5, 3, 1], k=rng.randint(3, 14))) for _ in range(6)
    ]
    is_duplicated = np.array([rng.random() < 0.3 for _ in strings])
    data, offsets = text_bytes(pa.array(strings))
    contexts = defaultdict(list)
    for index, string in enumerate(strings):
        for copy in range(1 + is_duplicated[index]):
            padded = [(index, copy), *string, (index, copy)]
            for start in range(len(string)):
                for end in range(start + 3, len(string) + 1):
                    context = offsets[index] + start, padded[start], padded[end + 1]
                    contexts[string[start:end]].append(context)
    expected = set()
    for repeat, occurrences in contexts.items():
        positions, left_contexts, right_contexts = map(set, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected |= {
                (position, len(repeat), min(positions)) for position in positions
            }
    assert sorted(
        zip(*find_maximal_repeats(data, offsets, is_duplicated, 3))
    ) == sorted(expected)


def test_rebatch_by_key_does_not_split_groups_across_batches():
    keys = [[1, 1], [1], [], [1, 2, 2], [3], [3, 4]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 1], [2, 2], [3, 3], [4]]


@pytest.mark.parametrize("length", [100, 7])
def test_remove_repeats_matches_brute_force(spark, length):
    docs = [*generate_overlapping_documents(length, 80), *EDGE_CASE_DOCUMENTS]
    assert to_multiset(
        remove_repeats(create_documents_df(spark, docs), length)
    ) == Counter(brute_force_repeats(docs, length))


def test_remove_repeats_with_skewed_anchors_matches_brute_force(spark, at_scale):
    docs = [*generate_overlapping_documents(1, 400), *EDGE_CASE_DOCUMENTS]
    cleaned_df = remove_repeats(create_documents_df(spark, docs), crowded_fragments=100)
    assert to_multiset(cleaned_df) == Counter(brute_force_repeats(docs, 100))


def test_frequent_passage_boundaries_are_resplit_across_tasks(spark, tmp_path):
    passage = generate_text(0, 60, "bb")
    docs = [
        (n, f"{generate_text(n, 15)}{passage}{generate_text(-n, 15, 'cc')}")
        for n in range(1, 1500)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, shuffle_conf), recorded(spark, tmp_path) as log:
        cleaned_df = remove_repeats(
            create_documents_df(spark, docs), crowded_fragments=200
        )

    assert to_multiset(cleaned_df) == Counter(brute_force_repeats(docs, 100))
    assert log.largest_share(of_at_least=1_499) < 1 / 4
    assert sum("crowded" in columns for _, columns in log.tables_written()) == 4


def test_text_longer_than_one_block_is_fully_searched(spark):
    docs = [
        (1, generate_text(1, 40)),
        (
            2,
            f"{generate_text(2, BLOCK_BYTES // 6)} {generate_text(1, 40)} {generate_text(2, 40)}",
        ),
    ]
    assert to_multiset(remove_repeats(create_documents_df(spark, docs))) == Counter(
        brute_force_repeats(docs, 100)
    )


def test_match_requires_min_length_within_one_document(spark):
    text = generate_text(1, 60)
    docs = [(1, text), (2, text[:99]), (3, text[99:190]), (4, f"#{text[50:150]}#")]
    cleaned = remove_repeats(create_documents_df(spark, docs).coalesce(1)).collect()
    assert {row.doc_id: row.removed for row in cleaned} == {
        1: [],
        2: [],
        3: [],
        4: [(1, 101)],
    }


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(1, 400)
    docs = [
        (n, f"{str(n) * n}{passage}{n}{generate_text(n + 1, 30)}") for n in range(1, 6)
    ]
    groups = find_repeat_groups(create_documents_df(spark, docs)).collect()
    assert len({row.group for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (len(passage), 5, n, n) for n in range(1, 6)
    ]


def test_finding_and_extending_groups_does_not_shuffle_text(spark, tmp_path):
    rng = random.Random(5)
    notice = generate_text(7, 70, "cc")
    article = f"{notice}{generate_text(8, 40)}{notice}"
    docs = [(n, rng.randbytes(5_000).hex()) for n in range(60)]
    docs += [(60, article), (61, article), (62, notice)]
    with recorded(spark, tmp_path) as log:
        actual = (
            find_repeat_groups(create_documents_df(spark, docs))
            .where("occurrences = 2")
            .collect()
        )

    assert sorted(row[1:] for row in actual) == [
        (len(article.encode()), 2, n, 0) for n in (60, 61)
    ]
    assert log.bytes_shuffled() < sum(len(text) for _, text in docs) * 3 / 4
    assert not spark.catalog.listTables(pattern="scratch*")


def index_windows(texts):
    """Map each 100-byte window to its (doc_id, start) occurrences."""
    windows = defaultdict(set)
    for doc_id, text in texts.items():
        for start in range(len(text) - 99):
            windows[text[start : start + 100]].add((doc_id, start))
    return windows


def extend_match(texts, positions, length):
    """Extend a match in both directions while all its (doc_id, start) occurrences stay identical."""

    def all_match_at(offset):
        values = {
            texts[doc_id][start + offset :][:1] if start + offset >= 0 else b""
            for doc_id, start in positions
        }
        return len(values) == 1 and values != {b""}

    left, right = 0, length
    while all_match_at(left - 1):
        left -= 1
    while all_match_at(right):
        right += 1
    return right - left, frozenset(
        (doc_id, start + left) for doc_id, start in positions
    )


@pytest.mark.parametrize(
    "crowded", [4096, 20], ids=["sorted anchors", "crowded anchors"]
)
def test_groups_containing_more_frequent_substrings_are_maximal_and_complete(
    spark, crowded
):
    notice = generate_text(7, 70, "cc")
    article = f"{notice}{generate_text(8, 40)}{notice}{generate_text(9, 40)}{notice}"
    docs = [
        *generate_overlapping_documents(2, 60),
        (801, article),
        (802, f"<{article}>"),
        (803, notice),
        (804, None),
    ]
    texts = {doc_id: (text or "").encode() for doc_id, text in docs}
    windows = index_windows(texts)
    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_documents_df(spark, docs), crowded_fragments=crowded
    ).collect():
        groups[row.group, row.length, row.occurrences].append((row.doc_id, row.start))

    actual = {
        (length, frozenset(positions)) for (_, length, _), positions in groups.items()
    }
    assert len(actual) == len(groups)
    assert (len(texts[801]), frozenset({(801, 0), (802, 1)})) in actual
    assert actual == {
        extend_match(texts, positions, 100)
        for positions in windows.values()
        if len(positions) > 1
    }
    for (_, length, count), positions in groups.items():
        (passage,) = {
            texts[doc_id][start : start + length] for doc_id, start in positions
        }
        prefix_matches = windows[passage[:100]]
        full_matches = {
            (doc_id, start)
            for doc_id, start in prefix_matches
            if texts[doc_id].startswith(passage, start)
        }
        assert count == len(positions) and extend_match(texts, positions, length) == (
            length,
            full_matches,
        )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = generate_text(3, 60).split()
    docs = [
        (n, " ".join([*words[:n], f"ø{n}", *words[n + 1 :]])) for n in range(0, 60, 2)
    ]
    docs += [
        (61, docs[0][1]),
        (-62, "a" * 130),
        (63, None),
        (64, ""),
        (65, generate_text(4, 60)),
    ]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {doc_id: (text or "").encode() for doc_id, text in docs}
    groups = defaultdict(list)
    for row in repeated_passage_groups(spark, str(tmp_path)).collect():
        groups[row.group, row.length, row.occurrences].append((row.doc_id, row.start))

    expected = {
        extend_match(texts, positions, 100)
        for positions in index_windows(texts).values()
        if len(positions) > 1
    }
    assert all(count == len(positions) for (*_, count), positions in groups.items())
    assert Counter(
        (key[1], frozenset(positions)) for key, positions in groups.items()
    ) == Counter(expected)


@pytest.mark.parametrize("docs", [[], [(None, None)]], ids=["empty", "null"])
def test_handles_empty_and_null_input(spark, docs):
    assert to_multiset(remove_repeats(create_documents_df(spark, docs))) == Counter(
        brute_force_repeats(docs, 100)
    )
    assert find_repeat_groups(create_documents_df(spark, docs)).isEmpty()


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(docs, 100)
    )

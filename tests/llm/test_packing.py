import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from postloom.llm.encoding import resolve_tokenizer_path
from postloom.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from postloom.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def group_and_validate_sequences(rows, capacity):
    """Group rows by sequence in offset order.

    Assert that each sequence is contiguous from offset 0 and does not exceed the capacity.
    """
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        *offsets, total_length = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and total_length <= capacity
    return sequences


def pieces(spark, lengths):
    return with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length long")
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(int(random.Random(n).lognormvariate(4.2, 1)) + 1, 512)
            for n in range(3_000)
        ],
        [257] * 100 + [255] * 50,
        [1] * 2_000 + [512] * 10,
    ],
    ids=["skewed", "halves", "tiny"],
)
def test_packing_is_as_efficient_as_sequential_best_fit(spark, lengths):
    rows = pack_best_fit(pieces(spark, lengths), 512).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(group_and_validate_sequences(rows, 512)) <= 1.005 * best_fit_decreasing(
        lengths, 512
    )


@pytest.mark.parametrize(
    "sizes",
    [range(700, 2200), range(400, 601), [2100, 1300, 900, 650, 330]],
    ids=["two or three a sequence", "six to ten a sequence", "five sizes"],
)
def test_medium_chunks_pack_as_efficiently_as_sequential_best_fit(spark, sizes):
    lengths = random.Random(1).choices(sizes, k=5_000)
    rows = pack_best_fit(pieces(spark, lengths), 4096).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(group_and_validate_sequences(rows, 4096)) <= 1.005 * best_fit_decreasing(
        lengths, 4096
    )


def test_first_of_equal_length_chunks_gets_best_fit(spark):
    input_df = spark.createDataFrame(
        enumerate([3, 3, 3, 6, 7]), "place int, length long"
    )
    sequences = group_and_validate_sequences(
        pack_best_fit(input_df, 10).collect(), 10
    ).values()
    assert sorted([row.place for row in sequence] for sequence in sequences) == [
        [2],
        [3, 1],
        [4, 0],
    ]


def test_query_matches_reference_tokenizer_and_best_fit_efficiency(spark, tmp_path):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n, 100 + 13 * n)) for n in range(80)),
    ]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, expected = (
        Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json")),
        [],
    )
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected += [
            (doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk)) for n, chunk in chunks
        ]

    rows = packed_sequences(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert len(group_and_validate_sequences(rows, 4096)) <= best_fit_decreasing(
        [row[3] for row in expected], 4096
    )


def test_each_chunk_gets_best_fit_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = pack_best_fit(pieces(spark, [6, 7, 8, 9, 4, 3, 2, 1] * 9), 10).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = Counter(
        tuple(row.length for row in sequence)
        for sequence in group_and_validate_sequences(rows, 10).values()
    )
    assert actual == {(6, 4): 9, (7, 3): 9, (8, 2): 9, (9, 1): 9}


def test_rows_with_invalid_lengths_get_null_offsets(spark):
    input_df = pieces(spark, [None, 0, -1, 11, 10])
    packed_df = pack_best_fit(input_df.withColumn("offset", input_df.length), 10)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(input_df)
    assert to_multiset(
        packed_df.dropna(subset="offset").select("length", "offset")
    ) == {(10, 0): 1}


def test_sequences_preserve_all_tokens(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    packed_df = pack_best_fit(
        tokenize_and_split(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), path, 1, 4096
        ),
        4096,
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == expected
    assert {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(row.ids for row in sequence),
            [row.doc_id for row in sequence],
        )
        for sequence_id, sequence in group_and_validate_sequences(rows, 4096).items()
    }


def test_empty_table(spark):
    assert pack_best_fit(pieces(spark, []), 10).collect() == []

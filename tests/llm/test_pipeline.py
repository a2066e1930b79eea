import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postloom.llm.corpus import read_table
from postloom.llm.encoding import resolve_tokenizer_path
from postloom.llm.positional_index import SEGMENT_BYTES
from postloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NON_ALPHABETIC_DOCUMENTS = [
    row for row in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, row[1] or ""))
]
UNKNOWN_LANGUAGE_DOCUMENTS = [row for row in EDGE_CASE_DOCUMENTS if row[0] == -908]


def write_corpus(spark, data_dir, docs, items):
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in docs
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    docs = [
        (doc_id, text, None if doc_id is None else "aa")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    items = [
        (None, None),
        (1, ""),
        (2, generate_text(907, 10)),
        (2, generate_text(907, 10)),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), docs, items)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    docs = [
        *(
            (n, generate_text(n, 80, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 5)
        ),
        *[
            (10, generate_text(10, 9_000), None),
            (None, generate_text(11, 80), "aa"),
            (0, generate_text(0, 80), "aa"),
        ],
        *[(20, None, "aa"), (21, "", None), (22, "これは未知の文字です", None)],
        *[(30, generate_text(2, 80), "aa"), (31, generate_text(2, 82), "aa")],
        (40, f"{generate_text(40, 50)} {generate_text(99, 12)}", "aa"),
        # The password is a dummy test value.
        (50, f"{generate_text(50, 50)} password=made-up-value end", "aa"),
    ]
    data_dir = write_corpus(spark, tmp_path, docs, [(1, generate_text(99, 30))])
    docs_df = read_table(spark, data_dir, "documents")
    expected_ids = [doc_id for doc_id, _, _ in docs]
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21, 22], [0, 30, 31], [40], []]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            map(str, expected_ids)
        )
        assert docs_df.dtypes == expected_dtypes
    redacted = docs_df.where("doc_id = 50").first()
    assert redacted.text == f"{generate_text(50, 50)} password=[REDACTED] end"
    assert redacted.n_chars == len(redacted.text)
    chunks = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in chunks} == set(expected_ids)
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in chunks)
    assert len({row.sequence_id for row in chunks}) == -(
        -sum(row.length for row in chunks) // 4096
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [*NON_ALPHABETIC_DOCUMENTS, *UNKNOWN_LANGUAGE_DOCUMENTS]),
        ("near_dedup", [(905, generate_text(905, 40))]),
        ("decontamination", [(906, generate_text(907, 40))]),
        ("secret_scan", []),
    ],
)
def test_stage_handles_raw_edge_case_rows(spark, odd_dir, stage, dropped):
    docs_df = read_table(spark, odd_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, odd_dir)
    input_rows = to_multiset(docs_df)
    output_rows = to_multiset(result_df)
    assert result_df.dtypes == docs_df.dtypes and output_rows <= input_rows
    assert Counter(row[:2] for row in (input_rows - output_rows).elements()) == Counter(
        dropped
    )


def test_packing_includes_every_edge_case_row(spark, odd_dir):
    chunks = corpus_pipeline.pack(
        spark, read_table(spark, odd_dir, "documents"), odd_dir
    ).collect()
    first_chunk_counts = Counter(row.doc_id for row in chunks if row.piece == 0)
    assert first_chunk_counts == Counter(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)
    assert len({(row.sequence_id, row.offset) for row in chunks}) == len(chunks)


def test_stages_do_not_truncate_text_exceeding_batch_size(spark, tmp_path):
    prefix = f"{generate_text(1, 100)} " * (SEGMENT_BYTES // 700)
    # The password is a dummy test value.
    suffixes = [
        f"{generate_text(2, 200)} password=made-up-value",
        f"{generate_text(3, 200)} {generate_text(99, 12)}",
    ]
    docs = [(n, prefix + suffix, "aa") for n, suffix in enumerate(suffixes)]
    chunks_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [(1, generate_text(99, 30))])
    )

    token_ids = np.frombuffer(
        b"".join(row.ids for row in chunks_df.orderBy("piece").collect()), "<u4"
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    suffix = tokenizer.encode(
        f"{generate_text(2, 200)} password=[REDACTED]", add_special_tokens=False
    ).ids
    assert len(prefix) > SEGMENT_BYTES and set(
        to_multiset(chunks_df.select("doc_id"))
    ) == {(0,)}
    assert token_ids[-len(suffix) - 1 :].tolist() == [*suffix, 1]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

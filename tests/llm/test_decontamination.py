import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from postloom.llm.decontamination import measure_contamination, drop_contaminated
from postloom.llm.positional_index import SEGMENT_BYTES, build_index, find_passages
from postloom.llm.queries import benchmark_contamination
from postloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.events import recorded
from tests.support.results import configured


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(docs, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids))
        )


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def run_decontamination(spark, docs, items, window):
    result_df = measure_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items), window
    )
    return to_multiset(result_df.drop("digest"))


def test_detects_injected_passages_and_handles_edge_cases(spark):
    long_text = generate_text(1, 30)
    split_words = generate_text(2, 10).split()
    items = [
        *[
            (9, long_text),
            (10, long_text),
            (10, long_text),
            (11, "Only Three Wörds"),
            (12, " ".join(split_words)),
        ],
        *[
            (None, generate_text(905, 12)),
            (13, None),
            (14, " ?! "),
            (15, generate_text(909, 30_000)[-200:]),
        ],
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{generate_text(3, 9)} {long_text.upper().replace(' ', ',_')}."),
        (2, " ".join(long_text.split()[:9])),
        (3, "only three wörds, only three WÖrds"),
        (4, " ".join(split_words[:5])),
        (5, " ".join(split_words[5:])),
    ]
    expected = Counter(brute_force_contamination(docs, items, 10))
    assert expected[1, 39, 30, ("10", "9")] == expected[3, 6, 3, ("11",)] == 1
    assert run_decontamination(spark, docs, items, 10) == expected


def test_matches_brute_force_on_high_frequency_terms(spark):
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(80)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 9)))) for n in range(12)]
    assert run_decontamination(spark, docs, items, 5) == Counter(
        brute_force_contamination(docs, items, 5)
    )


@pytest.mark.parametrize("slop", [0, 2])
@pytest.mark.usefixtures("at_scale")
def test_proximity_search_without_broadcasts(spark, slop):
    rng = random.Random(slop)
    docs = [(n, rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=40)) for n in range(30)]
    phrases = [(str(n), rng.choices("abcdefg", k=rng.randint(1, 4))) for n in range(25)]
    expected = set()
    for doc_id, words in docs:
        for query, terms in phrases:
            for start in range(len(words)):
                window_text = "".join(words[start : start + len(terms) + slop])
                if match := re.match(".*?".join(terms), window_text):
                    expected |= {
                        (doc_id, query, start + offset) for offset in range(match.end())
                    }
    index_df = materialize(
        build_index(
            create_documents_df(spark, [(n, " ".join(words)) for n, words in docs])
        )
    )
    phrases_df = spark.createDataFrame(phrases, "query string, terms array<string>")
    passages = find_passages(index_df, phrases_df, slop).collect()
    assert {
        (p.doc_id, p.query, pos) for p in passages for pos in range(p.start, p.end)
    } == expected


def test_large_benchmark_scans_index_once(spark, tmp_path):
    build_index(create_documents_df(spark, [(1, "w7 w8 w9 x")])).write.parquet(
        f"{tmp_path}/index.parquet"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index.parquet")
    phrases_df = spark.range(200_000).selectExpr(
        "lpad(id, 200, '0') AS query", "array('w' || id, 'w' || (id + 1)) AS terms"
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        with recorded(spark, tmp_path) as log:
            passages_df = find_passages(index_df, phrases_df).selectExpr(
                "int(query)", "start", "end"
            )

    assert to_multiset(passages_df) == Counter([(7, 0, 2), (8, 1, 3)])
    assert log.rows_scanned("index") == index_df.count()


def test_query_matches_brute_force_on_text_exceeding_segment_size(spark, tmp_path):
    filler = f"{generate_text(1, 1000).replace(' ', '')} "
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, filler * (SEGMENT_BYTES // len(filler) + 1) + generate_text(2, 12)),
    ]
    items = [
        (10, generate_text(2, 30)),
        (9, generate_text(2, 3)),
        (3, generate_text(905, 15)),
    ]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    create_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")

    assert to_multiset(benchmark_contamination(spark, str(tmp_path))) == Counter(
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in brute_force_contamination(
            docs, items, 10
        )
    )


def test_empty_tables(spark):
    assert run_decontamination(spark, [], [(1, "a b")], 10) == Counter()
    assert run_decontamination(spark, [(1, "a b")], [], 10) == Counter([(1, 2, 0, ())])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(
        docs_df,
        create_benchmark_df(
            spark, [(1, generate_text(907, 10)), (2, generate_text(904, 11))]
        ),
    )
    contaminated_df = docs_df.where(
        docs_df.text.isin(generate_text(907, 40), generate_text(904, 40))
    )
    assert to_multiset(clean_df) == to_multiset(docs_df) - to_multiset(contaminated_df)

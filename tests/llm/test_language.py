import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from postloom.llm.arrays import text_bytes
from postloom.llm.language import PARSING_BATCH_BYTES, LanguageModel, drop_unidentified
from postloom.llm.queries import document_languages
from postloom.llm.suffix_automaton import CrossParser, Lanes, automaton_edges
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


def labelled(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def collect_predictions(model, docs_df):
    predictions_df = docs_df.select(
        "doc_id", model.predict(F.col("text")).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*").collect()


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return labelled(
        spark, [*rows, (None, "aa"), (generate_text(1, 9), None), ("123", "digits")]
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel(training, sample_passages=16)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_longest_matches(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=rng.randint(1, 200)))
    lengths = [*rng.choices(range(61), k=30), 1023, 1024, 1025, 2048, 5000]
    texts = [
        bytes(rng.choices(b"aaabbcz", k=length)) for length in rng.sample(lengths, 35)
    ]
    # On these periodic texts, parses that start at different offsets never converge.
    texts += [sample[: seed + 1] * 900, b"a" * 4000]
    for reference in (sample, sample + b"a" * 37 + sample[: seed + 1] * 150):
        actual = CrossParser(automaton_edges(reference)).phrases(
            Lanes(*text_bytes(pa.array(texts)))
        )
        assert actual.tolist() == [
            count_greedy_phrases(text, reference) for text in texts
        ]


def test_query_matches_naive_greedy_parse_of_full_texts(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30 * n + 1, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 6)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {n: zlib.crc32(b"%d" % n) % 5 == 0 for n, _, _ in rows}

    def build_sample(lang: str) -> bytes:
        texts = [
            text.encode()
            for n, text, label in rows
            if label == lang and not held_out[n]
        ]
        passages = {
            passage for text in texts for passage in re.findall(b".{1,256}", text)
        }
        return b" " + b" ".join(sorted(passages, key=xxh3_64_digest))

    samples = {lang: build_sample(lang) for lang in SYLLABLES}
    for row in document_languages(spark, str(tmp_path)).collect():
        _, text, lang = rows[row.doc_id]
        mean_match = len(text.encode()) / count_greedy_phrases(
            text.encode(), samples[lang]
        )
        assert (row.held_out, row.lang_pred) == (held_out[row.doc_id], lang)
        assert math.isclose(row.mean_match, mean_match)


def test_predicts_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(100 + n, 5 + n, lang).upper())
        for n, lang in enumerate(languages)
    ]
    predictions = collect_predictions(model, create_documents_df(spark, rows))
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.5 < row.score <= 1 and row.mean_match > 2 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text(1, 2_000, 'aa') * 100} {generate_text(2, 20_000, 'cc') * 60}"
    )
    assert len(text) > PARSING_BATCH_BYTES
    assert (
        collect_predictions(model, create_documents_df(spark, [(1, text)]))[0].lang_pred
        == "cc"
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = collect_predictions(
        model, create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert [(row.lang_pred, row.score) for row in predictions[:5]] == [("und", 0.0)] * 5
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions[5:]
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark, training, model):
    retrained_model = LanguageModel(
        training.union(training).repartition(2), sample_passages=16
    )
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert collect_predictions(retrained_model, docs_df) == collect_predictions(
        model, docs_df
    )


def test_breaks_ties_alphabetically_with_low_score(spark):
    tied_model = LanguageModel(
        labelled(spark, [(generate_text(1, 99), "zz"), (generate_text(1, 99), "yy")])
    )
    (row,) = collect_predictions(
        tied_model, create_documents_df(spark, [(1, generate_text(2, 50))])
    )
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.5))


def test_drops_unknown_scripts_and_non_alphabetic_texts(spark, model):
    docs_df = create_documents_df(
        spark,
        [(1, generate_text(1, 30)), (2, "これは未知の文字です"), (3, None), (4, "1 2")],
    )
    assert to_multiset(drop_unidentified(docs_df, model)) == to_multiset(
        docs_df.where("doc_id = 1")
    )


def test_empty_tables(spark, model):
    empty_model = LanguageModel(labelled(spark, []))
    docs_df = create_documents_df(spark, [(1, "some text"), (2, "42")])
    assert [
        (row.lang_pred, row.score) for row in collect_predictions(empty_model, docs_df)
    ] == [("und", 0.0)] * 2
    assert [
        row.doc_id for row in drop_unidentified(docs_df, empty_model).collect()
    ] == [1]
    assert collect_predictions(model, create_documents_df(spark, [])) == []


def test_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 3 languages"):
        LanguageModel(training, max_languages=3)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.98

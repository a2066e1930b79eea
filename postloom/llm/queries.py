"""Queries that run the corpus operators with production settings on a folder of tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.corpus import read_table, select_texts
from postloom.llm.decontamination import measure_contamination
from postloom.llm.detectors import PII_DETECTORS
from postloom.llm.divergence import compute_source_divergence
from postloom.llm.embeddings import cluster_embeddings
from postloom.llm.encoding import resolve_tokenizer_path
from postloom.llm.language import LanguageModel
from postloom.llm.near_duplicates import cluster_near_duplicates
from postloom.llm.packing import pack_best_fit, tokenize_and_split
from postloom.llm.repeats import remove_repeats, find_repeat_groups
from postloom.llm.sanitization import sanitize
from postloom.llm.secrets import BASE_RULES, FORMAT_RULES, find_secrets
from postloom.llm.token_counts import count_tokens
from postloom.llm.token_files import read_token_files, with_checksums, write_token_files
from postloom.llm.urls import UrlRule, classify_urls, url_path
from postloom.operators.joins import lookup_join
from postloom.storage import create_scratch_folder

CONTEXT_TOKENS = 4096
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the documents.

    `held_out` flags the remaining 20%, for evaluating accuracy. It is null for documents with a
    null id, which are also excluded from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = LanguageModel(docs.where(~held_out))
    return (
        select_texts(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            model.predict(F.col("text")).alias("guess"),
        )
        .select("doc_id", "held_out", "guess.*")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Labels are keyed by document, so a page is labelled if its path ends in the id of a labelled
    document. The page is `bad` if any label marks that document as toxic or low quality.
    """
    pages = read_table(spark, folder, "pages")
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad"))
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(\.html?|/)?\z", 1
    ).try_cast("long")
    pages_with_doc_id = pages.select("page_id", "url", doc_id.alias("doc_id")).dropna(
        subset="doc_id"
    )
    labelled_pages = lookup_join(
        pages_with_doc_id, labels, ["doc_id"], "inner", salt_by="page_id"
    )
    return classify_urls(pages, labelled_pages, URL_RULES)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and flag each cluster's minimum id as kept."""
    clusters = cluster_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )
    return clusters.drop("leads").withColumn("kept", F.expr("vec_id <=> component_id"))


def token_file_export(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ORC files and summarize the contents with checksums.

    Without `output_dir`, the files go to a scratch folder that exists until the application ends.
    """
    output_path = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return with_checksums(read_token_files(spark, output_path))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the result."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by shared passage: the maximal match around each repeated 100-byte substring.

    Returns one row per occurrence of a `group`, with its `doc_id` and `start` byte offset.
    """
    return find_repeat_groups(read_table(spark, folder, "documents"), min_length=100)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% three-word shingle similarity and flag each minimum id as kept."""
    clusters = cluster_near_duplicates(
        read_table(spark, folder, "documents"), width=3, percent=85
    )
    return clusters.drop("digest", "leads").withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit the context window."""
    return tokenize_and_split(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=CONTEXT_TOKENS,
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into training sequences, with a checksum of each piece's token ids."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    detections = find_secrets(read_table(spark, folder, "documents"), rules)
    return _build_span_report(detections, [rule.kind for rule in BASE_RULES])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans and any terms in it that could leak PII.

    The counts and digest cover only email addresses, IP addresses, card numbers and phone numbers.
    """
    detections = sanitize(read_table(spark, folder, "documents")).drop("text")
    return _build_span_report(detections, [detector.kind for detector in PII_DETECTORS])


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each language and source, rank other sources by distance and its top 50 distinctive terms.

    `part` indicates whether `item` is another source (`pair`) or a `term`. Values are scaled by 1e9.
    """
    docs = read_table(spark, folder, "documents")
    audit = compute_source_divergence(docs, min_documents=30, top_terms=50)
    pairs = audit.pairs.selectExpr(
        "lang", "source", "'pair'", "other", "distance", "rank"
    )
    terms = audit.terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank")
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, base span digest and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.toDF("doc_id", "found").select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return rows of their input with the same columns. For handling of nulls, duplicate
rows, empty tables and extra columns, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.corpus import read_table
from postloom.llm.decontamination import drop_contaminated
from postloom.llm.language import LanguageModel, drop_unidentified
from postloom.llm.near_duplicates import drop_near_duplicates
from postloom.llm.packing import pack_best_fit
from postloom.llm.queries import CONTEXT_TOKENS, training_pieces
from postloom.llm.secrets import redact_secrets
from postloom.storage import ScratchTable, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents and drop texts in no known language.

    Null texts, empty texts and texts without letters are dropped. A missing label is allowed.
    """
    return drop_unidentified(docs, LanguageModel(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle similarity >= 0.8).

    One copy of each duplicate row is kept. Texts without words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Texts without words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and leaving other text unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and training sequence position."""
    packed = pack_best_fit(training_pieces(docs), CONTEXT_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next one to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        with scratch_scope():
            table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.release()
        docs, previous_table = table.rows, table
    return docs

"""Read and write token ids as ORC files sorted by document id.

ORC stores the ids with integer run-length encoding, in independently readable stripes. Each stripe
has a row index with min/max statistics and a Bloom filter on `doc_id` for every thousand rows, so
predicate pushdown can skip non-matching row groups. The output directory contains `tokens`, with
one file per shard, and `shards`, with each shard's start offset in the global token stream.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import rebatch_by_text_size
from postloom.llm.corpus import select_texts, workspace
from postloom.llm.encoding import TOKEN_IDS_TYPE, SharedEncoder

ROWS_PER_INDEX_ENTRY = 1000
TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": TOKEN_IDS_TYPE,
    }
)
SHARDS_SCHEMA = "shard int, shard_tokens long, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids under `path`.

    `path` must not already contain token files. A null or empty text is encoded as just `end_id`.
    Null document ids sort last, ties are broken by a hash of the text, and duplicate rows are
    preserved.
    """
    spark = docs.sparkSession
    # The input partition id is the final tiebreaker, so identical rows can be split across shards.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    sorted_docs = (
        select_texts(docs)
        .withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(_encode_shard, SharedEncoder(spark, tokenizer_path), end_id)
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
    }
    with workspace(spark):
        encoded = sorted_docs.drop(*tiebreakers).mapInArrow(
            encode, from_arrow_schema(TOKENS_SCHEMA)
        )
        encoded.write.options(**orc_options).orc(f"{path}/tokens")
    shard_sizes = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
    shard_sizes.withColumn(
        "shard_start", running_total - F.col("shard_tokens")
    ).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each document."""
    # Safe to broadcast: one small row per shard, and no more shards than shuffle partitions.
    shards = F.broadcast(spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards"))
    return (
        _read_tokens(spark, path)
        .join(shards, "shard")
        .selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, the CRC-32 of the ids as little-endian uint32 values."""
    result = tokens.drop("ids").withColumn("ids_crc32", F.lit(None).cast("long"))
    return tokens.mapInArrow(_compute_checksums, result.schema)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(TOKENS_SCHEMA)).orc(f"{path}/tokens")


def _encode_shard(
    encoder: SharedEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in rebatch_by_text_size(batches):
        ids, bounds = encoder.encode(batch["text"], end_id)
        shard = np.full(len(batch), TaskContext.get().partitionId())
        id_lists = pa.ListArray.from_arrays(bounds, ids)
        columns = [
            batch["doc_id"],
            shard,
            token_offset + bounds[:-1],
            np.diff(bounds),
            id_lists,
        ]
        yield pa.record_batch(columns, TOKENS_SCHEMA)
        token_offset += len(ids)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        bounds = batch["ids"].offsets.to_numpy().tolist()
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )

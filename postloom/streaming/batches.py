"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from postloom.sinks.keyed_table import KeyedTable
from postloom.storage import scratch_scope

CHECKPOINT_FOLDER = "progress"


def process_available_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call `write_batch` on each new micro-batch, with an idempotency key that is stable on replay.

    Scratch tables created during a batch are released when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, f"BATCH_{batch_id}")

    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/{CHECKPOINT_FOLDER}")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_to_table(
    stream_df: DataFrame, keys: Sequence[str], output_dir: str, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's rows."""
    table = KeyedTable(
        stream_df.sparkSession, f"{output_dir}/{table_name}", stream_df.schema, keys
    )
    process_available_batches(
        stream_df, output_dir, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()

"""Entry points for streaming jobs that read new Parquet files from an input folder.

Jobs can be rerun with the same `output_dir`; each run processes only new files. Static tables, such
as the mappings, are also read from `input_dir`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postloom.feeds import LEASE, PASS_ON
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sources.tables import StreamingInputTables, InputTables
from postloom.streaming.invoices import (
    maintain_control_totals,
    maintain_postings,
    maintain_unmapped_codes,
)
from postloom.streaming.units import maintain_cost_center_map, maintain_unit_spend
from postloom.streaming.workbooks import load_workbooks


def stream_lease_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain lease postings, reposting an invoice whenever it receives a new line."""
    books = InputTables(spark, input_dir).books([LEASE])
    streaming_books = replace(
        books, lines=StreamingInputTables(spark, input_dir).lines(LEASE)
    )
    return maintain_postings(streaming_books, output_dir, rules)


def stream_pass_on_control_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain totals per pass-on invoice, flagging mismatches between VAT and net early."""
    return maintain_control_totals(
        StreamingInputTables(spark, input_dir).lines(PASS_ON), output_dir, rules
    )


def stream_unmapped_codes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Maintain a worklist of the charge codes that must be mapped before the next run."""
    mapping_df = InputTables(spark, input_dir).all_mappings()
    return maintain_unmapped_codes(
        StreamingInputTables(spark, input_dir).all_lines(), mapping_df, output_dir
    )


def stream_cost_center_map(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Maintain each cost centre's latest ledger unit, even if voucher rows arrive out of order."""
    return maintain_cost_center_map(
        StreamingInputTables(spark, input_dir).voucher(), output_dir
    )


def stream_unit_spend(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Maintain billed totals per ledger unit from independent invoice line and voucher streams."""
    input_tables = StreamingInputTables(spark, input_dir)
    return maintain_unit_spend(
        input_tables.all_lines(), input_tables.voucher(), output_dir
    )


def stream_workbook_ingest(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest the sites' workbooks as they arrive and maintain a load log per file and sheet."""
    return load_workbooks(
        StreamingInputTables(spark, input_dir).site_files(), output_dir
    )

"""Reclassify lease postings when the accountants amend the account mapping."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import LEASE
from postloom.functions.amounts import totals
from postloom.operators.accounts import (
    upsert_mapping,
    attach_accounts,
    with_account_keys,
)
from postloom.operators.charges import (
    coded_lines,
    enrich_lines,
    sum_by_code,
    sum_charges,
)
from postloom.operators.code_classes import merge_equivalent_codes
from postloom.operators.postings import compute_residuals, with_net
from postloom.operators.projections import to_stored_schema
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder

CODING_COLUMNS = ("snapshot", "unit_no", "account", "process")


def mapping_change_reclassification(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the amendments into the lease mapping and return the reclassification entries.

    Publishes the amended `lease_accounts.parquet` as a drop-in replacement for the input table.
    Lines are aggregated once, combining codes that are equivalent under both mappings. Whole
    invoices are then recomputed under each mapping, because an amendment can also change which
    line comes first, and therefore the rounding line's unit.
    """
    tables = InputTables(spark, input_dir)
    books = tables.books([LEASE])
    merged = upsert_mapping(books.mapping, tables.mapping_changes())
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "lease_mapping")
    ) as edition:
        edition.write(
            f"{LEASE.mapping.table}.parquet", to_stored_schema(merged, LEASE.mapping)
        )
    new_mapping = InputTables(spark, edition.folder.uri).mapping(LEASE)

    lines, old_mapping, new_mapping = merge_equivalent_codes(
        books.lines, books.mapping, new_mapping
    )
    enriched = enrich_lines(
        replace(books, lines=lines, mapping=old_mapping), in_lots=True
    )
    code_totals = materialize(sum_by_code(enriched).drop("line_count", "row_no"))
    old_nets = _compute_posting_nets(code_totals, old_mapping, rules).toDF(
        *CODING_COLUMNS, "old_net"
    )
    new_nets = _compute_posting_nets(code_totals, new_mapping, rules).toDF(
        *CODING_COLUMNS, "new_net"
    )
    return (
        old_nets.unionByName(new_nets, allowMissingColumns=True)
        .groupBy(*CODING_COLUMNS)
        .agg(*totals("old_net", "new_net"))
        .withColumn("net_change", F.expr("new_net - old_net"))
        .where("net_change != 0")
    )


def _compute_posting_nets(
    code_totals: DataFrame, mapping: DataFrame, rules: PostingRules
) -> DataFrame:
    """Return the `CODING_COLUMNS` and net of every posting and rounding line, without numbering."""
    mapping = with_account_keys(mapping)
    charges = materialize(sum_charges(coded_lines(code_totals, mapping)))
    charge_exprs = ["snapshot", "unit_no", "string(account)", "string(process)", "net"]
    rounding_cols = F.lit(rules.rounding_account), F.lit(rules.rounding_process)
    return (
        attach_accounts(with_net(charges, rules), mapping)
        .selectExpr(*charge_exprs)
        .union(
            compute_residuals(charges, rules).select(
                "snapshot", "unit_no", *rounding_cols, "residual"
            )
        )
    )

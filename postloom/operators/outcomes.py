"""Compute aggregated charges and rejected lines as a single outcomes table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.amounts import total
from postloom.operators.accounts import with_account_keys
from postloom.operators.charges import charge_key, with_rejection_reason

CHARGES, REJECTED = "charges", "rejected"
# Sums have a wider type than line amounts, so they need separate columns.
OUTCOME_SUM_COLUMNS = {"charged_net": "billed_net", "charged_vat": "vat"}


def compute_line_outcomes(enriched_lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute charges and rejected lines in a single pass, labelled by `outcome`.

    Valid lines are grouped by `charge_key` alone, so they are pre-aggregated before the shuffle.
    A rejected line keeps all its columns and gets a `reason`, so it forms its own group.
    `line_count` is the number of source lines per row. See `outcome_columns` for the columns that
    apply to each outcome.
    """
    key_cols = charge_key(enriched_lines)
    detail_cols = [
        name for name in (*enriched_lines.columns, "reason") if name not in key_cols
    ]
    account_keys = F.collect_list("account_key").alias("account_keys")
    return (
        with_rejection_reason(enriched_lines, with_account_keys(mapping), account_keys)
        .selectExpr(
            "*",
            "explode_outer(IF(reason IS NULL, account_keys, NULL)) AS account_key",
            f"IF(reason IS NULL, NULL, struct({', '.join(detail_cols)})) AS line",
        )
        .groupBy(*key_cols, "line")
        .agg(
            F.count("*").alias("line_count"),
            *(
                total(amount_col).alias(name)
                for name, amount_col in OUTCOME_SUM_COLUMNS.items()
            ),
        )
        .selectExpr(
            "*", "line.*", f"IF(line IS NULL, '{CHARGES}', '{REJECTED}') AS outcome"
        )
        .drop("line")
    )


def outcome_columns(outcomes: DataFrame) -> dict[str, list[str]]:
    """Return the column names that apply to each outcome."""
    excluded_cols = {"outcome", "account_key", *OUTCOME_SUM_COLUMNS}
    return {
        CHARGES: [*charge_key(outcomes), "line_count", *OUTCOME_SUM_COLUMNS],
        REJECTED: [name for name in outcomes.columns if name not in excluded_cols],
    }


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized outcomes into charges, as from `sum_charges`, and rejected lines."""
    charges, rejected = (
        outcomes.where(F.col("outcome") == outcome).selectExpr(*columns)
        for outcome, columns in outcome_columns(outcomes).items()
    )
    return charges.withColumnsRenamed(OUTCOME_SUM_COLUMNS), rejected

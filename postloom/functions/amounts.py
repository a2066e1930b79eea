"""Monetary expressions. Amounts are exact decimals, so totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.schemas import TOTAL_TYPE


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching `where`. Nulls and empty groups count as 0."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def totals(*amount_cols: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in amount_cols]


def vat_rate(vat_code: Column, rules: PostingRules = DEFAULT_RULES) -> Column:
    """Return the rate for a VAT code, or null if the rules define none."""
    return F.coalesce(
        *[F.when(vat_code == vat.vat_code, vat.rate) for vat in rules.vat_classes]
    )


def net_from_vat(
    billed_net: Column,
    vat: Column,
    vat_code: Column,
    rules: PostingRules = DEFAULT_RULES,
) -> Column:
    """Compute net as VAT divided by its rate, falling back to the billed net if there is no rate.

    The ledger validates VAT against net on every line. Sums of separately rounded invoice lines
    would fail that check, so the net is derived from the VAT.
    """
    return F.coalesce(vat / vat_rate(vat_code, rules), billed_net).cast(TOTAL_TYPE)


def gross_amount(net: Column, vat: Column) -> Column:
    """Return posted net plus VAT. The gross amount on the invoice is not used."""
    return (net + vat).cast(TOTAL_TYPE)


def tax_code(vat_code: Column, rules: PostingRules = DEFAULT_RULES) -> Column:
    """Map a supplier's VAT code to the ledger's tax code."""
    cases = [
        F.when(vat_code == vat.vat_code, vat.tax_code) for vat in rules.vat_classes
    ]
    return F.coalesce(*cases, F.lit(rules.untaxed_code))


def is_large_residual(
    residual: Column | str, rules: PostingRules = DEFAULT_RULES
) -> Column:
    """Check whether billed and recomputed net differ by more than the rounding tolerance."""
    return F.abs(residual) > rules.residual_limit

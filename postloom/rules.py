"""Accounting constants that determine how an invoice is posted."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class VatClass:
    """A supplier's VAT code, its rate, and the corresponding ledger tax code."""

    vat_code: int
    rate: Decimal
    tax_code: int


@dataclass(frozen=True)
class PostingRules:
    """Chart-of-accounts settings. The defaults are the values that the ledger import expects."""

    # VAT codes whose net amount is recomputed from VAT. All others keep the billed net.
    vat_classes: tuple[VatClass, ...] = (
        VatClass(vat_code=2, rate=Decimal("0.25"), tax_code=1),
        VatClass(vat_code=4, rate=Decimal("0.12"), tax_code=13),
    )
    untaxed_code: int = 0

    # One customer is a separate company with its own balancing segment.
    separate_customer: int = 99389
    separate_segment: str = "000726"
    common_segment: str = "000020"

    # Where the residual between billed and recomputed net is posted, and its warning threshold.
    rounding_account: str = "779000"
    rounding_process: str = "0000"
    rounding_text: str = "Ørediff"
    residual_limit: Decimal = Decimal(100)


DEFAULT_RULES = PostingRules()

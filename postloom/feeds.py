"""Configuration for the two invoice line feeds.

Both feeds share one query plan. Rows carry a `feed` column, and feed-specific expressions are
selected per row with `case_by_feed`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom import schemas

ACCOUNT_COLUMNS = tuple(field.name for field in schemas.ACCOUNT_FIELDS)


@dataclass(frozen=True)
class Feed:
    """Input and posting configuration for one feed.

    `account_columns` must all be populated for a mapping row to be valid. `line_order` lists the
    columns that identify posting lines within an invoice, in the sort order used to number them.
    `rounding_month` is the date pattern in the rounding line's comment.
    """

    name: str
    sheet: schemas.Sheet
    mapping: schemas.Sheet
    mapping_file: str
    padded_codes: bool
    account_columns: tuple[str, ...]
    line_order: tuple[str, ...]
    rounding_month: str


LEASE = Feed(
    name="lease",
    sheet=schemas.LEASE_SHEET,
    mapping=schemas.LEASE_ACCOUNTS,
    mapping_file="mapping_nols.xlsx",
    padded_codes=True,
    account_columns=ACCOUNT_COLUMNS,
    line_order=("unit_no", "prepaid", *ACCOUNT_COLUMNS, "vat_code", "customer_no"),
    rounding_month="yyyy - MM",
)
PASS_ON = Feed(
    name="pass_on",
    sheet=schemas.PASS_ON_SHEET,
    mapping=schemas.PASS_ON_ACCOUNTS,
    mapping_file="mapping_pass_on.xlsx",
    padded_codes=False,
    account_columns=("charge_desc", *ACCOUNT_COLUMNS),
    line_order=(
        "account_text",
        "unit_no",
        "customer_no",
        "vat_code",
        "charge_desc",
        "account",
        "account_name",
        "process",
        "process_name",
    ),
    rounding_month="yyyy_MM",
)
FEEDS = (LEASE, PASS_ON)


def in_feed(feed: Feed) -> Column:
    """Return a predicate matching the rows of this feed."""
    return F.col("feed") == feed.name


def case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Build a CASE expression that selects the result of `build_expr` for each row's feed."""
    return F.when(in_feed(LEASE), build_expr(LEASE)).otherwise(build_expr(PASS_ON))

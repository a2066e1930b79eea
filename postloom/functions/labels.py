"""Expressions for the codes and text fields on invoice lines and postings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.feeds import case_by_feed
from postloom.functions.periods import next_month
from postloom.rules import DEFAULT_RULES, PostingRules

# All 29 whitespace characters, up to U+3000. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_code(code: Column | str) -> Column:
    """Trim surrounding whitespace from a charge code, preserving case and inner spaces."""
    return F.btrim(code, F.lit(WHITE_SPACE))


def json_quote(text: Column) -> Column:
    """Encode text as single-line JSON, so nulls, empty strings and line breaks are visible."""
    return F.regexp_replace(F.to_json(F.array(text)), r"\A\[|\]\z", "")


def balancing_segment(
    customer_no: Column, rules: PostingRules = DEFAULT_RULES
) -> Column:
    """Map a customer number to its company's ledger segment."""
    is_separate_customer = customer_no == rules.separate_customer
    return F.when(is_separate_customer, rules.separate_segment).otherwise(
        rules.common_segment
    )


def line_comment(account_text: Column, prepaid: Column, run_date: Column) -> Column:
    """Build a charge line's comment from the expense month and the account text."""
    expense_month = F.when(prepaid, next_month(run_date)).otherwise(run_date)
    return F.concat(F.date_format(expense_month, "yyyy_MM_"), account_text)


def rounding_comment(run_date: Column, rules: PostingRules = DEFAULT_RULES) -> Column:
    """Build a rounding line's comment, using the feed's month format."""
    month = case_by_feed(lambda feed: F.date_format(run_date, feed.rounding_month))
    return F.concat(month, F.lit(f"_{rules.rounding_text}"))

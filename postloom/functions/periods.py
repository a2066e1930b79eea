"""Month and accrual expressions. A month is represented by the date of its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A period starts with yyyyMM, where the year is 1900 or later.
BILLING_MONTH_PATTERN = "^(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])"
# The ledger import's accrual start uses the month number as the day too, e.g. 07.07.2023.
ACCRUAL_START_FORMAT = "MM.MM.yyyy"
SECONDS_PER_DAY = 86_400


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def next_month(date_col: Column | str) -> Column:
    """Return the first day of the following month."""
    return F.add_months(month_of(date_col), 1)


def month_index(date_col: Column | str) -> Column:
    """Convert a date to an integer month index, where consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def billing_month(period: Column) -> Column:
    """Parse the month from a period's yyyyMM prefix, or return null if it is invalid."""
    year = period.substr(1, 4).cast("int")
    month = period.substr(5, 2).cast("int")
    return F.when(
        period.rlike(BILLING_MONTH_PATTERN), F.make_date(year, month, F.lit(1))
    )


def prepaid_prefix(run_date: Column) -> Column:
    """Return the yyyyMM period prefix for the month after the run date."""
    prepaid_date = F.add_months(run_date, 1)
    return F.lpad(
        (F.year(prepaid_date) * 100 + F.month(prepaid_date)).cast("string"), 6, "0"
    )


def accrual_fields(prepaid: Column, run_date: Column) -> dict[str, Column]:
    """Return the accrual start and period count for prepaid lines; both are null otherwise."""
    return {
        "accrual_start": F.when(
            prepaid, F.date_format(next_month(run_date), ACCRUAL_START_FORMAT)
        ),
        "accrual_periods": F.when(prepaid, 1),
    }

"""Date and calendar key expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_key(date_col: Column | str) -> Column:
    """Extract the ``yyyy-MM`` key from a date's ISO string."""
    return F.substring_index(date_col, "-", 2)


def is_valid_month_key(text: Column | str) -> Column:
    """Check whether a string is a well-formed ``yyyy-MM`` key."""
    return F.regexp_like(text, F.lit(_MONTH_PATTERN))


def first_day(month: Column | str) -> Column:
    """Return the first day of a ``yyyy-MM`` month, or null if the key is malformed."""
    return F.when(is_valid_month_key(month), F.concat(month, F.lit("-01"))).cast("date")


def month_number(month: Column | str) -> Column:
    """Convert a ``yyyy-MM`` key to a sequential month index."""
    year, month_of_year = (
        F.substring_index(month, "-", index).cast("int") for index in (1, -1)
    )
    return year * 12 + month_of_year


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the date's month."""
    return F.dayofmonth(F.last_day(date_col))


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_micros(F.unix_date(date_col).cast("bigint") * MICROS_PER_DAY)

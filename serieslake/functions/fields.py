"""Parse a record's two string fields as a date and a number. Invalid input never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

# Match exactly dd/MM/yyyy. Year 0000 is rejected because the calendar has no year 0.
DATE_REGEX = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse `text` as a dd/MM/yyyy date, or return null. Independent of time zone and parser policy."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(DATE_REGEX), iso_text.try_cast("date"))


def parse_value(text: Column) -> Column:
    """Parse `text` as a double, or return null. Spaces, signs, exponents, NaN and Infinity are accepted."""
    return text.try_cast("double")


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so a relational database can store the value."""
    return when(is_finite(value), value)


def growth_factor(percent: Column) -> Column:
    """Convert a percentage change to a multiplier."""
    return 1 + percent / 100

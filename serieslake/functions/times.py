"""Date and time arithmetic. Timestamps are UTC stored as `timestamp_ntz`; nothing depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, hour, lit, make_dt_interval, month, year

SECONDS_PER_DAY = 86_400


def day_start(day: date | Column) -> Column:
    """Return the timestamp at the start of `day`."""
    return lit(day).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return day_start(timestamp.cast("date")) + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)")


def month_index(day: Column) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def year_from_index(index: Column) -> Column:
    return floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    return (index % 12 + 1).cast("int")


def year_and_month(index_col: str = "month") -> list[Column]:
    """Derive the `ano` and `mes` columns from a `month_index` column."""
    return [
        year_from_index(col(index_col)).alias("ano"),
        month_from_index(col(index_col)).alias("mes"),
    ]

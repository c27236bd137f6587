"""Parse raw records and deduplicate deliveries to one value per day or month.

Deliveries are skewed: one polled series can account for a third of them, yet has at most one observation per day.
Jobs therefore apply these aggregations first, so per-series windows and arrays are bounded by the number of dates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from serieslake.functions.fields import is_finite, parse_date, parse_value
from serieslake.functions.times import month_index
from serieslake.operators.frames import evaluate_once
from serieslake.operators.latest import latest
from serieslake.period import LOAD_PERIOD, Period
from serieslake.sources.registry import MONTH_END, PASS_THROUGH, filter_by_rule

OBSERVATION_KEY = ["chave", "data"]
DELIVERY_ORDER = ["received_at", "record_id"]
RAW_TEXT_COLUMNS = {"data": "data_text", "valor": "valor_text"}


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse `data` and `valor` independently, setting malformed fields to null. A null input `valor` is valid.

    The raw text is kept in `data_text` and `valor_text`. `reason` holds the rejection reason, or null if valid.
    """
    parsed = evaluate_once(
        raw.withColumnsRenamed(RAW_TEXT_COLUMNS),
        data=parse_date(col("data_text")),
        valor=parse_value(col("valor_text")),
    )
    return parsed.withColumn(
        "reason", rejection_reason(col("data"), col("valor"), col("valor_text"))
    )


def rejection_reason(day: Column, value: Column, value_text: Column) -> Column:
    """Return the rejection reason for a record's parsed `day` and `value`, or null if the record is valid."""
    bad_date = day.isNull()
    bad_value = value.isNull() & value_text.isNotNull()
    return (
        when(bad_date & bad_value, "bad_date_and_value")
        .when(bad_date, "bad_date")
        .when(bad_value, "bad_value")
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_records`."""
    return records.filter(col("reason").isNull()).drop(
        "reason", *RAW_TEXT_COLUMNS.values()
    )


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records from the output of `parse_records`, as raw text with their `reason`."""
    return restore_raw_columns(records.filter(col("reason").isNotNull()))


def restore_raw_columns(records: DataFrame) -> DataFrame:
    """Replace the parsed `data` and `valor` columns with their original raw text."""
    return records.drop(*RAW_TEXT_COLUMNS).withColumnsRenamed(
        {raw_name: name for name, raw_name in RAW_TEXT_COLUMNS.items()}
    )


def with_arrival_date(deliveries: DataFrame) -> DataFrame:
    """Add `received_on`, the arrival date used to partition stored deliveries."""
    return deliveries.withColumn("received_on", col("received_at").cast("date"))


def get_measurements(raw: DataFrame, period: Period | None = LOAD_PERIOD) -> DataFrame:
    """Return valid records with a finite value and a date in `period`. Pass None to skip the date filter."""
    records = filter_accepted(parse_records(raw)).filter(is_finite(col("valor")))
    return records.filter(period.holds("data")) if period else records


def drop_future_dated(records: DataFrame) -> DataFrame:
    """Drop parsed deliveries dated after their arrival date, which always indicates an error."""
    return records.filter(col("data") <= col("received_at").cast("date"))


def observations(deliveries: DataFrame, period: Period = LOAD_PERIOD) -> DataFrame:
    """Return the latest delivered measurement per series and day, as `chave`, `data` and `valor`."""
    return latest(
        get_measurements(deliveries, period), OBSERVATION_KEY, DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)


def monthly_values(deliveries: DataFrame, period: Period = LOAD_PERIOD) -> DataFrame:
    """Return the latest observation per series and month, as `chave`, `month` (a month index) and `valor`."""
    measurements = get_measurements(deliveries, period).withColumn(
        "month", month_index(col("data"))
    )
    return latest(measurements, ["chave", "month"], ["data", *DELIVERY_ORDER]).select(
        "chave", "month", "valor"
    )


def daily_rates(
    registry: DataFrame, deliveries: DataFrame, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Return `observations` for the interest rate series, in percent per day."""
    return filter_by_rule(
        deliveries, registry, MONTH_END, step=partial(observations, period=period)
    )


def monthly_prices(
    registry: DataFrame, deliveries: DataFrame, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Return `monthly_values` for the price series, in percent per month."""
    return filter_by_rule(
        deliveries, registry, PASS_THROUGH, step=partial(monthly_values, period=period)
    )

"""Enrich business events with rate and price data. Each event has a timestamp `ts` and an amount `value`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lead,
    product,
    sequence,
    struct,
    unix_date,
)

from serieslake.functions.fields import growth_factor
from serieslake.functions.times import month_index
from serieslake.operators.ordered import as_of_join_backward
from serieslake.period import Period
from serieslake.plans.records import (
    DELIVERY_ORDER,
    get_measurements,
    monthly_values,
    observations,
    drop_future_dated,
    parse_records,
    restore_raw_columns,
)


def join_rate_as_of(
    events: DataFrame, deliveries: DataFrame, rate_key: str
) -> DataFrame:
    """As-of join each event to the latest `rate_key` rate received by the event time, and compute one day's interest.

    Later revisions never change an event's rate, and records dated after their arrival time are ignored.
    """
    records = get_measurements(deliveries.filter(col("chave") == rate_key), period=None)
    quotes = drop_future_dated(records).select(
        col("received_at").alias("ts"),
        struct("data", *DELIVERY_ORDER, "valor").alias("quote"),
    )
    return as_of_join_backward(
        events.select("event_id", "ts", "value"), quotes, [], "ts", "quote"
    ).select(
        "event_id",
        "ts",
        col("quote.data").alias("rate_date"),
        col("quote.valor").alias("rate"),
        (col("value") * col("quote.valor") / 100).alias("day_interest"),
    )


def restate_amounts(
    events: DataFrame,
    deliveries: DataFrame,
    rate_key: str,
    price_key: str,
    period: Period,
) -> DataFrame:
    """Restate each event's amount as of the latest data, once with accrued interest and once adjusted for inflation.

    The event's day and month are included in full. A restated amount is null if the event is outside the date range of
    the corresponding series. Records dated after their arrival time are ignored.
    """
    valid_deliveries = restore_raw_columns(
        drop_future_dated(parse_records(deliveries))
    ).select(*deliveries.columns)
    rates = observations(valid_deliveries.filter(col("chave") == rate_key), period)
    prices = monthly_values(valid_deliveries.filter(col("chave") == price_key), period)
    interest = _compute_growth_to_end(rates, unix_date("data")).toDF("day", "interest")
    inflation = _compute_growth_to_end(prices, col("month")).toDF("month", "inflation")
    # Both lookup tables have at most one row per day of the period, so broadcast them to avoid shuffling the events.
    return (
        events.withColumns(
            {"day": unix_date(col("ts").cast("date")), "month": month_index(col("ts"))}
        )
        .join(broadcast(interest), "day", "left")
        .join(broadcast(inflation), "month", "left")
        .select(
            "event_id",
            "ts",
            (col("value") * col("interest")).alias("with_interest"),
            (col("value") * col("inflation")).alias("in_current_prices"),
        )
    )


def _compute_growth_to_end(series: DataFrame, time_step: Column) -> DataFrame:
    """Compute the cumulative growth factor from each time step to the end of the series. Gaps count as zero growth."""
    desc_window = Window.partitionBy("chave").orderBy(desc("step"))
    backfill_start = coalesce(lead("step").over(desc_window) + 1, "step")
    factor = product(growth_factor(col("valor"))).over(desc_window)
    return (
        series.filter(col("valor") > -100)
        .withColumn("step", time_step)
        .withColumns({"first_step_served": backfill_start, "factor": factor})
        .select(explode(sequence("first_step_served", "step")), "factor")
    )

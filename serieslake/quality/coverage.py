"""Completeness and freshness checks: gaps, incomplete months, stale series, and expected release dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    get,
    lag,
    last_day,
    lit,
    max_by,
    median,
    month,
    posexplode,
    row_number,
    sequence,
    sort_array,
    trunc,
    weekday,
    when,
    year,
    zeroifnull,
)

from serieslake.functions.times import month_index, day_start
from serieslake.operators.latest import latest
from serieslake.period import Period
from serieslake.plans.records import (
    DELIVERY_ORDER,
    OBSERVATION_KEY,
    filter_accepted,
    get_measurements,
    drop_future_dated,
    parse_records,
)
from serieslake.sources.registry import MONTH_END, PASS_THROUGH, filter_by_rule

# Freshness thresholds: a daily or monthly series is overdue once its latest observation is older than this.
DAILY_MAX_AGE_DAYS = 7
MONTHLY_MAX_AGE_DAYS = 80
SATURDAY = 5


def business_days(holidays: DataFrame, period: Period) -> DataFrame:
    """Return non-holiday weekdays in a `data` column. At most 262 rows per year, so it is safe to broadcast."""
    weekdays = _all_days(holidays, period).filter(weekday("data") < SATURDAY)
    return weekdays.join(holidays.select(col("dia").alias("data")), "data", "left_anti")


def find_gaps(
    registry: DataFrame, deliveries: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Find each run of missing business days (or months, for monthly series) between two observations."""
    observed_dates = (
        get_measurements(deliveries, period).select(*OBSERVATION_KEY).distinct()
    )
    covered_periods = observed_dates.join(
        registry.select("chave", "regra"), "chave"
    ).join(broadcast(_build_calendar_steps(holidays, period)), ["regra", "data"])
    series_window = Window.partitionBy("chave").orderBy("data")
    return covered_periods.select(
        "chave",
        lag("next_start").over(series_window).alias("gap_start"),
        col("previous_start").alias("gap_end"),
        (col("step") - lag("step").over(series_window) - 1).alias("missing_periods"),
    ).filter(col("missing_periods") > 0)


def month_coverage(
    registry: DataFrame, deliveries: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Return each month-end rate with its month's total and covered business days and an `is_closed` flag."""

    def get_latest_per_day(raw: DataFrame) -> DataFrame:
        return latest(
            filter_accepted(parse_records(raw)).filter(period.holds("data")),
            OBSERVATION_KEY,
            DELIVERY_ORDER,
        )

    calendar = business_days(holidays, period)
    month_columns = [year("data").alias("ano"), month("data").alias("mes")]
    monthly_calendar = calendar.groupBy(*month_columns).agg(
        count("*").alias("business_days"), F.max("data").alias("last_business_day")
    )
    return (
        filter_by_rule(deliveries, registry, MONTH_END, step=get_latest_per_day)
        .join(
            broadcast(calendar.withColumn("is_business_day", lit(True))), "data", "left"
        )
        .groupBy("chave", *month_columns)
        .agg(
            max_by("valor", "data").alias("valor_mensal"),
            F.max("data").alias("source_date"),
            count("is_business_day").alias("covered_days"),
        )
        .join(broadcast(monthly_calendar), ["ano", "mes"], "left")
        .select(
            "chave",
            "ano",
            "mes",
            "valor_mensal",
            "source_date",
            zeroifnull("business_days").cast("int").alias("business_days"),
            col("covered_days").cast("int"),
            coalesce(col("source_date") >= col("last_business_day"), lit(True)).alias(
                "is_closed"
            ),
        )
    )


def check_freshness(
    registry: DataFrame, deliveries: DataFrame, links: DataFrame, report_date: date
) -> DataFrame:
    """Label each registered series 'fresh', 'overdue', 'retired' or 'never' delivered at the start of `report_date`."""
    measurements = get_measurements(
        deliveries.filter(col("received_at") < day_start(report_date)), period=None
    )
    latest_by_series = (
        measurements.filter(col("data") < report_date)
        .groupBy("chave")
        .agg(
            F.max("data").alias("last_date"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("age_days", datediff(lit(report_date), "last_date"))
    )
    max_age_days = when(col("regra") == MONTH_END, DAILY_MAX_AGE_DAYS).otherwise(
        MONTHLY_MAX_AGE_DAYS
    )
    freshness_status = (
        when(col("is_retired"), "retired")
        .when(col("last_date").isNull(), "never")
        .when(col("age_days") > max_age_days, "overdue")
        .otherwise("fresh")
    )
    return (
        registry.join(latest_by_series, "chave", "left")
        .join(links.select("chave", lit(True).alias("is_retired")), "chave", "left")
        .select(*latest_by_series.columns, freshness_status.alias("freshness"))
    )


def estimate_next_releases(
    registry: DataFrame,
    deliveries: DataFrame,
    period: Period,
    lookback_releases: int = 12,
) -> DataFrame:
    """Estimate each price series' next release date from the median delay of its last `lookback_releases` releases.

    A month's release date is the day its first value arrives, ignoring future-dated records.
    """

    def get_release_dates(raw: DataFrame) -> DataFrame:
        grouped_by_month = drop_future_dated(get_measurements(raw, period)).groupBy(
            "chave", last_day("data").alias("month_end")
        )
        return grouped_by_month.agg(
            F.min("received_at").cast("date").alias("released_on")
        )

    recency_rank = row_number().over(
        Window.partitionBy("chave").orderBy(desc("month_end"))
    )
    return (
        filter_by_rule(deliveries, registry, PASS_THROUGH, step=get_release_dates)
        .withColumn("age", recency_rank)
        .filter(col("age") <= lookback_releases)
        .groupBy("chave")
        .agg(
            max_by("released_on", "month_end").alias("last_released_on"),
            ceil(median(datediff("released_on", "month_end")))
            .cast("int")
            .alias("usual_delay_days"),
            date_add(F.max("month_end"), 1).alias("next_month"),
        )
        .withColumn("expected_on", date_add(last_day("next_month"), "usual_delay_days"))
    )


def _all_days(holidays: DataFrame, period: Period) -> DataFrame:
    days = sequence(lit(period.first_day), lit(period.last_day))
    return holidays.sparkSession.range(1, numPartitions=1).select(
        explode(days).alias("data")
    )


def _build_calendar_steps(holidays: DataFrame, period: Period) -> DataFrame:
    """Map each rule and applicable date to its business day or month index (`step`) and adjacent step start dates.

    The lookup table has at most two rows per day in `period`.
    """

    def select_step_columns(
        days: DataFrame,
        rule: str,
        step: Column,
        previous_start: Column,
        next_start: Column,
    ) -> DataFrame:
        columns = {
            "regra": lit(rule),
            "step": step,
            "previous_start": previous_start,
            "next_start": next_start,
        }
        return days.select(
            "data", *(column.alias(name) for name, column in columns.items())
        )

    sorted_days = business_days(holidays, period).agg(
        sort_array(collect_list("data")).alias("days")
    )
    indexed_days = sorted_days.select(
        "days", posexplode("days").alias("number", "data")
    )
    day_index = col("number")
    month_start = trunc("data", "month")
    daily = select_step_columns(
        indexed_days,
        MONTH_END,
        day_index,
        get("days", day_index - 1),
        get("days", day_index + 1),
    )
    monthly = select_step_columns(
        _all_days(holidays, period),
        PASS_THROUGH,
        month_index(month_start),
        add_months(month_start, -1),
        add_months(month_start, 1),
    )
    return daily.unionByName(monthly)

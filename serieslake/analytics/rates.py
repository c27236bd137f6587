"""Daily interest rates. `rates` always has one row per series and day, with `chave`, `data` and `valor`."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nanvl,
    product,
    sequence,
    stddev_samp,
    trunc,
    when,
)

from serieslake.functions.fields import growth_factor
from serieslake.functions.times import month_index, year_and_month

BUSINESS_DAYS_PER_YEAR = 252
GRAINS = ("month", "quarter", "year")


def roll_up_rates(rates: DataFrame) -> DataFrame:
    """Compute the open, close, min, max and mean rate per month, then roll the months up to quarters and years."""
    monthly = rates.groupBy("chave", trunc("data", "month").alias("month")).agg(
        count("*").alias("days"),
        min_by("valor", "data").alias("open"),
        max_by("valor", "data").alias("close"),
        F.min("valor").alias("low"),
        F.max("valor").alias("high"),
        F.sum("valor").alias("total"),
    )
    return (
        monthly.withColumn("grain", explode(lit(list(GRAINS))))
        .groupBy("chave", "grain", expr("trunc(month, grain)").alias("period_start"))
        .agg(
            F.sum("days").alias("day_count"),
            min_by("open", "month").alias("open_value"),
            max_by("close", "month").alias("close_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            (F.sum("total") / F.sum("days")).alias("mean_value"),
        )
    )


def forward_fill(rates: DataFrame) -> DataFrame:
    """Forward-fill missing calendar days between the first and last observation of each series."""
    days_in_effect = coalesce(
        datediff(lead("data").over(_date_window()), "data"), lit(1)
    )
    return (
        rates.withColumns({"source_date": col("data"), "days_in_force": days_in_effect})
        .withColumn("age_days", explode(sequence(lit(0), col("days_in_force") - 1)))
        .select(
            "chave",
            date_add("data", "age_days").alias("data"),
            "valor",
            "source_date",
            "age_days",
        )
    )


def find_constant_rate_spells(rates: DataFrame) -> DataFrame:
    """Collapse consecutive equal observations into runs, each with the previous value and the direction of change.

    Each run's end is derived from the start of the next, so one sort is enough and tasks need no aggregation hash table.
    """
    value = col("valor")
    previous = col("previous_value")
    position = col("position")
    date_window = _date_window()
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = rates.withColumns(
        {
            "position": F.row_number().over(date_window),
            "previous_value": lag("valor").over(date_window),
            "previous_date": lag("data").over(date_window),
            "last_date": F.max("data").over(full_window),
            "observations": count("*").over(full_window),
        }
    ).filter((position == 1) | (value != previous))
    return run_starts.select(
        "chave",
        col("data").alias("start_date"),
        coalesce(lead("previous_date").over(date_window), "last_date").alias(
            "end_date"
        ),
        (
            coalesce(lead(position).over(date_window), col("observations") + 1)
            - position
        ).alias("day_count"),
        value,
        previous,
        when(value > previous, "up").when(value < previous, "down").alias("direction"),
    )


def compute_rolling_volatility(rates: DataFrame, window_size: int = 21) -> DataFrame:
    """Add the daily change, plus the mean value and standard deviation of changes over the last `window_size` rows."""
    rolling_window = _date_window().rowsBetween(1 - window_size, Window.currentRow)
    row_number = F.row_number().over(_date_window())
    # Changes that overflow a double would produce NaN, so report infinity instead.
    stddev = nanvl(stddev_samp("day_change").over(rolling_window), lit(float("inf")))
    return rates.withColumn(
        "day_change", col("valor") - lag("valor").over(_date_window())
    ).withColumns(
        {
            f"mean_{window_size}": when(
                row_number >= window_size, avg("valor").over(rolling_window)
            ),
            f"volatility_{window_size}": when(row_number > window_size, stddev),
        }
    )


def compute_monthly_factors(rates: DataFrame) -> DataFrame:
    """Compute the compound growth factor per `month`. Losses of 100% or more cannot be compounded and are excluded."""
    return (
        rates.filter(col("valor") > -100)
        .groupBy("chave", month_index(col("data")).alias("month"))
        .agg(
            count("*").alias("day_count"),
            product(growth_factor(col("valor"))).alias("month_factor"),
        )
    )


def compound_rates(rates: DataFrame) -> DataFrame:
    """Compute each month's effective factor and annualize it on a business-day basis."""
    annual_factor = F.pow(
        "month_factor", BUSINESS_DAYS_PER_YEAR / col("day_count")
    ).alias("annual_factor")
    return compute_monthly_factors(rates).select(
        "chave", *year_and_month(), "day_count", "month_factor", annual_factor
    )


def _date_window() -> WindowSpec:
    return Window.partitionBy("chave").orderBy("data")

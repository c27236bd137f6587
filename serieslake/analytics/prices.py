"""Monthly price changes. `prices` always has one row per series and month, with `chave`, `month` and `valor`."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    last,
    least,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from serieslake.functions.fields import growth_factor
from serieslake.functions.times import month_from_index, year_from_index, year_and_month
from serieslake.operators.ordered import with_running_total
from serieslake.scratch import materialize

# The trimmed mean drops 1 / TRIM_DIVISOR of the values from each tail.
TRIM_DIVISOR = 5


def compute_cumulative_factors(prices: DataFrame) -> DataFrame:
    """Compute year-to-date and trailing 12-month factors. A factor is null if any month in its window is missing."""
    month = col("month")
    ytd_window = Window.partitionBy("chave", year_from_index(month)).orderBy("month")

    def compound_over(window: WindowSpec, required_months: Column | int) -> Column:
        return when(
            count("*").over(window) == required_months,
            product(growth_factor(col("valor"))).over(window),
        )

    return (
        _filter_compoundable(prices)
        .withColumn(
            "factor_12m",
            compound_over(_month_window().rangeBetween(-11, Window.currentRow), 12),
        )
        .withColumn("factor_ytd", compound_over(ytd_window, month_from_index(month)))
        .select(
            "chave",
            *year_and_month(),
            col("valor").alias("valor_mensal"),
            "factor_ytd",
            "factor_12m",
        )
    )


def compute_chain_index(prices: DataFrame) -> DataFrame:
    """Compute a base-100 chained index and the factor that converts each month's amounts to the latest month's prices."""
    running_window = _month_window()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    missing_months = (
        col("month")
        - F.min("month").over(running_window)
        + 1
        - row_number().over(running_window)
    )
    levels = _filter_compoundable(prices).withColumns(
        {
            "index_level": 100
            * product(growth_factor(col("valor"))).over(running_window),
            "missing_months": missing_months,
        }
    )
    correction = try_divide(last("index_level").over(full_window), "index_level").alias(
        "correction_factor"
    )
    return levels.select(
        "chave", *year_and_month(), "index_level", correction, "missing_months"
    )


def compute_diffusion(prices: DataFrame) -> DataFrame:
    """Compute each month's share of rising series and the exact median and trimmed mean of the price changes.

    To avoid collecting a month's values in one task, distinct values are counted and ranked across the cluster. Each
    value is then weighted by the number of its ranks that remain after trimming.
    """
    counts = materialize(prices.groupBy("month", "valor").count())
    totals = counts.groupBy("month").agg(F.sum("count").alias("series_count"))
    ranked = with_running_total(counts, ["month"], ["valor"], "count", "last_rank")
    series_count = col("series_count")

    def trimmed_mean(trim_per_tail: Column) -> Column:
        rank_offset = col("last_rank") - col("count")
        rank_overlap = least("last_rank", series_count - trim_per_tail) - greatest(
            rank_offset, trim_per_tail
        )
        weight = greatest(rank_overlap, lit(0))
        return F.sum(weight * col("valor")) / F.sum(weight)

    # The totals have one row per month of the period, so they are small enough to broadcast.
    return (
        ranked.join(broadcast(totals), "month")
        .groupBy(*year_and_month(), "series_count")
        .agg(
            (
                F.sum(when(col("valor") > 0, col("count")).otherwise(0)) / series_count
            ).alias("rising_share"),
            trimmed_mean(floor((series_count - 1) / 2)).alias("median_value"),
            trimmed_mean(floor(series_count / TRIM_DIVISOR)).alias("trimmed_mean"),
        )
    )


def seasonally_adjust(prices: DataFrame) -> DataFrame:
    """Apply classical additive decomposition, using a centred 12-month moving average as the trend.

    Series without all 12 seasonal effects are dropped. Every window is within one series, so they share one shuffle.
    """
    outer, inner = (
        _month_window().rangeBetween(-half_width, half_width) for half_width in (6, 5)
    )
    trend = when(
        count("*").over(outer) == 13,
        (F.sum("valor").over(outer) + F.sum("valor").over(inner)) / 24,
    )
    season_window = Window.partitionBy("chave", month_from_index(col("month")))
    series_window = Window.partitionBy("chave")
    deduplicated_effect = when(col("month") == col("first_of_season"), col("effect"))
    return (
        prices.withColumn("trend", trend)
        .withColumns(
            {
                "effect": avg(col("valor") - col("trend")).over(season_window),
                "first_of_season": F.min("month").over(season_window),
            }
        )
        .withColumns(
            {
                "effects": count(deduplicated_effect).over(series_window),
                "seasonal": col("effect")
                - avg(deduplicated_effect).over(series_window),
            }
        )
        .filter(col("effects") == 12)
        .select(
            "chave",
            *year_and_month(),
            col("valor").alias("valor_mensal"),
            "trend",
            "seasonal",
            (col("valor") - col("seasonal")).alias("adjusted"),
        )
    )


def _filter_compoundable(prices: DataFrame) -> DataFrame:
    """Drop months with a decrease of 100% or more. They cannot be compounded and are treated as missing."""
    return prices.filter(col("valor") > -100)


def _month_window() -> WindowSpec:
    return Window.partitionBy("chave").orderBy("month")

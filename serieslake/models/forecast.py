"""Forecast monthly price changes as a seasonal effect plus a level that reverts from its recent to its long-run value.

Every component is a median, so historical outliers such as a misplaced decimal point do not distort the forecast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    median,
    percentile_approx,
    sequence,
    struct,
    when,
    zeroifnull,
)

from serieslake.functions.fields import finite_or_null
from serieslake.functions.times import month_from_index, year_from_index
from serieslake.lake import Lake
from serieslake.period import Period

# Monthly decay factor for the gap between the recent level and the long-run level.
PERSISTENCE = 0.85


def fit_seasonal_models(
    prices: DataFrame, year: int, min_observations: int = 36
) -> DataFrame:
    """Fit one model per series on data before `year`, requiring `min_observations`, including one in the prior year.

    `effects` holds the 12 seasonal effects, `level` and `recent_level` the seasonally adjusted level over all years and
    over the last year, `spread` the median absolute residual, and `baseline` the unadjusted median.
    """
    month = col("month")
    history = prices.withColumns(
        {"ano": year_from_index(month), "mes": month_from_index(month)}
    ).filter(col("ano") < year)
    # Apply the coarsest window first, so that the finer windows reuse its shuffle.
    series_window = Window.partitionBy("chave")
    deseasonalized = col("valor") - col("effect")
    is_eligible = (count("*").over(series_window) >= min_observations) & (
        F.max("ano").over(series_window) == year - 1
    )
    components = (
        history.withColumn("qualifies", is_eligible)
        .filter("qualifies")
        .withColumn(
            "year_median", median("valor").over(Window.partitionBy("chave", "ano"))
        )
        .withColumn(
            "effect",
            median(col("valor") - col("year_median")).over(
                Window.partitionBy("chave", "mes")
            ),
        )
        .withColumn("level", median(deseasonalized).over(series_window))
    )
    effects = (
        zeroifnull(F.max(when(col("mes") == mes, col("effect"))))
        for mes in range(1, 13)
    )
    return components.groupBy("chave").agg(
        array(*effects).alias("effects"),
        F.max("level").alias("level"),
        median(when(col("ano") == year - 1, deseasonalized)).alias("recent_level"),
        median(F.abs(deseasonalized - col("level"))).alias("spread"),
        median("valor").alias("baseline"),
    )


def seasonal_norm(calendar_month: Column) -> Column:
    """Return the expected value for a calendar month: the long-run level plus the month's seasonal effect."""
    return col("level") + element_at("effects", calendar_month)


def forecast_year(
    prices: DataFrame, lake: Lake, year: int, horizon: int = 6
) -> DataFrame:
    """Forecast the first `horizon` months of `year`, and save the fitted models and their error metrics.

    Each row has the `forecast` and, if published, the `actual` value.
    """
    models = lake.keep("models/forecast", fit_seasonal_models(prices, year))
    forecasts = _build_forecasts(models, prices, year, horizon)
    lake.keep("reports/forecast", forecasts.agg(*median_errors("forecast", "baseline")))
    return forecasts.select("chave", "ano", "mes", "forecast", "actual")


def backtest(prices: DataFrame, years: Period, horizon: int = 6) -> DataFrame:
    """Return monthly `median_errors` for the model and the baseline, forecasting from the start of each of `years`.

    All origins are fitted in one pass: every series is replicated per origin and shifted to align it to the last year.
    """
    last_year = years.last_year
    shifted_prices = prices.withColumn("origin", explode(years.years())).select(
        struct("chave", "origin").alias("chave"),
        (col("month") + 12 * (last_year - col("origin"))).alias("month"),
        "valor",
    )
    forecasts = _build_forecasts(
        fit_seasonal_models(shifted_prices, last_year),
        shifted_prices,
        last_year,
        horizon,
    )
    return forecasts.groupBy(col("chave.origin").alias("ano"), "mes").agg(
        *median_errors("forecast", "baseline")
    )


def median_errors(*prediction_cols: str) -> list[Column]:
    """Return aggregates for the non-null `actual` count and each column's approximate median absolute error."""
    abs_errors = {
        f"{name}_error": F.abs(col(name) - col("actual")) for name in prediction_cols
    }
    medians = (
        percentile_approx(error, 0.5).alias(name) for name, error in abs_errors.items()
    )
    return [count("actual").alias("scored_rows"), *medians]


def _build_forecasts(
    models: DataFrame, prices: DataFrame, year: int, horizon: int
) -> DataFrame:
    level_adjustment = F.pow(PERSISTENCE, "mes") * (col("recent_level") - col("level"))
    estimate = coalesce(
        finite_or_null(seasonal_norm(col("mes")) + level_adjustment), "baseline"
    )
    return (
        models.withColumn("mes", explode(sequence(lit(1), lit(horizon))))
        .withColumns(
            {
                "ano": lit(year),
                "month": 12 * year + col("mes") - 1,
                "forecast": estimate,
            }
        )
        .join(prices.withColumnRenamed("valor", "actual"), ["chave", "month"], "left")
    )

"""Estimate the pass-through from the headline rate to each daily rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)


def regress_on_headline(
    rates: DataFrame, headline: DataFrame, min_days: int = 10
) -> DataFrame:
    """Fit an OLS regression of each rate on the same-day headline rate, returning slope, intercept and R-squared.

    `headline` holds a single series with at most one observation per day of the period, so it is safe to broadcast.
    """
    headline_by_day = broadcast(headline.select("data", col("valor").alias("x")))
    pairs = rates.withColumnRenamed("valor", "y").join(headline_by_day, "data")
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    fits = pairs.groupBy("chave").agg(
        count("*").alias("day_count"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
    )
    return fits.filter((col("day_count") >= min_days) & col("slope").isNotNull())

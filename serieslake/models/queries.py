"""Entry points that run the models on a directory of input tables. Model artifacts are written to a new lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from serieslake.lake import Lake
from serieslake.models import (
    comovement,
    fetch_failures,
    forecast,
    nowcast,
    pass_through,
    trend,
)
from serieslake.period import LOAD_PERIOD, Period
from serieslake.plans.records import (
    daily_rates,
    monthly_prices,
    monthly_values,
    observations,
)
from serieslake.scratch import materialize
from serieslake.sources.registry import HEADLINE_RATE
from serieslake.sources.tables import Tables

RECENT_YEARS = Period(2023, 2025)


def trend_cycle_split(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Decompose each registered series' monthly values into trend and cycle, interpolating the trend across gaps."""
    tables = Tables(spark, data_dir)
    return trend.extract_trend(
        monthly_values(tables.records, period).join(
            tables.registry, "chave", "left_semi"
        )
    )


def rate_pass_through_fit(
    spark: SparkSession,
    data_dir: str,
    headline: str = HEADLINE_RATE,
    period: Period = LOAD_PERIOD,
) -> DataFrame:
    """Estimate the pass-through from the headline rate to each of the other daily rates."""
    tables = Tables(spark, data_dir)
    is_headline = col("chave") == headline
    other_rates = daily_rates(
        tables.registry, tables.records.filter(~is_headline), period
    )
    return pass_through.regress_on_headline(
        other_rates, observations(tables.records.filter(is_headline), period)
    )


def approx_similar_series(
    spark: SparkSession, data_dir: str, window: Period = RECENT_YEARS
) -> DataFrame:
    """Find each price series' five approximate nearest neighbours by correlation, as proxies and cross-checks."""
    tables = Tables(spark, data_dir)
    return comovement.find_similar_series(
        monthly_prices(tables.registry, tables.records, window), window
    )


def seasonal_clusters(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Cluster the price series by the shape of their seasonal pattern."""
    tables = Tables(spark, data_dir)
    profiles = comovement.build_seasonal_profiles(
        monthly_prices(tables.registry, tables.records, period)
    )
    return comovement.cluster_profiles(profiles, Lake.fresh(spark))


def common_price_factor(
    spark: SparkSession, data_dir: str, window: Period = RECENT_YEARS
) -> DataFrame:
    """Extract the common factor of all price series as their first principal component."""
    tables = Tables(spark, data_dir)
    extended_window = Period(window.first_year - 1, window.last_year)
    return comovement.compute_common_factor(
        monthly_prices(tables.registry, tables.records, extended_window), window
    )


def monthly_forecast(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Forecast the first six months of the period's last year for each price series, training on earlier years."""
    tables = Tables(spark, data_dir)
    prices = materialize(monthly_prices(tables.registry, tables.records, period))
    return forecast.forecast_year(prices, Lake.fresh(spark), period.last_year)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    years: Period = RECENT_YEARS,
    period: Period = LOAD_PERIOD,
) -> DataFrame:
    """Backtest the forecast model on earlier years to measure its accuracy at each horizon."""
    tables = Tables(spark, data_dir)
    return forecast.backtest(
        materialize(monthly_prices(tables.registry, tables.records, period)), years
    )


def mixed_frequency_nowcast(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Nowcast each unpublished month of the period's last year from daily rates and already published series."""
    tables = Tables(spark, data_dir)
    return nowcast.nowcast_year(
        tables.registry, tables.records, Lake.fresh(spark), period.last_year
    )


def fetch_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Train a request failure model on the calls before `cutoff` and score the remaining calls."""
    return fetch_failures.train_and_score_calls(
        Tables(spark, data_dir).responses, Lake.fresh(spark), cutoff
    )

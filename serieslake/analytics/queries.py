"""Analytics queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.analytics import events, lineage, panels, prices, rates, volumes
from serieslake.period import LOAD_PERIOD, Period
from serieslake.plans.records import (
    daily_rates,
    monthly_prices,
    monthly_values,
    observations,
)
from serieslake.sources.registry import HEADLINE_PRICES, HEADLINE_RATE
from serieslake.sources.tables import Tables


def period_rollup(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Return the open, close, min, max and mean rate per month, quarter and year."""
    return rates.roll_up_rates(_load_daily_rates(spark, data_dir, period))


def daily_forward_fill(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Forward-fill each daily rate so that every calendar day has a value."""
    return rates.forward_fill(_load_daily_rates(spark, data_dir, period))


def rate_change_spells(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Collapse daily rates into runs of constant value, with the date and direction of each change."""
    return rates.find_constant_rate_spells(_load_daily_rates(spark, data_dir, period))


def rolling_rate_volatility(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Compute each daily rate's moving average and the volatility of its changes over about one business month."""
    return rates.compute_rolling_volatility(_load_daily_rates(spark, data_dir, period))


def monthly_compounded_rate(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Compound daily rates into effective monthly and annualized rates."""
    return rates.compound_rates(_load_daily_rates(spark, data_dir, period))


def events_rate_in_force(
    spark: SparkSession, data_dir: str, key: str = HEADLINE_RATE
) -> DataFrame:
    """Join each business event to the headline rate known at event time, with no look-ahead."""
    tables = Tables(spark, data_dir)
    return events.join_rate_as_of(tables.events, tables.records, key)


def events_restated_value(
    spark: SparkSession,
    data_dir: str,
    rate_key: str = HEADLINE_RATE,
    price_key: str = HEADLINE_PRICES,
    period: Period = LOAD_PERIOD,
) -> DataFrame:
    """Restate each business event's amount at current value, using the headline rate and headline inflation."""
    tables = Tables(spark, data_dir)
    return events.restate_amounts(
        tables.events, tables.records, rate_key, price_key, period
    )


def accumulated_variation(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Compound monthly price changes over the year to date and the trailing 12 months."""
    return prices.compute_cumulative_factors(
        _load_monthly_prices(spark, data_dir, period)
    )


def chained_price_index(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Build a chained index from monthly price changes, with an inflation adjustment factor for historical amounts."""
    return prices.compute_chain_index(_load_monthly_prices(spark, data_dir, period))


def price_diffusion(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Compute the monthly price diffusion index, with the median and trimmed mean as core inflation measures."""
    return prices.compute_diffusion(_load_monthly_prices(spark, data_dir, period))


def seasonal_adjustment(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Seasonally adjust each price series using classical additive decomposition."""
    return prices.seasonally_adjust(_load_monthly_prices(spark, data_dir, period))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily and monthly series into one wide table with a column per month."""
    tables = Tables(spark, data_dir)
    return panels.build_wide_panel(tables.registry, tables.records)


def real_monthly_rate(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Compute the inflation-adjusted monthly interest rate for every rate/price pair in the same load group."""
    tables = Tables(spark, data_dir)
    return panels.compute_real_rates(
        tables.registry, observations(tables.records, period)
    )


def rate_price_lag_correlation(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Correlate month-end rates with price changes in the same group up to 12 months later."""
    tables = Tables(spark, data_dir)
    return panels.compute_lag_correlations(
        tables.registry, monthly_values(tables.records, period)
    )


def succession_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired key to its current successor, following rename chains of any length."""
    tables = Tables(spark, data_dir)
    return lineage.resolve_successions(tables.links, tables.registry)


def spliced_history(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Backfill each current series with the history of the retired series it replaced."""
    tables = Tables(spark, data_dir)
    successions = lineage.resolve_successions(tables.links, tables.registry)
    return lineage.splice_series(successions, tables.records, period)


def mirror_series_groups(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Group duplicate series in the registry by matching identical yearly files."""
    tables = Tables(spark, data_dir)
    return lineage.find_mirror_groups(tables.registry, tables.files, period)


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from record date to arrival, to size a load's lookback window for late-arriving data."""
    tables = Tables(spark, data_dir)
    return volumes.estimate_delivery_lag_quantiles(tables.registry, tables.records)


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observations received per month, per year and overall."""
    return volumes.estimate_distinct_arrivals(Tables(spark, data_dir).records)


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in each year's deliveries, such as series that are polled too often."""
    return volumes.find_heavy_hitters(Tables(spark, data_dir).records)


def _load_daily_rates(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    tables = Tables(spark, data_dir)
    return daily_rates(tables.registry, tables.records, period)


def _load_monthly_prices(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return monthly_prices(tables.registry, tables.records, period)

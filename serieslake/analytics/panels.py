"""Panel tables and comparisons of rate and price series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    product,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from serieslake.functions.fields import growth_factor
from serieslake.functions.naming import indicator_tag
from serieslake.functions.times import month_index, year_and_month
from serieslake.operators.pairs import salted_join
from serieslake.operators.timelines import to_timelines
from serieslake.plans.rules import delivered_month_ends
from serieslake.scratch import materialize
from serieslake.sources.registry import (
    MONTH_END,
    PASS_THROUGH,
    RULES,
    has_known_rule,
    filter_by_rule,
)

PAIR_KEYS = ["rate_chave", "price_chave"]


def build_wide_panel(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with each month's last value in columns `m01` to `m12`."""
    month_ends = filter_by_rule(deliveries, registry, *RULES, step=delivered_month_ends)
    month_columns = {
        f"m{month:02d}": when(col("mes") == month, col("valor_mensal"))
        for month in range(1, 13)
    }
    return month_ends.groupBy("chave", "ano").agg(
        indicator_tag(),
        *(F.max(value).alias(name) for name, value in month_columns.items()),
        count("*").cast("int").alias("month_count"),
    )


def compute_real_rates(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """Divide each month's compounded interest factor by its price factor, for every rate/price pair within a group."""
    factor = growth_factor(col("valor"))
    factors = (
        observations.filter(col("valor") > -100)
        .groupBy("chave", month_index(col("data")).alias("month"))
        .agg(
            struct(
                product(factor).alias("compounded"),
                max_by(factor, "data").alias("latest"),
            ).alias("factor")
        )
    )
    aligned = _align_lagged_months(
        _pair_series_by_group(registry, factors, "factor").withColumn(
            "lag_months", lit(0)
        )
    )
    nominal = col("rate.compounded")
    price = col("price.latest")
    return aligned.select(
        *PAIR_KEYS,
        *year_and_month(),
        nominal.alias("nominal_factor"),
        price.alias("price_factor"),
        (nominal / price).alias("real_factor"),
    )


def compute_lag_correlations(
    registry: DataFrame, monthly: DataFrame, max_lag: int = 12, min_months: int = 24
) -> DataFrame:
    """Compute each rate's Pearson correlation with each price series in its group, 0 to `max_lag` months later."""
    lags = explode(sequence(lit(0), lit(max_lag)))
    aligned = _align_lagged_months(
        _pair_series_by_group(registry, monthly, "valor").withColumn("lag_months", lags)
    )
    has_variance = (F.min("rate") < F.max("rate")) & (F.min("price") < F.max("price"))
    pearson = try_divide(
        covar_pop("rate", "price"), stddev_pop("rate") * stddev_pop("price")
    )
    return (
        aligned.groupBy(*PAIR_KEYS, "lag_months")
        .agg(
            count("*").alias("month_count"),
            when(has_variance, pearson).alias("correlation"),
        )
        .filter(col("month_count") >= min_months)
    )


def _pair_series_by_group(
    registry: DataFrame, monthly: DataFrame, value_col: str
) -> DataFrame:
    """Join each rate timeline to every price timeline in the same group.

    The output requires all pairs. Each series is shuffled as a single row, and large groups are salted to limit skew.
    """
    series_groups = registry.filter(has_known_rule()).select("chave", "regra", "grupo")
    timelines = materialize(
        to_timelines(monthly, "chave", "month", value_col).join(series_groups, "chave")
    )

    def select_join_side(rule: str, prefix: str) -> DataFrame:
        prefixed_columns = (
            col(column).alias(f"{prefix}_{column}")
            for column in ("chave", "start", "values")
        )
        return timelines.filter(col("regra") == rule).select("grupo", *prefixed_columns)

    return salted_join(
        select_join_side(MONTH_END, "rate"),
        select_join_side(PASS_THROUGH, "price"),
        "grupo",
        *PAIR_KEYS,
    )


def _align_lagged_months(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per `month` that has both a `rate` and a `price` from `lag_months` later."""
    month = col("rate_start") + col("offset")
    price = get("price_values", month + col("lag_months") - col("price_start"))
    return (
        pairs.select("*", posexplode("rate_values").alias("offset", "rate"))
        .select(
            *PAIR_KEYS, "lag_months", month.alias("month"), "rate", price.alias("price")
        )
        .filter(col("rate").isNotNull() & col("price").isNotNull())
    )

"""Approximate statistics over all deliveries, used to size loads. Each aggregation uses fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from serieslake.functions.fields import parse_date
from serieslake.functions.times import (
    SECONDS_PER_DAY,
    month_index,
    seconds_between,
    day_start,
    year_and_month,
)
from serieslake.operators.frames import evaluate_once
from serieslake.operators.skew import lookup_join
from serieslake.sources.registry import has_known_rule

LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# With this many counters, the error in a key's count is below 0.05% of the total row count.
MAX_TRACKED_KEYS = 10_000


def estimate_delivery_lag_quantiles(
    registry: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Estimate quantiles of the lag in days from record date to arrival, per rule and arrival year."""
    lag_days = (
        seconds_between(day_start(col("day")), col("received_at")).cast("double")
        / SECONDS_PER_DAY
    )
    quantiles = percentile_approx(
        lag_days, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    rules = registry.filter(has_known_rule()).select("chave", "regra")
    return (
        lookup_join(deliveries, rules, "chave")
        .transform(evaluate_once, day=parse_date(col("data")))
        .dropna(subset="day")
        .groupBy("regra", year("received_at").alias("arrival_year"))
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def estimate_distinct_arrivals(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct keys and (key, date string) pairs per arrival month, year and 'all' by merging monthly sketches."""
    observation_hash = when(col("data").isNotNull(), xxhash64("chave", "data"))
    monthly_sketches = deliveries.groupBy(
        month_index(col("received_at")).alias("month")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("chave"), DISTINCT_PRECISION).alias("series"),
        hll_sketch_agg(observation_hash, DISTINCT_PRECISION).alias("observations"),
    )
    periods = array(
        format_string("%04d-%02d", "ano", "mes"),
        format_string("%04d", "ano"),
        lit("all"),
    )
    return (
        monthly_sketches.select("*", *year_and_month())
        .withColumn("arrival_period", explode(periods))
        .groupBy("arrival_period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_estimate"),
            hll_sketch_estimate(hll_union_agg("observations")).alias(
                "observation_estimate"
            ),
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find keys with at least `min_share` of an arrival year's rows. Counts are accurate to 0.05% of that year's rows."""
    top_k = math.ceil(1 / (min_share - 0.0005))
    top_keys = call_function(
        "approx_top_k", col("chave"), lit(top_k), lit(MAX_TRACKED_KEYS)
    )
    return (
        deliveries.groupBy(year("received_at").alias("arrival_year"))
        .agg(top_keys.alias("leaders"), count("*").alias("year_rows"))
        .select(
            "arrival_year",
            inline("leaders").alias("chave", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= min_share * col("year_rows"))
    )

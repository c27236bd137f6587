"""Nowcast a price series' monthly value before its release, updating the estimate as other series are published.

Each series has a bridge equation that regresses its surprise (first release minus seasonal norm) on three signals: its
own lagged surprise, the surprises of series already published, and the change in daily rates during the month. All
signals are point-in-time correct: they use only data received by the date of the estimate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    last_day,
    lead,
    lit,
    make_date,
    pandas_udf,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from serieslake.functions.times import (
    month_from_index,
    year_from_index,
    month_index,
    year_and_month,
)
from serieslake.lake import Lake
from serieslake.models.forecast import fit_seasonal_models, median_errors, seasonal_norm
from serieslake.operators.latest import get_earliest_per_key, latest
from serieslake.plans.records import DELIVERY_ORDER, get_measurements, drop_future_dated
from serieslake.scratch import materialize
from serieslake.sources.registry import MONTH_END, PASS_THROUGH, filter_by_rule

SERIES_MONTH_KEYS = ["chave", "month"]
SIGNALS = ("own_signal", "news_signal", "rate_signal")

# Clipping limits for surprises (in multiples of `spread`) and relative rate changes. Larger values are presumed typos.
MAX_SURPRISE = 6
MAX_RATE_MOVE = 0.25
# Pseudo-count of zero-surprise releases added when averaging a month's surprises into the news signal.
NEWS_PRIOR = 3
# Ridge penalty that shrinks weights towards zero, expressed as a pseudo-count of months with no effect.
WEIGHT_PRIOR = 12


def nowcast_year(
    registry: DataFrame, deliveries: DataFrame, lake: Lake, year: int
) -> DataFrame:
    """Train on releases before `year`, nowcast its months, and save the bridge equations and their error metrics.

    Returns one row per series, month and `as_of` date before the series' own release: the date the month's rates are
    complete, and each later date on which another series is published. `actual` is the series' first release, if any.
    """
    first_releases = materialize(
        filter_by_rule(deliveries, registry, PASS_THROUGH, step=_get_first_releases)
    )
    closes = filter_by_rule(deliveries, registry, MONTH_END, step=_get_on_time_closes)
    in_train_period = F.year("released_on") < year
    seasonal_models = materialize(
        fit_seasonal_models(first_releases.where(in_train_period), year)
    )
    surprises = materialize(_compute_surprises(first_releases, seasonal_models))
    updates = broadcast(
        materialize(_build_signal_updates(surprises, _compute_rate_moves(closes)))
    )

    # Join each training release to the signal values from just before it was published.
    train_surprises = surprises.where(in_train_period).withColumnRenamed(
        "released_on", "next_update"
    )
    train_examples = _with_own_signal(
        train_surprises.join(updates, ["month", "next_update"]), surprises
    )
    equations = lake.keep(
        "models/nowcast",
        seasonal_models.join(_fit_weights(train_examples), "chave", "left"),
    )

    # The join fan-out matches the output grain: each update for a month applies to every series not yet published.
    unpublished_months = (
        equations.withColumn(
            "month", explode(sequence(lit(12 * year), lit(12 * year + 11)))
        )
        .join(first_releases, SERIES_MONTH_KEYS, "left")
        .join(updates, "month")
        .where(col("released_on").isNull() | (col("as_of") < col("released_on")))
    )
    norm = seasonal_norm(month_from_index(col("month")))
    predicted_surprise = sum(
        col("weights")[i] * col(signal) for i, signal in enumerate(SIGNALS)
    )
    estimates = materialize(
        _with_own_signal(unpublished_months, surprises).select(
            "chave",
            *year_and_month(),
            "as_of",
            "published_series",
            norm.alias("seasonal_norm"),
            (norm + zeroifnull(predicted_surprise)).alias("nowcast"),
            col("valor").alias("actual"),
        )
    )
    lake.keep(
        "reports/nowcast", estimates.agg(*median_errors("nowcast", "seasonal_norm"))
    )
    return estimates


def _clip(value: Column, limit: Column) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _measurements_with_month(deliveries: DataFrame) -> DataFrame:
    return get_measurements(deliveries, period=None).withColumn(
        "month", month_index(col("data"))
    )


def _get_first_releases(deliveries: DataFrame) -> DataFrame:
    """Return the first delivered value and its release date for each series and month."""
    earliest = get_earliest_per_key(
        drop_future_dated(_measurements_with_month(deliveries)),
        SERIES_MONTH_KEYS,
        DELIVERY_ORDER,
    )
    return earliest.select(
        *SERIES_MONTH_KEYS,
        "valor",
        col("received_at").cast("date").alias("released_on"),
    )


def _get_on_time_closes(deliveries: DataFrame) -> DataFrame:
    """Return the latest record for each series and month, considering only records received within that month."""
    on_time = _measurements_with_month(deliveries).where(
        month_index(col("received_at")) == col("month")
    )
    return latest(on_time, SERIES_MONTH_KEYS, ["data", *DELIVERY_ORDER])


def _compute_surprises(releases: DataFrame, seasonal_models: DataFrame) -> DataFrame:
    surprise = _clip(
        col("valor") - seasonal_norm(month_from_index(col("month"))),
        MAX_SURPRISE * col("spread"),
    )
    return releases.join(seasonal_models, "chave").select(
        *SERIES_MONTH_KEYS, "released_on", surprise.alias("surprise")
    )


def _compute_rate_moves(closes: DataFrame) -> DataFrame:
    """Compute each month's mean relative change in daily rates and the date the last close was received."""
    previous_close = first("valor").over(
        Window.partitionBy("chave").orderBy("month").rangeBetween(-1, -1)
    )
    moves = closes.withColumn(
        "move", try_divide(col("valor") - previous_close, F.abs(previous_close))
    )
    return moves.groupBy("month").agg(
        avg(_clip(col("move"), lit(MAX_RATE_MOVE))).alias("rate_move"),
        F.max("received_at").cast("date").alias("rates_on"),
    )


def _build_signal_updates(surprises: DataFrame, rate_moves: DataFrame) -> DataFrame:
    """Build the signals shared by all series. The result is small: one row per month and date on which they change."""
    releases = surprises.groupBy("month", "released_on").agg(
        F.sum("surprise").alias("news"), count("*").alias("count")
    )
    month = col("month")
    month_end = last_day(
        make_date(year_from_index(month), month_from_index(month), lit(1))
    )
    month_window = Window.partitionBy("month")
    running_window = month_window.orderBy("as_of")
    published_count = zeroifnull(F.sum("count").over(running_window))
    return (
        releases.unionByName(rate_moves, allowMissingColumns=True)
        .withColumn(
            "as_of",
            greatest(
                "released_on", coalesce(F.max("rates_on").over(month_window), month_end)
            ),
        )
        .groupBy("month", "as_of")
        .agg(
            F.sum("news").alias("news"),
            F.sum("count").alias("count"),
            F.max("rate_move").alias("rate_move"),
        )
        .select(
            "month",
            "as_of",
            lead("as_of").over(running_window).alias("next_update"),
            published_count.alias("published_series"),
            (
                zeroifnull(F.sum("news").over(running_window))
                / (published_count + NEWS_PRIOR)
            ).alias("news_signal"),
            zeroifnull(F.max("rate_move").over(running_window)).alias("rate_signal"),
        )
    )


def _with_own_signal(df: DataFrame, surprises: DataFrame) -> DataFrame:
    lagged_surprises = surprises.select(
        "chave",
        (col("month") + 1).alias("month"),
        struct("released_on", "surprise").alias("previous"),
    )
    known_surprise = when(
        col("previous.released_on") <= col("as_of"), col("previous.surprise")
    )
    return df.join(lagged_surprises, SERIES_MONTH_KEYS, "left").withColumn(
        "own_signal", zeroifnull(known_surprise)
    )


def _fit_weights(train_examples: DataFrame) -> DataFrame:
    """Fit a ridge regression per series. Spark aggregates the normal equations; a UDF solves the small systems."""
    size = len(SIGNALS)

    @pandas_udf("array<double>")
    def solve_ridge(
        gram: pd.Series, moments: pd.Series, month_counts: pd.Series
    ) -> pd.Series:
        ridge = 1 + np.eye(size) * WEIGHT_PRIOR / month_counts.to_numpy()[:, None, None]
        systems = np.nan_to_num(
            np.stack(gram).reshape(-1, size, size) * ridge, posinf=0, neginf=0
        )
        return pd.Series(
            list(np.einsum("sij,sj->si", np.linalg.pinv(systems), np.stack(moments)))
        )

    gram = array(*(F.sum(col(a) * col(b)) for a in SIGNALS for b in SIGNALS))
    moments = array(*(F.sum(col(signal) * col("surprise")) for signal in SIGNALS))
    return train_examples.groupBy("chave").agg(
        solve_ridge(gram, moments, count("*")).alias("weights")
    )

"""Hodrick-Prescott decomposition of monthly series into trend and cycle components."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    pandas_udf,
    posexplode,
    size,
)

from serieslake.functions.times import year_and_month
from serieslake.operators.timelines import to_timelines

MONTHLY_SMOOTHING = 14_400
SECOND_DIFFERENCE = (1, -2, 1)


def extract_trend(
    monthly: DataFrame, smoothing: float = MONTHLY_SMOOTHING, min_observations: int = 24
) -> DataFrame:
    """Compute the `trend` for every month from a series' first observation to its last, including missing months.

    The trend minimises the sum of squared residuals plus `smoothing` times the sum of its squared second differences.
    """

    @pandas_udf("array<double>")
    def compute_trends(timelines: pd.Series) -> pd.Series:
        return pd.Series(apply_hp_filter(timelines.tolist(), smoothing))

    return (
        to_timelines(monthly, "chave", "month", "valor")
        .where(size(array_compact("values")) >= min_observations)
        .withColumn("trend", compute_trends("values"))
        .select(
            "chave",
            "start",
            posexplode(arrays_zip("values", "trend")).alias("offset", "point"),
        )
        .withColumn("month", col("start") + col("offset"))
        .select(
            "chave",
            *year_and_month(),
            col("point.values").alias("valor_mensal"),
            "point.trend",
            (col("point.values") - col("point.trend")).alias("cycle_value"),
        )
    )


def apply_hp_filter(timelines: list[np.ndarray], smoothing: float) -> list[np.ndarray]:
    """Return the Hodrick-Prescott trend of each series in a batch. NaN in the input marks a missing month.

    Each trend solves a symmetric pentadiagonal system, where `bands[k, t]` is the matrix entry for months t and t + k.
    Gaussian elimination iterates over the months and is vectorized across the batch.
    """
    lengths = np.array([len(timeline) for timeline in timelines])
    max_length = lengths.max()
    # Zero-pad shorter series. The penalty excludes the padding, so it does not affect their trends.
    values = np.zeros((max_length + 2, len(timelines)))
    for column, timeline in enumerate(timelines):
        values[: len(timeline), column] = timeline

    bands = np.zeros((3, *values.shape))
    bands[0] = ~np.isnan(values)
    penalty = smoothing * (np.arange(max_length)[:, None] + 2 < lengths)
    for start, first_weight in enumerate(SECOND_DIFFERENCE):
        for offset, second_weight in enumerate(SECOND_DIFFERENCE[start:]):
            bands[offset, start : start + max_length] += (
                first_weight * second_weight * penalty
            )

    trend = np.nan_to_num(values)
    for month in range(max_length):
        for offset in (1, 2):
            multiplier = bands[offset, month] / bands[0, month]
            bands[: 3 - offset, month + offset] -= multiplier * bands[offset:, month]
            trend[month + offset] -= multiplier * trend[month]
    for month in reversed(range(max_length)):
        solved_terms = (
            bands[1, month] * trend[month + 1] + bands[2, month] * trend[month + 2]
        )
        trend[month] = (trend[month] - solved_terms) / bands[0, month]
    return [trend[:length, column].copy() for column, length in enumerate(lengths)]

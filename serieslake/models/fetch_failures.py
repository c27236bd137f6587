"""Estimate request failure probability, so that loads can be scheduled around peak hours and failure-prone series.

The model is additive in log-odds: an intercept plus one effect each for the hour of day, series and requested year.
It is fitted from counts in one pass. It grows with the number of series, so it is kept in a table instead of in memory.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from serieslake.lake import Lake
from serieslake.operators.frames import split_by_time
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize
from serieslake.sources.service import REQUEST_KEY, succeeded

# Pseudo-count of calls used to smooth each level's failure rate towards the overall rate.
PRIOR_CALLS = 8
SCORE_BINS = 10_000


def train_and_score_calls(responses: DataFrame, lake: Lake, cutoff: date) -> DataFrame:
    """Train on the calls before `cutoff`, score the remaining calls, and save the model and its evaluation metrics."""
    calls = responses.select(
        "response_id", *REQUEST_KEY, "requested_at", (~succeeded()).alias("failed")
    ).distinct()
    train_calls, test_calls = split_by_time(
        materialize(calls), "requested_at", [cutoff]
    )
    model = lake.keep("models/fetch_failures", fit(train_calls))
    predictions = materialize(
        predict(model, test_calls).select(
            "response_id", "failed", "failure_probability"
        )
    )
    lake.keep("reports/fetch_failures", evaluate_predictions(predictions))
    return predictions


def fit(calls: DataFrame) -> DataFrame:
    """Estimate the `log_odds` effect of each `feature` and `level`. The 'overall' feature is the intercept."""
    call_count, failure_count = calls.agg(count("*"), count_if("failed")).first()
    overall_rate = lit((failure_count + 1) / (call_count + 2))
    smoothed_rate = (count_if("failed") + PRIOR_CALLS * overall_rate) / (
        count("*") + PRIOR_CALLS
    )
    features = _feature_columns()
    effects = (
        calls.withColumns(features)
        .unpivot("failed", list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg((_log_odds(smoothed_rate) - _log_odds(overall_rate)).alias("log_odds"))
    )
    intercept = calls.sparkSession.range(1, numPartitions=1).select(
        lit("overall"), lit(""), _log_odds(overall_rate)
    )
    return effects.union(intercept)


def predict(model: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `failure_probability` using only `id_serie`, `ano` and `requested_at`. Unseen levels have zero effect."""
    intercept = model.filter(col("feature") == "overall").select("log_odds").scalar()
    scored = calls.withColumn("score", intercept)
    for feature, level in _feature_columns().items():
        effects = model.filter(col("feature") == feature).select("level", "log_odds")
        with_level = scored.withColumn("level", level)
        if feature == "series":
            with_effect = lookup_join(with_level, effects, "level", "left")
        else:
            # Safe to broadcast: hour and year have low cardinality.
            with_effect = with_level.join(broadcast(effects), "level", "left")
        scored = with_effect.select(
            *calls.columns, (col("score") + zeroifnull("log_odds")).alias("score")
        )
    return scored.select(
        *calls.columns, (1 / (1 + exp(-col("score")))).alias("failure_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the call count, the actual and predicted failure rates, and the ROC AUC.

    The ROC curve is computed over `SCORE_BINS` probability bins, which limits the size of the unpartitioned window.
    """
    bins = predictions.groupBy(
        floor(col("failure_probability") * SCORE_BINS).alias("bin")
    ).agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("successes"),
        F.sum("failure_probability").alias("expected"),
    )
    successes_below = (
        F.sum("successes").over(Window.orderBy("bin")) - col("successes") / 2
    )
    failures = F.sum("failures")
    successes = F.sum("successes")
    return bins.withColumn("pairs_in_order", col("failures") * successes_below).agg(
        zeroifnull(failures + successes).alias("call_count"),
        (failures / (failures + successes)).alias("failure_share"),
        (F.sum("expected") / (failures + successes)).alias("mean_estimate"),
        try_divide(F.sum("pairs_in_order"), failures.cast("double") * successes).alias(
            "area_under_roc"
        ),
    )


def _feature_columns() -> dict[str, Column]:
    levels = {
        "hour": hour("requested_at"),
        "series": col("id_serie"),
        "year": col("ano"),
    }
    return {feature: level.cast("string") for feature, level in levels.items()}


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))

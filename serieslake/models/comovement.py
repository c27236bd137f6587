"""Co-movement analysis of price series: nearest neighbours, seasonal clustering and a common factor."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    get,
    lit,
    median,
)

from serieslake.functions.times import month_from_index, year_from_index, year_and_month
from serieslake.lake import Lake
from serieslake.operators import vectors
from serieslake.operators.neighbours import find_nearest_neighbours
from serieslake.operators.timelines import to_timelines
from serieslake.period import Period
from serieslake.scratch import materialize

# Vectors with a smaller range are treated as constant and cannot be standardized.
MIN_SPAN = 1e-9
PROFILES_PER_TASK = 10_000
CLUSTERING_SEEDS = (1, 2, 3)


def find_similar_series(
    prices: DataFrame, window: Period, neighbour_count: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours by correlation for each series that covers all of `window`."""
    non_constant = _build_complete_vectors(prices, window).filter(
        vectors.span(col("vector")) > 0
    )
    points = vectors.standardize(non_constant, "vector").withColumnRenamed(
        "chave", "id"
    )
    return find_nearest_neighbours(points, neighbour_count).neighbours.select(
        col("id").alias("chave"),
        col("rank").alias("neighbour_no"),
        "neighbour",
        col("similarity").alias("correlation"),
    )


def compute_common_factor(prices: DataFrame, window: Period) -> DataFrame:
    """Compute the first principal component of the series' year-over-year changes over the months of `window`."""
    size, vector = window.month_count, col("vector")
    yoy_changes = _build_complete_vectors(
        prices, Period(window.first_year - 1, window.last_year)
    ).withColumn(
        "vector",
        vectors.difference(F.slice(vector, 13, size), F.slice(vector, 1, size)),
    )
    standardized = vectors.standardize(
        yoy_changes.filter(vectors.span(vector) >= MIN_SPAN), "vector"
    )
    gram, series_count = vectors.gram_matrix(standardized, "vector", size)
    variance_ratios, components = np.linalg.eigh(gram / max(series_count, 1))
    factor = components[:, -1] * np.sign(
        components[np.abs(components[:, -1]).argmax(), -1]
    )
    return (
        prices.sparkSession.range(size if series_count else 0, numPartitions=1)
        .withColumn("month", col("id") + 12 * window.first_year)
        .select(
            *year_and_month(),
            get(lit(factor.tolist()), col("id").cast("int")).alias("factor_value"),
            lit(float(variance_ratios[-1])).alias("explained_share"),
            lit(series_count).cast("long").alias("series_count"),
        )
    )


def build_seasonal_profiles(prices: DataFrame, min_years: int = 3) -> DataFrame:
    """Build a standardized `vector` of 12 monthly medians for each series with at least `min_years` for every month."""
    medians = (
        prices.groupBy("chave", month_from_index(col("month")).alias("mes"))
        .agg(median("valor").alias("valor"), count("*").alias("years"))
        .filter(col("years") >= min_years)
    )
    profiles = _collect_complete_timelines(medians, "mes", 12)
    return vectors.standardize(
        profiles.filter(vectors.span(col("vector")) >= MIN_SPAN), "vector"
    )


def cluster_profiles(
    profiles: DataFrame, lake: Lake, cluster_count: int = 6
) -> DataFrame:
    """Run k-means on seasonal profiles, save the centroids, and return each series' `distance` to its centroid."""
    assignments = materialize(_assign_clusters(materialize(profiles), cluster_count))
    centroid = array(*(avg(col("vector")[month]) for month in range(12)))
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("series_count"), centroid.alias("profile")
    )
    distance = vectors.length(vectors.difference(col("vector"), col("profile")))
    # Safe to broadcast: there is only one row per cluster.
    saved_centroids = broadcast(lake.keep("models/seasonal_clusters", centroids))
    return assignments.join(saved_centroids, "cluster_id").select(
        "chave", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, cluster_count: int) -> DataFrame:
    """Assign clusters from the lowest-cost k-means run. Partitioning and order are deterministic, so results repeat."""
    profile_count = profiles.count()
    if profile_count == 0:
        return profiles.withColumn("cluster_id", lit(0))
    partitioned = profiles.repartition(
        math.ceil(profile_count / PROFILES_PER_TASK), "chave"
    ).sortWithinPartitions("chave")
    features = partitioned.withColumn("features", array_to_vector("vector"))
    # Unlike the block solver, the row solver handles inputs with fewer distinct profiles than clusters.
    k_means = KMeans(
        k=cluster_count, maxIter=200, tol=1e-9, solver="row", predictionCol="cluster_id"
    )
    models = (k_means.setSeed(seed).fit(features) for seed in CLUSTERING_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def _build_complete_vectors(prices: DataFrame, window: Period) -> DataFrame:
    prices_in_window = prices.filter(
        year_from_index(col("month")).between(window.first_year, window.last_year)
    )
    return _collect_complete_timelines(prices_in_window, "month", window.month_count)


def _collect_complete_timelines(df: DataFrame, time_col: str, size: int) -> DataFrame:
    timelines = to_timelines(df, "chave", time_col, "valor").select(
        "chave", col("values").alias("vector")
    )
    return timelines.filter(F.size(array_compact("vector")) == size)

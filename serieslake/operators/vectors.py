"""Vector operations on equal-length arrays of doubles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    hypot,
    lit,
    size,
    transform,
    try_divide,
    zip_with,
)

from serieslake.operators.frames import evaluate_once


def total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return aggregate(vector, lit(0.0), hypot)


def span(vector: Column) -> Column:
    """Return the range of the elements (maximum minus minimum)."""
    return array_max(vector) - array_min(vector)


def difference(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def standardize(df: DataFrame, vector_col: str) -> DataFrame:
    """Mean-centre each vector and scale it to unit norm. Vectors must not be constant.

    The dot product of two standardized vectors is the Pearson correlation of the originals.
    """
    vector = col(vector_col)
    with_mean = evaluate_once(df, _mean=total(vector) / size(vector))
    centred = with_mean.withColumn(
        vector_col, transform(vector, lambda x: x - col("_mean"))
    )
    with_norm = evaluate_once(centred, _length=length(vector))
    scaled = with_norm.withColumn(
        vector_col, transform(vector, lambda x: try_divide(x, "_length"))
    )
    return scaled.drop("_mean", "_length")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a NumPy matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def gram_matrix(df: DataFrame, vector_col: str, dim: int) -> tuple[np.ndarray, int]:
    """Return the sum of all vectors' outer products and the vector count. The driver collects only `dim**2` sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch[vector_col])
            sums = (matrix.T @ matrix).ravel()
            yield pa.record_batch(
                {
                    "cell": np.arange(sums.size),
                    "sum": sums,
                    "rows": np.full(sums.size, len(matrix)),
                }
            )

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_sums, "cell bigint, sum double, rows bigint"
    )
    gram, vector_count = np.zeros(dim * dim), 0
    for cell, value, row_count in (
        partial_sums.groupBy("cell").sum("sum", "rows").collect()
    ):
        gram[cell], vector_count = value, row_count
    return gram.reshape(dim, dim), vector_count

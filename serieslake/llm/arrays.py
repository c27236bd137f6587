"""Persist a trained model's few arrays as a Parquet table, so later jobs can apply it without retraining."""

from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write a new table with one row per array: its `name`, and its content in NumPy's `npy` format."""
    table = pa.table(
        {
            "name": list(arrays),
            "npy": [_to_npy_bytes(array) for array in arrays.values()],
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by `write_arrays`, keyed by name."""
    return {
        row.name: np.load(BytesIO(row.npy), allow_pickle=False)
        for row in spark.read.parquet(path).collect()
    }


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()

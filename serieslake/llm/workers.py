"""Run Python UDFs over texts in size-limited Arrow batches."""

from collections.abc import Callable
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
# Vectorized code creates several intermediate values per word and is fastest when they fit in the CPU cache.
SLICE_BYTES = 2**18


def prepare_text_column() -> Column:
    """Return the `text` column as UTF-8 bytes for Python workers, replacing null with empty bytes.

    Also sets the session's Arrow batch size limit if it is unset, because the default is too large for columns of
    whole documents.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return coalesce(col("text").cast("binary"), lit(b""))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column in chunks of about `slice_bytes`. Individual texts are never split."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in slice_by_size(pc.binary_length(texts), slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        prepare_text_column()
    )


def map_texts(func: Callable[[bytes], Any], result_type: str) -> Column:
    """Apply `func` to each text using `map_text_batches`. For a struct result, `func` can return a tuple."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_batches(
        lambda texts: pa.array([func(text) for text in texts.to_pylist()], arrow_type),
        result_type,
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast plain-data `args` and return a getter for tasks that computes `factory(*args)` once per worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary `values` and their start offsets, followed by the final end offset."""
    large_values = values.cast(pa.large_binary())
    _, offset_buffer, data = large_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten`, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: pa.Array, slice_bytes: int) -> list[slice]:
    """Split rows into consecutive slices whose total size exceeds `slice_bytes` by less than one row."""
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // slice_bytes)
        )
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]

"""Skew-aware joins and deduplication for raw data dominated by hot keys or duplicate rows.

Adaptive query execution (AQE) is not enough here: it detects skew by size in bytes, which misses duplicates because
they compress well, and it is disabled in stateful streaming queries.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A key with at least this fraction of all rows is hot, so there are at most a thousand hot keys.
HOT_SHARE = 0.001
# This many counters per possible hot key keeps the sketch error below half of HOT_SHARE, so no hot key is missed.
COUNTERS_PER_HOT_KEY = 6
MAX_SALTS = 64
# About 50 MB of narrow rows in a sort or a hash table.
ROWS_PER_TASK = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold. Does not run a job."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return execution.optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a `lookup` table with one row per key. Supports inner and left (outer, semi or anti) joins.

    If the lookup is too large to broadcast, only its hot-key rows are broadcast and the remaining keys are shuffled.
    `df` is then read three times, so it should be cheap to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    is_hot = _is_hot_key(df, keys)
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup, keys, how))


def filter_by_keys(stream: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a stream to the static table `keys` on all of that table's columns.

    A stream's hot keys are not known in advance, so every key is salted if the table is too large to broadcast.
    """
    if fits_broadcast(keys):
        return stream.join(keys, keys.columns, "left_semi")
    num_salts = min(stream.sparkSession.sparkContext.defaultParallelism, MAX_SALTS)
    salted = stream.withColumn("_salt", pmod(xxhash64(*stream.columns), num_salts))
    replicated_keys = keys.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated_keys, replicated_keys.columns, "left_semi").drop(
        "_salt"
    )


def deduplicate_stream(stream: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, assuming that rows with the same `dedup_keys` are identical in every column.

    Spark would shuffle all duplicates of a row to the task that holds its state, so each task first deduplicates
    within its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(dedup_keys)
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_func`, which must aggregate each key independently, to data where most keys have few rows.

    Map-side aggregation saves little for such keys, yet buffers or spills a whole input split. Only hot keys are
    pre-aggregated; the rest are shuffled directly into bounded partitions. `df` is read twice, or three times if it
    has hot keys.
    """
    row_count, is_hot = count_and_detect_hot_keys(df, keys)
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return reduce_func(df)
    return reduce_func(spread(df.filter(~is_hot), keys, num_partitions)).unionByName(
        reduce_func(df.filter(is_hot))
    )


def count_and_detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the row count and a predicate that matches every hot key, computed in a single pass.

    If no key is hot or nearly hot, the predicate is constant and the optimizer prunes any hot-key branch and its scan.
    """
    key_hash = xxhash64(*keys)
    max_hot_keys = ceil(1 / HOT_SHARE)
    sketch = call_function(
        "approx_top_k",
        key_hash,
        lit(2 * max_hot_keys),
        lit(COUNTERS_PER_HOT_KEY * max_hot_keys),
    )
    row_count, frequent_items = df.agg(count("*"), sketch).first()
    return row_count, key_hash.isin(
        [
            key
            for key, upper_bound in frequent_items
            if upper_bound >= HOT_SHARE * row_count
        ]
    )


def spread(df: DataFrame, keys: Sequence[str], num_partitions: int) -> DataFrame:
    """Repartition by `keys` into `num_partitions`, or one per core if that is more. AQE does not coalesce them."""
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hot-key predicate that may have false positives. Compares hashes, which are small for any key type."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hot_hashes = (
        df.select(expr(hash_expr).alias("key")).freqItems(["key"], HOT_SHARE).first()[0]
    )
    return (
        expr(f"{hash_expr} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else lit(False)
    )

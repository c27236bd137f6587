"""Order-dependent operators that tolerate skewed keys.

A window sends all rows of a key to one task. These operators instead split the rows into balanced range partitions,
called slices. Windows run within a slice, and a table of at most two rows per slice carries results across slice
boundaries. Keys must not be null.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from serieslake.operators.skew import ROWS_PER_TASK, count_and_detect_hot_keys, spread
from serieslake.scratch import materialize

SLICE_COLUMN = "_slice"
SortOrder = Sequence[str | Column]


def range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Partition into consecutive, balanced ranges of `columns`.

    Large groups of rows that tie on all columns are also split, unless their last column is null.
    """
    source_partition = when(col(columns[-1]).isNotNull(), spark_partition_id())
    return (
        df.withColumn("_origin", source_partition)
        .repartitionByRange(*columns, "_origin")
        .drop("_origin")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running total of `value_col` per key, including the current row."""
    return _with_running_aggregate(
        df,
        keys,
        order,
        value_col,
        output_col,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def as_of_join_backward(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add to each probe row the maximum `value_col` of its key's facts at or before its `time_col`."""
    return _as_of_join(
        probes,
        facts,
        keys,
        col(time_col).asc_nulls_first(),
        time_col,
        value_col,
        F.max,
        greatest,
    )


def as_of_join_forward(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add to each probe row the minimum `value_col` of its key's facts at or after its `time_col`."""
    return _as_of_join(
        probes,
        facts,
        keys,
        col(time_col).desc_nulls_first(),
        time_col,
        value_col,
        F.min,
        least,
    )


def run_length_encode(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Compress each key's rows into runs of equal `value_col`, where null equals null and NaN equals NaN.

    Returns the keys, a 1-based `run_no`, the value, `row_count`, and `run_start` and `next_start`: the first `order`
    column at the start of this run and the next. With `distinct`, rows are first deduplicated on keys, order and value.

    Only hot keys are sliced; the rest need one shuffle and no scratch table. Detecting hot keys takes an extra pass
    over `df`, so it should be cheap to read.
    """
    row_count, is_hot = count_and_detect_hot_keys(df, keys)
    hot_df = df.filter(is_hot)
    cold_df = spread(df.filter(~is_hot), keys, ceil(row_count / ROWS_PER_TASK))
    if distinct:
        hot_df = hot_df.dropDuplicates([*keys, *order, value_col])
        cold_df = _deduplicate_ties(cold_df, keys, [*order, value_col])
    cold_runs = _encode_local_runs(cold_df, keys, order, value_col).drop("is_last")
    return _encode_runs_across_slices(hot_df, keys, order, value_col).unionByName(
        cold_runs
    )


def _deduplicate_ties(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys` and `order`. Shares its sort with downstream windows and needs no hash table."""
    window = Window.partitionBy(*keys).orderBy(*order)
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _encode_runs_across_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    sliced = _assign_slice_ids(df, [*keys, *order])
    partition_cols = [*keys, SLICE_COLUMN]
    boundary_rows = _null_safe_broadcast_join(
        sliced, _get_boundary_keys(sliced, keys), keys, "left_semi"
    )
    adjustments = _compute_boundary_adjustments(
        _encode_local_runs(boundary_rows, partition_cols, order, value_col),
        keys,
        value_col,
    )
    is_continuation = (col("run_no") == 1) & coalesce("continues", lit(False))
    return (
        _null_safe_broadcast_join(
            _encode_local_runs(sliced, partition_cols, order, value_col),
            adjustments,
            partition_cols,
            "left",
        )
        .filter(~is_continuation)
        .select(
            *keys,
            (col("run_no") + zeroifnull("run_offset")).cast("int").alias("run_no"),
            value_col,
            (
                col("row_count") + zeroifnull(when(col("is_last"), col("overhang")))
            ).alias("row_count"),
            "run_start",
            when(col("is_last"), col("start_beyond"))
            .otherwise(col("next_start"))
            .alias("next_start"),
        )
    )


def _null_safe_broadcast_join(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join with null-safe equality, so a null key produces the same runs whether or not it is sliced."""
    key_aliases = {name: f"_small_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), conditions, how
    ).drop(*key_aliases.values())


def _assign_slice_ids(df: DataFrame, order: SortOrder) -> DataFrame:
    """Assign slice IDs. The result is materialized because range bounds are sampled and all readers must agree."""
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    return materialize(
        partitioned.drop("_origin").withColumn(SLICE_COLUMN, spark_partition_id())
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = _assign_slice_ids(df, [*keys, *order])
    partition_cols = [*keys, SLICE_COLUMN]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first key of a slice can have rows in an earlier slice, so there is at most one carry per slice.
    carries = (
        sliced.groupBy(*partition_cols)
        .agg(agg_func(value_col).alias("_whole"))
        .select(
            *partition_cols, agg_func("_whole").over(preceding_window).alias("_carry")
        )
        .filter(col("_carry").isNotNull())
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn("_own", agg_func(value_col).over(running_window))
        .join(broadcast(carries), partition_cols, "left")
        .withColumn(output_col, combine_func(col("_own"), col("_carry")))
        .drop(SLICE_COLUMN, "_own", "_carry")
    )


def _as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_order: Column,
    time_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    timed_facts = facts.filter(col(time_col).isNotNull()).select(
        *keys, time_col, value_col, lit(False).alias("_is_probe")
    )
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        timed_facts, allowMissingColumns=True
    )
    filled = _with_running_aggregate(
        timeline,
        keys,
        [time_order, "_is_probe"],
        value_col,
        value_col,
        agg_func,
        combine_func,
    )
    return filled.filter("_is_probe").select(*probes.columns, value_col)


def _get_boundary_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last key of each slice, the only one that can continue into a later slice."""
    return (
        df.groupBy(SLICE_COLUMN)
        .agg(F.max(struct(*keys)).alias("_key"))
        .select("_key.*")
    )


def _encode_local_runs(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "_position": row_number().over(window),
            "_before": lag(value_col).over(window),
            "_end": count("*").over(unbounded_window) + 1,
        }
    ).filter((col("_position") == 1) | ~col(value_col).eqNullSafe(col("_before")))
    next_position = lead("_position").over(window)
    return run_starts.select(
        *partition_cols,
        value_col,
        row_number().over(window).alias("run_no"),
        (coalesce(next_position, "_end") - col("_position")).alias("row_count"),
        col(order[0]).alias("run_start"),
        lead(order[0]).over(window).alias("next_start"),
        next_position.isNull().alias("is_last"),
    )


def _compute_boundary_adjustments(
    local_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the adjustments per key and slice needed to merge runs across slice boundaries.

    `continues` indicates that the slice's first run began in an earlier slice, and `run_offset` renumbers its runs.
    Its last run extends for `overhang` more rows, until the next run begins at `start_beyond`.
    """
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    run = struct(col(value_col).alias("value"), "row_count", "run_start", "next_start")
    slice_stats = (
        local_runs.groupBy(*keys, SLICE_COLUMN)
        .agg(
            count("*").alias("run_count"),
            F.sum("row_count").alias("size"),
            min_by(run, "run_no").alias("head"),
            max_by(value_col, "run_no").alias("tail"),
        )
        .withColumns(
            {
                "continues": (row_number().over(window) > 1)
                & lag("tail").over(window).eqNullSafe(col("head.value")),
                "rows_so_far": F.sum("size").over(running_window),
            }
        )
    )
    rows_before = col("rows_so_far") - col("size")
    first_run = struct(
        rows_before.alias("rows_before"), col("head.run_start").alias("start")
    )
    second_run = struct(
        (rows_before + col("head.row_count")).alias("rows_before"),
        col("head.next_start").alias("start"),
    )
    first_new_run = when(~col("continues"), first_run).when(
        col("run_count") > 1, second_run
    )
    next_run = F.min(first_new_run).over(following_window)
    run_end = coalesce(
        next_run["rows_before"], F.max("rows_so_far").over(following_window)
    )
    cumulative_runs = F.sum(col("run_count") - col("continues").cast("int")).over(
        running_window
    )
    return slice_stats.select(
        *keys,
        SLICE_COLUMN,
        "continues",
        (cumulative_runs - col("run_count")).alias("run_offset"),
        (run_end - col("rows_so_far")).alias("overhang"),
        next_run["start"].alias("start_beyond"),
    )

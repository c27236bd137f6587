"""Pack a short time series into one row, so that it can be joined or passed to numerical code as a unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)


def to_timelines(df: DataFrame, key: str, step_col: str, value_col: str) -> DataFrame:
    """Return one row per key, with its first step as `start` and a dense `values` array with nulls for missing steps.

    `step_col` holds an integer such as a month index. It must be unique within a key and span a bounded range.
    """
    points = col("points")

    def pad_preceding_gap(point: Column, index: Column) -> Column:
        gap_size = zeroifnull(point[step_col] - get(points, index - 1)[step_col] - 1)
        return concat(array_repeat(lit(None), gap_size), array(point[value_col]))

    packed = df.groupBy(key).agg(
        sort_array(collect_list(struct(step_col, value_col))).alias("points")
    )
    return packed.select(
        key,
        points[0][step_col].alias("start"),
        flatten(transform(points, pad_preceding_gap)).alias("values"),
    )

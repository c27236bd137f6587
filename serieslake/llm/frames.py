"""DataFrame helpers that add result columns without colliding with the caller's column names."""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

OutputsFn = Callable[[Column], dict[str, Column]]


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids may be null or repeated and documents may share a text."""
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def unique_column_name() -> str:
    return f"column_{uuid4().hex}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return transform(array(value), lambda x: func(x))[0]


def with_derived_columns(
    df: DataFrame, result: Column, outputs: OutputsFn
) -> DataFrame:
    """Compute the struct `result` for each row, and add the columns that `outputs` derives from it."""
    result_col = unique_column_name()
    return (
        df.withColumn(result_col, result)
        .withColumns(outputs(col(result_col)))
        .drop(result_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, outputs: OutputsFn
) -> DataFrame:
    """Left join `lookup_df` on its unique `key` and add the columns `outputs` derives from the match (null if none).

    The join key is computed first, so text needed only for the key is not shuffled.
    """
    key_col = unique_column_name()
    match_col = unique_column_name()
    struct_df = lookup_df.select(struct("*").alias(match_col))
    joined_df = df.withColumn(key_col, key).join(
        struct_df, col(key_col) == col(match_col)["key"], "left"
    )
    return joined_df.withColumns(outputs(col(match_col))).drop(key_col, match_col)


def deduplicate_selected_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of `df` for each matching `key` in the materialized table `keys_df`.

    Rows are shuffled once, after map-side deduplication. If `keys_df` is small, only matching rows are shuffled.
    """
    key_col = unique_column_name()
    # Match the stored key type exactly, so the join needs no cast and reuses the deduplication shuffle.
    keyed_df = df.withColumn(key_col, key.cast(keys_df.schema["key"].dataType))
    return (
        keyed_df.dropDuplicates([key_col])
        .join(keys_df.select(col("key").alias(key_col)), key_col, "left_semi")
        .drop(key_col)
    )


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from `text` in linear time. Return it unchanged if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )

"""Salted many-to-many joins that distribute skewed keys across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT_COLUMNS = ["_left_salt", "_right_salt"]


def salt_and_copartition(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, side: int
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMNS` to both sides and co-partition them, so each matching row pair shares exactly one salt bucket.

    A bucket holds about `side` rows from each side. Adaptive query execution detects skew by input size, so it misses
    keys with small inputs but expensive joins. Here each side is salted by its ID, with a salt count proportional to
    the key's row count, and replicated once per salt of the other side.
    """
    salt_counts = _compute_salt_counts(left, key, side, "_left_salts").join(
        _compute_salt_counts(right, key, side, "_right_salts"), key
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(
        df: DataFrame, left_salt: Column, right_salt: Column
    ) -> DataFrame:
        salted = df.join(salt_counts, key).select(
            *df.columns,
            left_salt.alias(SALT_COLUMNS[0]),
            right_salt.alias(SALT_COLUMNS[1])
        )
        return salted.repartition(num_partitions, key, *SALT_COLUMNS)

    return (
        salt_and_repartition(
            left, _hash_salt(left_id, "_left_salts"), _explode_salts("_right_salts")
        ),
        salt_and_repartition(
            right, _explode_salts("_left_salts"), _hash_salt(right_id, "_right_salts")
        ),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    side: int = 64,
) -> DataFrame:
    """Inner join on `key`, distributing each key's matches across tasks with `salt_and_copartition`."""
    salted_left, salted_right = salt_and_copartition(
        left, right, key, left_id, right_id, side
    )
    return salted_left.join(salted_right, [key, *SALT_COLUMNS]).drop(*SALT_COLUMNS)


def _compute_salt_counts(
    df: DataFrame, key: str, side: int, output_col: str
) -> DataFrame:
    return df.groupBy(key).agg(ceil(count("*") / side).alias(output_col))


def _hash_salt(id_col: str, salt_count_col: str) -> Column:
    return pmod(xxhash64(id_col), col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))

"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, unix_date
from pyspark.sql.types import StructType

from serieslake.functions.times import day_start

# Date range predicates are evaluated sequentially, so use an IN set lookup when there are more ranges than this.
MAX_DAY_SPANS = 16


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but never inlines a generator's input.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(row)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer can prune from downstream plans."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def build_date_filter(df: DataFrame, day: str, margin_days: int = 0) -> Column:
    """Build a pushdown predicate on the date column `day` that matches dates within `margin_days` of those in `df`.

    Only one row per distinct date is collected to the driver, so the collected data stays small.
    """
    ranges: list[list[int]] = []
    for (epoch_day,) in sorted(df.select(unix_date(day)).dropna().distinct().collect()):
        if ranges and epoch_day - margin_days <= ranges[-1][1] + 1:
            ranges[-1][1] = epoch_day + margin_days
        else:
            ranges.append([epoch_day - margin_days, epoch_day + margin_days])
    if len(ranges) > MAX_DAY_SPANS:
        days = (
            f"date_from_unix_date({epoch_day})"
            for low, high in ranges
            for epoch_day in range(low, high + 1)
        )
        return expr(f"`{day}` IN ({', '.join(days)})")
    predicates = (
        f"`{day}` >= date_from_unix_date({low}) AND `{day}` <= date_from_unix_date({high})"
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def split_by_time(
    frame: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split `frame` into consecutive batches: before the first cutoff, between adjacent cutoffs, and after the last."""
    boundary_checks = [
        lit(True),
        *(col(time_col) >= day_start(day) for day in sorted(cutoffs)),
        lit(False),
    ]
    return [
        frame.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_checks)
    ]

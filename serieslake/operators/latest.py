"""Deduplicate to one row per key, using an explicit sort order rather than arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order`.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _get_extreme_per_key(frame, keys, order, F.max)


def get_earliest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key according to `order`."""
    return _get_extreme_per_key(frame, keys, order, F.min)


def aggregate_in_order(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)` for struct aggregates, where Spark uses sort-based aggregation.

    Groups by the last key first, because it is usually a date and logs are already nearly sorted by date.
    """
    grouped = frame.groupBy(*reversed(keys)).agg(*aggregates)
    return grouped.select(*keys, *grouped.columns[len(keys) :])


def _get_extreme_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    fields = [*order, *(name for name in frame.columns if name not in (*keys, *order))]
    row = agg_func(struct(*fields))
    return aggregate_in_order(frame, keys, *(row[name].alias(name) for name in fields))

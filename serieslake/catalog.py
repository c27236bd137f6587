"""Catalog of built-in queries, keyed by name. Each takes a session and the directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from serieslake.analytics import queries as analytics
from serieslake.models import queries as models
from serieslake.plans import queries as plans
from serieslake.quality import queries as quality
from serieslake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

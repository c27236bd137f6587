"""The series registry: the source, storage location and monthly aggregation rule of each series.

The registry grows with the data, so it never gets a broadcast hint as a whole; Spark auto-broadcasts it while it fits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    isnull,
    lit,
)

from serieslake.operators.skew import fits_broadcast

REGISTRY_SCHEMA = "chave string, id_serie string, prefixo_arquivo string, nome_tabela_pg string, regra string, grupo string"
REQUIRED_COLUMNS = ("chave", "id_serie", "prefixo_arquivo", "nome_tabela_pg")

# Values of `regra`: daily rates keep each month's last value, monthly price changes pass through.
MONTH_END = "ultimo"
PASS_THROUGH = "repasse"
RULES = (MONTH_END, PASS_THROUGH)

# Keys of the headline series.
HEADLINE_RATE = "juro_base"
HEADLINE_PRICES = "precos_geral"

DEFAULT_GROUP = "todas"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a registry from a JSON array, a CSV file with a header, or Parquet.

    Series without a `grupo` share the default group, so they are published together or not at all.
    """
    reader = spark.read.schema(REGISTRY_SCHEMA).option("mode", "FAILFAST")
    if path.endswith(".json"):
        registry = reader.json(path, multiLine=True)
    elif path.endswith(".csv"):
        registry = reader.csv(path, header=True, enforceSchema=False)
    else:
        registry = reader.parquet(path)
    _validate_registry(registry)
    return registry.fillna({"grupo": DEFAULT_GROUP})


def has_known_rule() -> Column:
    """Return whether `regra` exactly matches one of `RULES`; never null."""
    return coalesce(col("regra").isin(*RULES), lit(False))


def get_keys_by_rule(registry: DataFrame, *rules: str) -> DataFrame:
    """Return the `chave` of each series whose rule is in `rules`."""
    return registry.filter(col("regra").isin(*rules)).select("chave")


def filter_by_rule(
    df: DataFrame,
    registry: DataFrame,
    *rules: str,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `filter_by_series` to the series whose rule is in `rules`."""
    return filter_by_series(df, get_keys_by_rule(registry, *rules), step)


def filter_by_series(
    df: DataFrame, keys: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep the rows whose `chave` is in `keys` and apply `step`, which must process each series independently.

    If `keys` is small enough to broadcast, filter first so that `step` skips all other series. Otherwise run `step`
    first to reduce the data, so the raw rows are never shuffled on their skewed join key.
    """
    if fits_broadcast(keys):
        return step(df.join(keys, "chave", "left_semi"))
    return step(df).join(keys, "chave", "left_semi")


def _validate_registry(registry: DataFrame) -> None:
    has_missing_value = exists(array(*REQUIRED_COLUMNS), isnull)
    keys = registry.groupBy("chave").agg(
        count("*").alias("entries"), bool_or(has_missing_value).alias("incomplete")
    )
    if invalid := keys.filter((col("entries") > 1) | col("incomplete")).first():
        reason = (
            f"lacks one of {', '.join(REQUIRED_COLUMNS)}"
            if invalid.incomplete
            else "is listed more than once"
        )
        raise ValueError(f"series {invalid.chave!r} {reason}")

"""Validate the registry for internal consistency and against delivered data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    lit,
    lower,
    trim,
    trunc,
    when,
)

from serieslake.operators.prefixes import explode_prefixes
from serieslake.plans.documents import PREFIX_COLUMN
from serieslake.plans.records import OBSERVATION_KEY, filter_accepted, parse_records
from serieslake.sources.registry import MONTH_END, PASS_THROUGH, has_known_rule

CONFLICT_KEY = ["problem", "value"]


def find_registry_problems(registry: DataFrame) -> DataFrame:
    """Return one row per series and `problem`, with the count and minimum key of the series it conflicts with."""
    unknown_rules = registry.filter(~has_known_rule()).select(
        "chave",
        lit("unknown_rule").alias("problem"),
        lit(0).cast("long").alias("other_count"),
    )
    return _find_conflicts(_get_series_identifiers(registry)).unionByName(
        unknown_rules, allowMissingColumns=True
    )


def find_mismatched_rules(
    registry: DataFrame, deliveries: DataFrame, min_months: int = 3
) -> DataFrame:
    """Return the series whose rule does not match their data frequency, along with the expected rule.

    A series is daily if most of its months have more than one date. The pass-through rule would load its daily rows
    into a monthly table, while the month-end rule would serve a monthly series in the wrong layout.
    """
    months = (
        filter_accepted(parse_records(deliveries))
        .select(*OBSERVATION_KEY)
        .groupBy("chave", trunc("data", "month"))
        .agg((F.min("data") < F.max("data")).alias("is_daily"))
    )
    frequencies = months.groupBy("chave").agg(
        count("*").alias("month_count"), count_if("is_daily").alias("daily_months")
    )
    expected_rule = when(
        2 * col("daily_months") > col("month_count"), MONTH_END
    ).otherwise(PASS_THROUGH)
    return (
        registry.join(frequencies.filter(col("month_count") >= min_months), "chave")
        .select(
            "chave",
            "regra",
            expected_rule.alias("fitting_rule"),
            "month_count",
            "daily_months",
        )
        .filter(~equal_null("regra", "fitting_rule"))
    )


def find_unknown_keys(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return delivered keys that are missing from the registry. Their rows never reach silver.

    `likely_chave` is the registered key that matches ignoring case and surrounding spaces, if exactly one does.
    """
    normalized_key = lower(trim("chave")).alias("spelling")
    candidates = registry.groupBy(normalized_key).agg(
        when(count("*") == 1, F.min("chave")).alias("likely_chave")
    )
    return (
        deliveries.groupBy("chave")
        .agg(
            count("*").alias("row_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(registry, "chave", "left_anti")
        .select("*", normalized_key)
        .join(candidates, "spelling", "left")
        .drop("spelling")
    )


def _get_series_identifiers(registry: DataFrame) -> DataFrame:
    """Return each series' ID, target table and every registered prefix that matches its file names."""
    prefixes = explode_prefixes(
        registry.withColumn("whole", col(PREFIX_COLUMN)),
        col(PREFIX_COLUMN),
        registry,
        PREFIX_COLUMN,
    )
    registered_prefixes = prefixes.join(
        registry.select(PREFIX_COLUMN), PREFIX_COLUMN, "left_semi"
    )
    return (
        _select_identifier(registry, "shared_id", "id_serie", lit(True))
        .unionByName(
            _select_identifier(registry, "shared_table", "nome_tabela_pg", lit(True))
        )
        .unionByName(
            _select_identifier(
                registered_prefixes,
                "prefix_overlap",
                PREFIX_COLUMN,
                col(PREFIX_COLUMN) == col("whole"),
            )
        )
    )


def _select_identifier(
    series: DataFrame, problem: str, column: str, is_own: Column
) -> DataFrame:
    return series.select(
        "chave",
        lit(problem).alias("problem"),
        col(column).alias("value"),
        is_own.alias("is_own"),
    )


def _find_conflicts(identifiers: DataFrame) -> DataFrame:
    """Find series that share an identifier, using its count and two smallest keys to avoid a pairwise self-join."""
    duplicates = (
        identifiers.groupBy(*CONFLICT_KEY)
        .agg((count("*") - 1).alias("other_count"), F.min("chave").alias("smallest"))
        .filter(col("other_count") > 0)
    )
    conflicts = identifiers.join(duplicates, CONFLICT_KEY)
    is_smallest = col("chave") == col("smallest")
    second_keys = (
        conflicts.filter(~is_smallest)
        .groupBy(*CONFLICT_KEY)
        .agg(F.min("chave").alias("second"))
    )
    other_key = (
        when(is_smallest, col("second")).otherwise(col("smallest")).alias("other_chave")
    )
    return (
        conflicts.filter("is_own")
        .join(second_keys, CONFLICT_KEY)
        .select("chave", "problem", "other_count", other_key)
    )

"""Correct unambiguous formatting errors in quarantined records and replay them into silver.

Ambiguous records stay in quarantine, such as two-digit years, dates without a day and annotated values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from serieslake.lake import Lake
from serieslake.plans.incremental import UNCHANGED, merge_into_silver

# Regex patterns and their replacements, applied in this order.
DATE_CORRECTIONS = {
    r" [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z": "",  # 31/01/2020 00:00
    r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z": "$3/$2/$1",  # 2020-01-31
    r"\A([0-9])/": "0$1/",  # 1/12/2020
    r"/([0-9])/": "/0$1/",  # 31/1/2020
}
VALUE_CORRECTIONS = {
    "\N{MINUS SIGN}": "-",
    r"([0-9]),([0-9])": "$1.$2",  # 0,05
    r"([0-9]) ?%\z": "$1",  # 0.5% (every series is already in percent)
}


def apply_corrections(rejected_df: DataFrame) -> DataFrame:
    """Normalize raw date and value formats, preserving the originals in `delivered_data` and `delivered_valor`."""
    return rejected_df.drop("reason").withColumns(
        {
            "delivered_data": col("data"),
            "delivered_valor": col("valor"),
            "data": _replace_all(col("data"), DATE_CORRECTIONS),
            "valor": _replace_all(col("valor"), VALUE_CORRECTIONS),
        }
    )


def replay_quarantine(registry: DataFrame, lake: Lake) -> DataFrame:
    """Merge correctable quarantined records into the silver table with lineage, and return the changed rows.

    A corrected record keeps its arrival time, so it never overwrites a later revision. The quarantine table is left
    unchanged as an audit trail of what was originally sent.
    """
    merged = merge_into_silver(
        registry, apply_corrections(lake.rejected_records.read()), lake
    )
    return merged.filter(col("change_type") != UNCHANGED)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, rule: regexp_replace(acc, *rule), replacements.items(), text
    )

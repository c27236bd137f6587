"""Export the silver table for consumers that only support plain Parquet."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, month, year

from serieslake.lake import Lake
from serieslake.operators.ordered import range_partition
from serieslake.plans.rules import to_long_form


def export_silver(lake: Lake) -> DataFrame:
    """Overwrite the lake's `export/silver` with silver in long form, verify the row count, and return the export.

    The directory contains only the current rows. Read in file name order, they are sorted by series and date.
    """
    path = lake.path("export/silver")
    metrics = Observation()
    # Count after the shuffle; otherwise the range partitioner's sampling pass would count the rows twice.
    silver = range_partition(lake.silver.read(), lake.silver.ranges).observe(
        metrics, count("*").alias("rows")
    )
    long_df = to_long_form(silver).select(
        "chave",
        "data",
        year("data").alias("ano"),
        month("data").alias("mes"),
        "valor_mensal",
        "indicador",
    )
    long_df.sortWithinPartitions("chave", "data").write.mode("overwrite").parquet(path)
    exported = lake.spark.read.parquet(path)
    if (actual_count := exported.count()) != (expected_count := metrics.get["rows"]):
        raise RuntimeError(
            f"{path} holds {actual_count} rows, but silver has {expected_count}"
        )
    return exported

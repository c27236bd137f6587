"""Profile each series' raw deliveries and detect outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    when,
    year,
)

from serieslake.functions.fields import finite_or_null
from serieslake.plans.records import parse_records

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
MIN_MAD = 1e-9


def profile_deliveries(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Profile each key, registered or not: volume, duplicates, malformed fields, date coverage and value range."""
    records = (
        parse_records(deliveries)
        .groupBy(
            "record_id",
            "chave",
            "data",
            finite_or_null(col("valor")).alias("finite"),
            col("valor_text").isNull().alias("is_null"),
            (col("valor_text").isNotNull() & col("valor").isNull()).alias("is_bad"),
        )
        .count()
    )
    metrics = records.groupBy("chave").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("record_count"),
        count_if(col("data").isNull()).alias("bad_dates"),
        count_if("is_null").alias("null_values"),
        count_if("is_bad").alias("bad_values"),
        count_distinct("data").alias("date_count"),
        F.min("data").alias("first_date"),
        F.max("data").alias("last_date"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
    )
    return (
        metrics.join(
            registry.select("chave", lit(True).alias("registered")), "chave", "left"
        )
        .fillna({"registered": False})
        .select("chave", "registered", *metrics.columns[1:])
    )


def find_outliers(
    observations: DataFrame, threshold: float = 6, min_count: int = 8
) -> DataFrame:
    """Return observations more than `threshold` robust standard deviations from their series' yearly median.

    Medians are exact; each window partition holds at most one year of data (366 observations).
    """
    year_window = Window.partitionBy("chave", "year")
    deviation = col("valor") - col("year_median")
    return (
        observations.withColumn("year", year("data"))
        .withColumns(
            {
                "year_count": count("*").over(year_window),
                "year_median": median("valor").over(year_window),
            }
        )
        .filter(col("year_count") >= min_count)
        .withColumn("year_mad", median(F.abs(deviation)).over(year_window))
        .withColumn(
            "score",
            when(
                col("year_mad") >= MIN_MAD, deviation / (MAD_TO_SIGMA * col("year_mad"))
            ),
        )
        .filter(F.abs("score") > threshold)
        .drop("year", "year_count")
    )

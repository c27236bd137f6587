"""Express prefix matching as an equi-join to avoid a nested loop join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, left, length


def explode_prefixes(
    df: DataFrame, text: Column, prefixes: DataFrame, prefix_col: str
) -> DataFrame:
    """Explode each row into the prefixes of `text` whose lengths occur in `prefixes[prefix_col]`.

    The prefix is added as `prefix_col`, for use as a grouping or join key. Matching is literal, and each row produces
    at most one output row per character of its text.
    """
    lengths = prefixes.agg(collect_set(length(prefix_col))).scalar()
    return (
        df.withColumns({"_text": text, "_lengths": lengths})
        .withColumn("_length", explode("_lengths"))
        .filter(col("_length") <= length("_text"))
        .withColumn(prefix_col, left("_text", "_length"))
        .drop("_text", "_lengths", "_length")
    )

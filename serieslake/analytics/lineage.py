"""Series lineage: resolve renamed keys and detect duplicate series loaded under different keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex, when

from serieslake.functions.payloads import count_records
from serieslake.functions.times import year_and_month
from serieslake.operators.graphs import connected_components, follow_chains
from serieslake.operators.latest import get_earliest_per_key
from serieslake.operators.skew import lookup_join
from serieslake.period import Period
from serieslake.plans.records import monthly_values
from serieslake.plans.requests import landed_years
from serieslake.scratch import materialize
from serieslake.sources.registry import filter_by_series

# Files with fewer records can be identical by chance.
MIN_MIRROR_RECORDS = 12


def resolve_successions(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each retired key's rename chain as 'continued' (active key), 'closed' (no successor) or 'loop' (cycle)."""
    chains = follow_chains(
        links.select(col("chave").alias("node"), col("sucessora").alias("next"))
    )
    outcome = (
        when(col("end").isNull(), "loop")
        .when(col("is_listed"), "closed")
        .otherwise("continued")
    )
    registered_keys = registry.select(
        col("chave").alias("end"), lit(True).alias("known")
    )
    return lookup_join(chains, registered_keys, "end", "left").select(
        col("node").alias("chave"),
        outcome.alias("outcome"),
        col("end").alias("final_chave"),
        col("hops").cast("int"),
        col("known").isNotNull().alias("registered"),
    )


def splice_series(
    successions: DataFrame, deliveries: DataFrame, period: Period
) -> DataFrame:
    """Backfill each current series from its predecessor keys. For each month, use the value with the fewest hops."""
    predecessors = successions.filter(
        (col("outcome") == "continued") & col("registered")
    )
    successors = predecessors.select(
        col("final_chave").alias("chave"), "final_chave", lit(0).alias("hops")
    ).distinct()
    sources = materialize(
        successors.unionByName(predecessors.select(*successors.columns))
    )
    monthly = filter_by_series(
        deliveries, sources.select("chave"), partial(monthly_values, period=period)
    )
    candidates = monthly.join(sources, "chave")
    return get_earliest_per_key(
        candidates, ["final_chave", "month"], ["hops", "chave"]
    ).select(
        col("final_chave").alias("chave"),
        *year_and_month(),
        col("valor").alias("valor_mensal"),
        col("chave").alias("source_chave"),
        "hops",
    )


def find_mirror_groups(
    registry: DataFrame, files: DataFrame, period: Period
) -> DataFrame:
    """Find connected components of series that share identical yearly files, labelled by their smallest key.

    Files are compared by SHA-256 digest. For each digest, series are linked only to the smallest key that shares it.
    """
    eligible_files = files.filter(count_records(col("content")) >= MIN_MIRROR_RECORDS)
    digests = eligible_files.select(
        "file_name", unhex(sha2("content", 256)).alias("digest")
    )
    key_digests = materialize(
        landed_years(registry, digests, period).select(
            col("chave").alias("node"), "digest"
        )
    )
    min_keys = key_digests.groupBy("digest").agg(
        F.min("node").alias("peer"), count("*").alias("copies")
    )
    mirrors = connected_components(
        key_digests.join(min_keys.filter("copies > 1"), "digest")
    ).toDF("chave", "mirror_of")
    group_sizes = mirrors.groupBy("mirror_of").agg((count("*") + 1).alias("group_size"))
    return (
        registry.join(mirrors, "chave", "left")
        .withColumn("mirror_of", coalesce("mirror_of", "chave"))
        .join(group_sizes, "mirror_of", "left")
        .fillna({"group_size": 1})
        .select("chave", "mirror_of", "group_size")
    )

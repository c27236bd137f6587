"""Graph closures in a logarithmic number of joins. Each step is materialized, so executor loss recomputes only one.

Edges may be heavily skewed towards one node, so all joins avoid shuffling the edges of hot nodes.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow `next` pointers from every `node` until a node has no row or a null `next`. Nodes must be unique.

    Returns `node`, the `end` of its path, the number of `hops` and `is_listed`, which indicates whether the end node
    has its own row. All three are null for paths that enter a cycle. Each iteration doubles the distance covered
    (pointer jumping); once an iteration resolves no new paths, only cycles remain.
    """
    has_next = col("next").isNotNull()
    paths = links.select(
        "node",
        coalesce("next", "node").alias("end"),
        has_next.cast("long").alias("hops"),
        when(~has_next, True).alias("is_listed"),
    )
    previous_unresolved_count = None
    while True:
        metrics = Observation()
        paths = materialize(
            _double_pointers(paths).observe(
                metrics, count_if(col("is_listed").isNull()).alias("open")
            )
        )
        if metrics.get["open"] in (0, previous_unresolved_count):
            break
        previous_unresolved_count = metrics.get["open"]
    is_resolved = col("is_listed").isNotNull()
    return paths.withColumns(
        {name: when(is_resolved, col(name)) for name in ("end", "hops")}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component as `root`, given undirected `node`-`peer` edges.

    Root nodes are omitted. Uses the alternating large-star and small-star algorithm of Kiveris et al. (2014).
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("peer", "root")


def _double_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        col("node").alias("end"), struct("end", "hops", "is_listed").alias("onward")
    )
    extended = lookup_join(
        paths.filter(col("is_listed").isNull()), successors, "end", "left"
    ).select(
        "node",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        when(col("onward").isNull(), False)
        .otherwise(col("onward.is_listed"))
        .alias("is_listed"),
    )
    return paths.filter(col("is_listed").isNotNull()).unionByName(extended)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "peer")
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("peer")
    )
    return oriented.filter(col("node") != col("peer")).distinct()


def _find_min_peers(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum peer, if it has one."""
    min_peers = _find_min_peers(edges).withColumnRenamed("node", "peer")
    return lookup_join(edges, min_peers, "peer", "left").select(
        "node", coalesce("lowest", "peer").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller peers to its minimum peer."""
    with_min_peer = lookup_join(edges, _find_min_peers(edges), "node")
    endpoint = explode(array("node", "peer"))
    return _orient_edges(
        with_min_peer.select(endpoint.alias("node"), col("lowest").alias("peer"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("side") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).isEmpty()

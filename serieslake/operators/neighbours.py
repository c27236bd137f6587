"""Approximate nearest neighbour search over unit vectors, with a fixed number of comparisons per point and round.

Points are compared only within small cells. Each round builds cells in two ways: by repeated random hyperplane
partitioning, and by grouping each point with its current neighbours, which are likely neighbours of each other
(NN-Descent; Dong, Charikar and Li, 2011). Recall is estimated against the exact neighbours of a small sample.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count as count_up
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    xxhash64,
)

from serieslake.operators.skew import lookup_join
from serieslake.operators.vectors import as_matrix
from serieslake.scratch import materialize

log = logging.getLogger(__name__)

CELL_SIZE = 256
HYPERPLANES_PER_ROUND = 6
# Maximum number of points, adjacent in hash code order, that one task splits into cells.
REGION_SIZE = 8192
CODE_BITS = 62
# Each point keeps this multiple of the requested neighbour count as candidates to guide the search.
WIDTH_FACTOR = 3
PANEL_SIZE = 256
ROUNDING_TOLERANCE = 1e-9
MATCH_SCHEMA = "id string, neighbour string, similarity double, comparisons bigint"


class SearchResult(NamedTuple):
    """The `neighbours` found by a search and the number of pairwise comparisons made within cells."""

    neighbours: DataFrame
    comparisons: int


def find_nearest_neighbours(
    points: DataFrame, count: int, recall: float = 0.86
) -> SearchResult:
    """Find `count` approximate nearest neighbours of each point by dot product.

    Each point needs a unique string `id` and a unit `vector`. Result rows have `id`, `neighbour`, their exact
    `similarity` and its 1-based `rank`. `recall` is the approximate minimum fraction of true nearest neighbours.
    """
    points = materialize(points.select("id", "vector"))
    point_count = points.count()
    width = WIDTH_FACTOR * count
    if point_count < 2:
        return SearchResult(
            _select_top_matches(
                points.sparkSession.createDataFrame([], MATCH_SCHEMA), count
            ),
            0,
        )

    sample = points.orderBy(xxhash64("id")).limit(PANEL_SIZE).toArrow()
    ground_truth = _select_top_matches(
        points.mapInArrow(
            partial(_match_fixed_points, sample, count, False), MATCH_SCHEMA
        ),
        count,
    )
    thresholds = materialize(
        ground_truth.groupBy("id").agg(F.min("similarity").alias("bar"))
    )
    required_hits = recall * sample.num_rows * min(count, point_count - 1)

    graph, comparisons = None, 0
    for round_no in count_up(1):
        matches = _search_by_hyperplanes(points, point_count, width, round_no)
        if graph is not None:
            matches = matches.unionByName(
                _search_neighbourhoods(points, graph, width, count)
            )
        metrics = Observation()
        graph = materialize(
            _select_top_matches(
                matches.observe(metrics, F.sum("comparisons").alias("pairs")), width
            )
        )
        comparisons += metrics.get["pairs"]
        sample_matches = graph.filter(col("rank") <= count).join(
            broadcast(thresholds), "id"
        )
        hits = sample_matches.filter(
            col("similarity") >= col("bar") - ROUNDING_TOLERANCE
        ).count()
        log.info(
            "round %d: %d comparisons so far, %d of %d hits needed",
            round_no,
            comparisons,
            hits,
            required_hits,
        )
        if hits >= required_hits:
            break

    # Match every point against a few fallback candidates, so it gets `count` rows even if all its cells were tiny.
    fallbacks = points.mapInArrow(
        partial(_match_fixed_points, sample[: count + 1], count, True), MATCH_SCHEMA
    )
    return SearchResult(
        _select_top_matches(
            graph.drop("rank").unionByName(fallbacks.drop("comparisons")), count
        ),
        comparisons,
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    )
    pairs = matches.filter(col("id") != col("neighbour")).groupBy("id", "neighbour")
    return (
        pairs.agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
    )


def _search_by_hyperplanes(
    points: DataFrame, point_count: int, width: int, round_no: int
) -> DataFrame:
    """Range-partition the points by random hyperplane hash (LSH) and search within each partition."""

    def add_hash_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            for projection_no in range(HYPERPLANES_PER_ROUND):
                planes = np.random.default_rng([round_no, projection_no]).normal(
                    size=(vectors.shape[1], CODE_BITS)
                )
                codes = (vectors @ planes > 0) @ 2 ** np.arange(CODE_BITS)
                yield batch.append_column(
                    "group", np.full(len(codes), projection_no)
                ).append_column("code", codes)

    order = ["group", "code", xxhash64("id", "group", lit(round_no))]
    hashed = points.mapInArrow(
        add_hash_codes, "id string, vector array<double>, group bigint, code bigint"
    )
    regions = hashed.repartitionByRange(
        1 + HYPERPLANES_PER_ROUND * point_count // REGION_SIZE, *order
    )
    return regions.sortWithinPartitions(*order).mapInArrow(
        partial(_search_groups, width, round_no), MATCH_SCHEMA
    )


def _search_neighbourhoods(
    points: DataFrame, graph: DataFrame, width: int, count: int
) -> DataFrame:
    """Search within the group formed by each point, its neighbours and its `width` closest reverse neighbours."""
    reverse_edges = _select_top_matches(
        graph.select(
            col("neighbour").alias("id"), col("id").alias("neighbour"), "similarity"
        ),
        width,
    )
    members = graph.unionByName(reverse_edges).select(
        col("id").alias("group"), explode(array("id", "neighbour"))
    )
    groups = lookup_join(
        materialize(members.toDF("group", "id").distinct()), points, "id"
    ).repartition("group")
    return groups.sortWithinPartitions("group", "id").mapInArrow(
        partial(_search_groups, count, 0), MATCH_SCHEMA
    )


def _search_groups(
    count: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split groups into cells and yield each point's best matches in its cell. Rows must be sorted by `group`."""
    rng = np.random.default_rng(seed)
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        group_ids = batch["group"].dictionary_encode().indices.to_numpy()
        matches, comparisons = [], 0
        for group in np.split(
            np.arange(len(group_ids)), np.flatnonzero(np.diff(group_ids)) + 1
        ):
            for cell in _split_into_cells(vectors, group, rng):
                query_idx, match_idx, similarity = _find_closest(
                    vectors[cell], vectors[cell], count
                )
                matches.append((cell[query_idx], cell[match_idx], similarity))
                comparisons += len(cell) * (len(cell) - 1) // 2
        query_idx, match_idx, similarity = map(
            np.concatenate, zip(*matches, strict=True)
        )
        yield _build_match_batch(
            batch["id"].take(query_idx),
            batch["id"].take(match_idx),
            similarity,
            comparisons,
        )


def _split_into_cells(
    vectors: np.ndarray, indices: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively bisect `indices` along the line between two random points until each part fits `CELL_SIZE`."""
    if len(indices) <= CELL_SIZE:
        yield indices
        return
    pivot_a, pivot_b = vectors[rng.choice(indices, 2, replace=False)]
    for half in np.array_split(
        indices[np.argsort(vectors[indices] @ (pivot_a - pivot_b))], 2
    ):
        yield from _split_into_cells(vectors, half, rng)


def _match_fixed_points(
    fixed: pa.Table, count: int, all_seek: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best matches in each batch for a few `fixed` query points. `all_seek` swaps queries and candidates."""
    for batch in batches:
        queries, candidates = (
            (pa.table(batch), fixed) if all_seek else (fixed, pa.table(batch))
        )
        query_idx, match_idx, similarity = _find_closest(
            as_matrix(queries["vector"]), as_matrix(candidates["vector"]), count
        )
        yield _build_match_batch(
            queries["id"].take(query_idx).combine_chunks(),
            candidates["id"].take(match_idx).combine_chunks(),
            similarity,
        )


def _find_closest(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices and similarities of each query's top `count + 1` matches, allowing for one self-match."""
    scores = queries @ candidates.T
    top_k = min(count + 1, len(candidates))
    match_idx = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k].ravel()
    query_idx = np.repeat(np.arange(len(queries)), top_k)
    return query_idx, match_idx, scores[query_idx, match_idx]


def _build_match_batch(
    ids: pa.Array, neighbours: pa.Array, similarity: np.ndarray, comparisons: int = 0
) -> pa.RecordBatch:
    """Build a batch of matches, with the comparison count in the first row and zero in the rest."""
    comparison_counts = np.pad([comparisons], (0, len(ids) - 1))
    return pa.record_batch(
        {
            "id": ids,
            "neighbour": neighbours,
            "similarity": similarity,
            "comparisons": comparison_counts,
        }
    )

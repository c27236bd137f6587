"""Link 64-bit fingerprints within a small Hamming distance, with no all-pairs comparison and no false negatives.

If the bits are split into radius + 2 bands, two fingerprints within the radius match on at least two bands. For each
pair of bands, fingerprints are bucketed by those bits and compared only within their bucket. Oversized buckets are
split recursively on their remaining free bits.

The comparison is bit-sliced: each block of 64 fingerprints is stored as 64 words, one per bit position. A single word
operation updates 64 distances, and a block is pruned once all its distances exceed the radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bitwise_not, col, create_map, explode, lit

from serieslake.llm.frames import union_all
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

BITS = 64
ALL_LANES_MASK = np.uint64(2**BITS - 1)
PLANES_BETWEEN_CHECKS = 8
BUCKET_KEYS = ["free", "fixed"]
NODE_SCHEMA = "struct<id: long, fingerprint: long>"
MAX_BUCKET_SIZE = 1024


def find_spanning_edges(
    nodes: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`node`, `peer`) with the same connected components as all fingerprint pairs within `radius`.

    `nodes` must have one row per `fingerprint` and a non-null `id`; each endpoint is a struct of those two columns.
    A bucket yields fewer edges than it has rows. `max_bucket_size` bounds per-row work without affecting the result.
    """
    edge_dfs = []
    pending_df, free_masks = nodes.withColumn("free", lit(-1).cast("long")), [-1]
    while free_masks:
        submasks = create_map(
            *chain(
                *(
                    (lit(mask), lit(_split_free_mask(mask, radius)))
                    for mask in free_masks
                )
            )
        )
        bucketed_df = pending_df.select(
            "id", "fingerprint", explode(submasks[col("free")]).alias("free")
        )
        bucketed_df = bucketed_df.withColumn(
            "fixed", col("fingerprint").bitwiseAND(bitwise_not("free"))
        )
        should_split = (col("count") > max_bucket_size) & (
            bit_count("free") >= radius + 2
        )
        oversized_df = materialize(
            bucketed_df.groupBy(*BUCKET_KEYS).count().filter(should_split)
        )
        free_masks = [
            row.free for row in oversized_df.select("free").distinct().collect()
        ]
        if free_masks:
            pending_df = materialize(
                lookup_join(bucketed_df, oversized_df, BUCKET_KEYS, "left_semi")
            )
            bucketed_df = lookup_join(
                bucketed_df, oversized_df, BUCKET_KEYS, "left_anti"
            )
        sorted_df = bucketed_df.repartition(*BUCKET_KEYS).sortWithinPartitions(
            *BUCKET_KEYS, "id", "fingerprint"
        )
        edge_dfs.append(
            sorted_df.mapInArrow(
                partial(_link_batches, radius),
                f"node {NODE_SCHEMA}, peer {NODE_SCHEMA}",
            )
        )
    return union_all(edge_dfs)


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs i < j < bucket_ends[i] whose unsigned fingerprints differ in at most `radius` bits."""
    planes = _to_bit_planes(fingerprints)
    probe, block, exceeded = _plan_comparisons(bucket_ends)

    # Each lane has a bit-sliced counter, initialized to overflow when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter = [
        np.full(len(probe), ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(width)
    ]
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit, block] ^ (fingerprints[probe] >> bit & 1) * ALL_LANES_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at a time, and only the carry propagates to the higher digits.
        carry = diff_a & diff_b | (diff_a ^ diff_b) & counter[0]
        counter[0] ^= diff_a ^ diff_b
        for digit in range(1, width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        exceeded |= carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            is_active = exceeded != ALL_LANES_MASK
            probe, block, exceeded, *counter = (
                column[is_active] for column in (probe, block, exceeded, *counter)
            )
    match_indices, lane = np.nonzero(_unpack_bits(~exceeded))
    return probe[match_indices], block[match_indices] * BITS + lane


def _split_free_mask(free_mask: int, radius: int) -> np.ndarray:
    """Split the free bits into radius + 2 bands and return the remaining free mask for each pair of fixed bands."""
    free_bits = [1 << bit for bit in range(BITS) if free_mask >> bit & 1]
    bands = [sum(free_bits[start :: radius + 2]) for start in range(radius + 2)]
    return np.array(
        [sum(free_bands) for free_bands in combinations(bands, radius)], np.uint64
    ).view(np.int64)


def _link_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by bucket. Each batch's last bucket is buffered, as it may continue in the next."""
    buffered_rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [
                    batch[name].to_numpy()
                    for name in (*BUCKET_KEYS, "id", "fingerprint")
                ],
            ]
        )
        is_complete = _find_bucket_ends(rows) < rows.shape[1]
        buffered_rows = rows[:, ~is_complete]
        yield _build_edges(rows[:, is_complete], radius)
    yield _build_edges(buffered_rows, radius)


def _find_bucket_ends(rows: np.ndarray) -> np.ndarray:
    bucket_ids = np.cumsum(np.diff(rows[:2], prepend=rows[:2, :1]).any(axis=0))
    return np.searchsorted(bucket_ids, bucket_ids, "right")


def _build_edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    ids, fingerprints = np.ascontiguousarray(rows[2:])
    roots = _find_roots(
        len(ids),
        *find_close_pairs(
            fingerprints.view(np.uint64), _find_bucket_ends(rows), radius
        ),
    )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    endpoints = [
        pa.record_batch({"id": ids[idx], "fingerprint": fingerprints[idx]})
        for idx in (non_roots, roots[non_roots])
    ]
    return pa.record_batch(
        [endpoint.to_struct_array() for endpoint in endpoints], ["node", "peer"]
    )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where element [bit, block] holds that bit of every fingerprint in the block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view(np.uint64)


def _plan_comparisons(
    bucket_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row index with every block containing later rows of its bucket, plus a mask of lanes to exclude."""
    probes = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_block = (probes + 1) // BITS
    block_counts = (bucket_ends[probes] - 1) // BITS - first_block + 1
    probe = np.repeat(probes, block_counts)
    block = np.arange(len(probe)) + np.repeat(
        first_block - np.cumsum(block_counts) + block_counts, block_counts
    )
    lanes_before = np.maximum(probe + 1 - block * BITS, 0).astype(np.uint64)
    lanes_after = np.maximum((block + 1) * BITS - bucket_ends[probe], 0).astype(
        np.uint64
    )
    return (
        probe,
        block,
        ~(ALL_LANES_MASK << lanes_before & ALL_LANES_MASK >> lanes_after),
    )

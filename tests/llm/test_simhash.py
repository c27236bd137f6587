import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from serieslake.llm.hamming import find_close_pairs, find_spanning_edges
from serieslake.llm.queries import near_duplicate_groups
from serieslake.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    row_multiset,
    generate_text,
    read_rows,
    table,
    unchanged_columns,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(fingerprints, radius):
    return connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= radius
        ],
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = brute_force_clusters(set(fingerprints), 2)
    ids_by_cluster = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids_by_cluster.setdefault(clusters[fingerprint], set()).add(doc_id)
    return [
        (row[0], fp, min(ids_by_cluster[clusters[fp]] - {None}, default=None))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def clustered_fingerprints(count, seed):
    """Generate distinct fingerprints by random walks that flip 1-4 bits per step, often among the same 8 positions."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(set(fingerprints)) < count:
        flipped_bits = rng.sample(
            rng.choice([range(64), range(0, 64, 8)]), rng.randint(1, 4)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_counters_match_naive_hamming_distance(radius):
    fingerprints = [*clustered_fingerprints(330, radius), 5, 5]
    bucket_ends = np.repeat([1, 3, 64, 200, 332], [1, 2, 61, 136, 132])
    left, right = find_close_pairs(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == [
        (i, j)
        for i in range(332)
        for j in range(i + 1, bucket_ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 1024), (2, 24), (3, 60)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, as_on_large_data, configure, radius, max_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    fingerprints = clustered_fingerprints(700, 4)
    nodes = table(
        spark,
        [(n, to_signed_int64(fp)) for n, fp in enumerate(fingerprints)],
        "id long, fingerprint long",
    )
    edges = row_multiset(
        find_spanning_edges(nodes, radius, max_bucket).selectExpr(
            "node.id AS one", "peer.id AS other"
        )
    )
    assert connected_components(
        fingerprints, [(fingerprints[a], fingerprints[b]) for a, b in edges]
    ) == brute_force_clusters(fingerprints, radius)


def test_query_matches_brute_force(spark, medium_dir):
    expected = reference_groups(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert row_multiset(near_duplicate_groups(spark, medium_dir)) == Counter(
        (doc_id, f"{fp:016x}", root) for doc_id, fp, root in expected
    )


def test_groups_edge_cases_and_transitive_near_duplicates(
    make_documents, as_on_large_data
):
    words = generate_text(1, 3_000).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((200 - n, " ".join(words[2 * n :])) for n in range(60)),
    ]
    expected = reference_groups(rows)
    assert (
        len({fp for _, fp, _ in expected}) > len({root for _, _, root in expected}) + 5
    )
    groups_df = group_near_duplicates(with_conflicting_columns(make_documents(rows)))
    assert row_multiset(groups_df) == Counter(
        (doc_id, to_signed_int64(fp), root) for doc_id, fp, root in expected
    )


def test_keeps_one_row_per_group(make_documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (0, "ONE"),
        (50, generate_text(9, 25)),
        (None, "no id at all"),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(make_documents(rows)))
    assert row_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 1, 5, 6, 7, 7, 50, -10, 2**62, None)
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_NAMES]
    assert unchanged_columns(deduped_df) == set(CONFLICTING_NAMES)


def test_handles_empty_input(make_documents):
    assert group_near_duplicates(make_documents([])).isEmpty()

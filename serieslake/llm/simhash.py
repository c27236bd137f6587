"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct
from xxhash import xxh64_digest

from serieslake.llm.frames import document_key, deduplicate_selected_keys
from serieslake.llm.hamming import BITS, find_spanning_edges
from serieslake.llm.workers import map_texts
from serieslake.operators.graphs import connected_components
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

SEED = 42
# Placeholder for null ids that sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1
# Small enough that per-bit counts cannot overflow uint16.
SHINGLES_PER_CHUNK = 2**15


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of the `text` column as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Text with fewer than `shingle_words` words is one shingle; null or blank text returns zero.
    """
    return map_texts(partial(_compute_simhash, shingle_words), "long")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Documents are linked if their fingerprints are within Hamming distance `radius`, and groups are the connected
    components. All null and blank texts therefore share a group. `component_id` is null if all ids in a group are null.
    """
    return _assign_components(documents, shingle_words, radius).select(
        "key.doc_id",
        "fingerprint",
        nullif(col("root.id"), lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` group, preserving all columns."""
    components = _assign_components(documents, shingle_words, radius)
    root_rows = components.filter(struct("id", "fingerprint") == col("root"))
    selected_keys = materialize(
        root_rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    return deduplicate_selected_keys(documents, document_key(), selected_keys)


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `key`, `id`, `fingerprint` and `root`, the smallest (id, fingerprint) in its component."""
    fingerprints = materialize(
        documents.select(
            document_key().alias("key"),
            coalesce("doc_id", lit(NULL_ID_SENTINEL)).alias("id"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that all copies of a text become one node in the search.
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots = connected_components(find_spanning_edges(nodes, radius)).select(
        "node.fingerprint", "root"
    )
    labels = nodes.join(roots, "fingerprint", "left").select(
        "fingerprint", coalesce("root", struct("id", "fingerprint")).alias("root")
    )
    return lookup_join(fingerprints, materialize(labels), "fingerprint")


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8
    ).reshape(-1, 8)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bit_counts += (
            np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK])
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )

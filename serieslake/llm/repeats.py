"""Find candidate duplicate text parts using once-seen and twice-seen Bloom filters.

Both are blocked Bloom filters: a part sets one bit in each 16-bit lane of a single 64-bit word. They scale with the
input and are stored as (word, once, twice) rows, so no node has to hold a full filter. Tasks build partial filters and
shuffle only the words they updated. When partial filters are merged, anything seen once in both is marked twice-seen.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, posexplode
from xxhash import xxh3_64_intdigest

from serieslake.llm.frames import document_key
from serieslake.llm.workers import map_text_batches, prepare_text_column
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

SplitFn = Callable[[bytes], list[bytes]]

FILTER_SCHEMA = "word long, once long, twice long"
BITS_PER_PART = 4
# This load factor keeps the false positive rate below 1%.
PARTS_PER_WORD = 4
MAX_BROADCAST_WORDS = 2**22


def find_duplicate_candidates(
    documents: DataFrame,
    split: SplitFn,
    expected_parts: int,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Split texts with `split` and return all duplicated parts, plus under 2% of unique parts as false positives.

    Each row has the document `key`, the part's position `number`, and the `part`. `expected_parts` only sizes the
    filters: an underestimate adds false positives but never false negatives. The twice-seen filter is broadcast if it
    has at most `max_broadcast_words` words; otherwise it is joined with `lookup_join`.
    """
    n_words = _filter_size_in_words(expected_parts)
    twice_seen = materialize(
        _build_filters(documents, split, n_words).filter(col("twice") != 0).drop("once")
    )

    # Duplicates are rare, so fold the twice-seen filter down to the size they require.
    n_words = min(n_words, _filter_size_in_words(twice_seen.count()))
    folded_filter = twice_seen.groupBy((col("word") % n_words).alias("word")).agg(
        bit_or("twice").alias("twice")
    )

    bit_locations = map_text_batches(
        partial(_locate_filter_bits, split, n_words),
        "array<struct<part: binary, word: long, bits: long>>",
    )
    probes = (
        documents.select(document_key().alias("key"), bit_locations.alias("located"))
        .select("key", posexplode("located").alias("number", "probe"))
        .select("key", "number", "probe.*")
    )
    if n_words <= max_broadcast_words:
        joined = probes.join(broadcast(folded_filter), "word")
    else:
        joined = lookup_join(probes, materialize(folded_filter), "word")
    return joined.filter(col("bits").bitwiseAND(bitwise_not("twice")) == 0).select(
        "key", "number", "part"
    )


def _filter_size_in_words(n_parts: int) -> int:
    """Return the filter size in 64-bit words: a power of two, so a larger filter can be folded into a smaller one."""
    return 2 ** (n_parts // PARTS_PER_WORD).bit_length()


def _build_filters(documents: DataFrame, split: SplitFn, words: int) -> DataFrame:
    def build_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, word_indices, bitmasks = _locate_filter_bits(
            split, words, batch[0]
        ).values.flatten()
        return pa.record_batch(
            {
                "word": word_indices,
                "once": bitmasks,
                "twice": np.zeros(len(word_indices), np.int64),
            }
        )

    texts = documents.select(prepare_text_column().alias("text"))
    partial_filters = texts.mapInArrow(
        lambda batches: _merge_batches(map(build_entries, batches)), FILTER_SCHEMA
    )
    return (
        partial_filters.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_merge_batches, FILTER_SCHEMA)
    )


def _locate_filter_bits(split: SplitFn, words: int, texts: pa.Array) -> pa.Array:
    """Return each text's parts with their word index and bitmask in a filter of `words` 64-bit words."""
    parts_by_text = [split(text) for text in texts.to_pylist()]
    parts = list(chain.from_iterable(parts_by_text))
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    bitmasks = sum(
        np.uint64(1) << (hashes >> 4 * lane & 15) + 16 * lane
        for lane in range(BITS_PER_PART)
    )
    word_indices = (hashes >> 4 * BITS_PER_PART) % words
    bit_locations = pa.StructArray.from_arrays(
        [
            pa.array(parts, pa.binary()),
            word_indices.view(np.int64),
            bitmasks.view(np.int64),
        ],
        ["part", "word", "bits"],
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, parts_by_text)], dtype=np.int32), bit_locations
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each batch by word index. The highest carries over to the next batch, so sorted input is fully merged."""
    column_names = ["word", "once", "twice"]
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        merged = _merge_filter_entries(
            np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        )
        carryover = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), column_names)
    yield pa.record_batch(list(carryover), column_names)


def _merge_filter_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries pairwise until one remains per word index."""
    entries = entries[:, np.argsort(entries[0])]
    while True:
        word_indices, once, twice = entries
        is_second = (
            np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices)
        ) % 2 == 1
        if not is_second.any():
            return entries
        second_indices = np.flatnonzero(is_second)
        common_bits = once[second_indices - 1] & once[second_indices]
        has_enough_bits = np.bitwise_count(common_bits.view(np.uint64)) >= BITS_PER_PART
        twice[second_indices - 1] |= twice[second_indices] | np.where(
            has_enough_bits, common_bits, 0
        )
        once[second_indices - 1] |= once[second_indices]
        entries = entries[:, ~is_second]

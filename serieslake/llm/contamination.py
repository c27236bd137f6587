"""Detect benchmark contamination in documents, to keep test data from leaking into training data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from serieslake.llm.frames import (
    document_key,
    union_all,
    with_lookup_columns,
    with_derived_columns,
)
from serieslake.llm.phrase_search import PhraseSearch
from serieslake.llm.words import ASCII_FOLDING, Words
from serieslake.llm.workers import map_text_batches, cache_per_worker
from serieslake.operators.ordered import with_running_total
from serieslake.scratch import materialize

HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
SEARCH_BATCH_BYTES = 2**21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 2**24,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark`, whose items have an `item_id` and a `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z case-folded. Any `window_words`
    consecutive words of an item form an n-gram; a shorter item is a single n-gram. The new columns are `n_words`,
    `hit_words` (the zero-based positions of words covered by matching n-grams), their count `n_hit`, the sorted
    `item_ids` of those n-grams as strings, and `contaminated` (`n_hit` is nonzero and at least `min_hit_percent`
    percent of `n_words`).

    Null and empty texts have no words in either input. Rows with the same `item_id` are one item, and a null id is
    reported as an empty string. Documents are not shuffled unless the benchmark exceeds `max_broadcast_bytes`, in which
    case it is split into chunks of about that size, and each additional chunk requires another scan.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    ).dropna()
    first_chunk, *other_chunks = _split_by_size(items, max_broadcast_bytes)
    result_df = with_derived_columns(
        documents,
        _find_hits(first_chunk, window_words),
        lambda hits: {
            name: hits[name] for name in ("n_words", "hit_words", "item_ids")
        },
    )
    if other_chunks:
        result_df = _merge_hits(
            result_df,
            [
                _materialize_hits(documents, chunk, window_words)
                for chunk in other_chunks
            ],
        )
    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return result_df.withColumns({"n_hit": n_hit, "contaminated": contaminated})


class _BenchmarkIndex:
    """Benchmark n-gram index. Uses one search per n-gram length, since the shortest phrase limits the skip distance."""

    def __init__(self, item_ids: list[str], texts: list[bytes], window_words: int):
        self._item_ids = item_ids
        words = _words(texts)
        positions = np.arange(len(words))
        lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
        fits = positions + lengths <= np.repeat(words.bounds[1:], words.counts)
        self._searches = [
            PhraseSearch(words, positions[fits & (lengths == n)], n)
            for n in np.unique(lengths).tolist()
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        words = _words(texts.to_pylist())
        is_hit = np.zeros(len(words), bool)
        doc_matches: list[set[frozenset[int]]] = [set() for _ in range(len(texts))]
        for search in self._searches:
            for position, items in search.occurrences(words):
                is_hit[position : position + search.length] = True
                doc_matches[words.owners(position)].add(items)

        hit_indices = np.flatnonzero(is_hit)
        doc_offsets = (hit_indices - words.bounds[words.owners(hit_indices)]).astype(
            np.int32
        )
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hit_indices, words.bounds).astype(np.int32), doc_offsets
        )
        item_ids = [
            sorted({self._item_ids[item] for items in matches for item in items})
            for matches in doc_matches
        ]
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, pa.array(item_ids, pa.list_(pa.string()))],
            ["n_words", "hit_words", "item_ids"],
        )


def _words(texts: list[bytes]) -> Words:
    return Words([text.translate(ASCII_FOLDING) for text in texts])


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into chunks that exceed `max_bytes` by less than the size of one item."""
    sized_df = items.withColumn(
        "size", octet_length("item_id").cast("long") + octet_length("text") + 1
    )
    total_bytes = sized_df.agg(zeroifnull(F.sum("size"))).first()[0]
    if total_bytes <= max_bytes:
        return [items]
    offsets_df = with_running_total(
        sized_df.withColumn("all", lit(0)), ["all"], ["item_id"], "size", "end"
    )
    chunked_df = materialize(
        offsets_df.withColumn("part", floor((col("end") - col("size")) / max_bytes))
    )
    return [
        chunked_df.filter(col("part") == row.part)
        for row in chunked_df.select("part").distinct().collect()
    ]


def _find_hits(chunk: DataFrame, window_words: int) -> Column:
    items = chunk.select("item_id", "text").toArrow().to_pydict()
    get_index = cache_per_worker(
        chunk.sparkSession,
        _BenchmarkIndex,
        items["item_id"],
        items["text"],
        window_words,
    )
    return map_text_batches(
        lambda texts: get_index().hits(texts), HITS_SCHEMA, SEARCH_BATCH_BYTES
    )


def _materialize_hits(
    documents: DataFrame, chunk: DataFrame, window_words: int
) -> DataFrame:
    hits = documents.select(
        document_key().alias("key"), _find_hits(chunk, window_words).alias("hits")
    )
    return materialize(
        hits.select("key", "hits.hit_words", "hits.item_ids").filter(
            size("hit_words") > 0
        )
    )


def _merge_hits(base_df: DataFrame, hit_dfs: list[DataFrame]) -> DataFrame:
    columns = ("hit_words", "item_ids")
    merged = (
        union_all(hit_dfs)
        .groupBy("key")
        .agg(*(flatten(collect_set(name)).alias(name) for name in columns))
    )
    return with_lookup_columns(
        base_df,
        document_key(),
        merged,
        lambda extra: {
            name: coalesce(sort_array(array_union(name, extra[name])), name)
            for name in columns
        },
    )

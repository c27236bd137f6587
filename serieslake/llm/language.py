"""Identify languages by their typical character n-grams.

Each language has a Bloom filter of its n-grams. The filters are stored bit-sliced: a slot holds one bit per language,
so two reads and an AND test an n-gram against all languages. A text is assigned the language with the highest n-gram
hit rate, after correcting for the false positive rate of that language's filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from serieslake.llm.arrays import read_arrays, write_arrays
from serieslake.llm.frames import document_key, with_derived_columns
from serieslake.llm.words import HASH_MULTIPLIER
from serieslake.llm.workers import map_texts, cache_per_worker, prepare_text_column
from serieslake.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (1, 3, 5)
SLOT_BITS = 20
NUM_PROBES = 2
# Exclude an n-gram from a language if another uses it this many times as often, e.g. n-grams from foreign quotes.
DOMINANCE_RATIO = 4
CHARACTERS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """Ordered `languages` and their Bloom `filters`. Language n uses bit n % 8 of element [n // 8, slot]."""

    languages: tuple[str, ...]
    filters: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = read_arrays(spark, path)
        return cls(tuple(arrays["languages"].tolist()), arrays["filters"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_arrays(
            spark, path, languages=np.array(self.languages, str), filters=self.filters
        )


def train_language_model(
    examples: DataFrame, documents_per_language: int = 5_000, max_ngrams: int = 200_000
) -> LanguageModel:
    """Train on the `text` and `lang` columns of `examples`. Rows with a null `lang` or no letters add no n-grams.

    Languages with more than `documents_per_language` rows are randomly downsampled to about that many whole documents.
    Only n-grams with a relative frequency of at least 1 / `max_ngrams` are kept, capping each language at `max_ngrams`.
    """
    labeled_df = examples.dropna(subset=["lang"])
    doc_counts = dict(
        sorted(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    filters = np.zeros((-(-len(doc_counts) // 8), 2**SLOT_BITS), np.uint8)
    if not doc_counts:
        return LanguageModel((), filters)

    lang_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    is_sampled = (
        pmod(xxhash64(document_key()), lit(list(doc_counts.values()))[lang_id])
        < documents_per_language
    )
    sample_df = labeled_df.filter(is_sampled).select(
        lang_id.alias("language"), prepare_text_column().alias("text")
    )
    typical_ngrams = _select_typical_ngrams(sample_df, max_ngrams).toArrow()

    lang_ids = typical_ngrams["language"].to_numpy()
    for slots in _slots(typical_ngrams["ngram"].to_numpy().view(np.uint64)):
        np.bitwise_or.at(
            filters, (lang_ids // 8, slots), (1 << lang_ids % 8).astype(np.uint8)
        )
    return LanguageModel(tuple(doc_counts), filters)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, the corrected n-gram hit rate from 0 to 1.

    The prediction uses the full text and no other column. It is `und` with a score of 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken by the model's language order.
    """
    get_identifier = cache_per_worker(
        documents.sparkSession, _LanguageIdentifier, model.languages, model.filters
    )
    prediction = map_texts(
        lambda text: get_identifier().identify(text), "language string, score double"
    )
    return with_derived_columns(
        documents,
        prediction,
        lambda pred: {"lang_pred": pred["language"], "score": pred["score"]},
    )


class _NgramHasher:
    """Hashes the n-grams of lowercased text, collapsing each run of non-letter, non-mark characters to one space."""

    def __init__(self):
        all_characters = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._codes = np.zeros(len(all_characters), np.uint32)
        for match in regex.finditer(r"[\p{L}\p{M}]+", all_characters):
            self._codes[match.start() : match.end()] = np.arange(*match.span())
        self._letter = regex.compile(r"\p{L}")

    def of(self, utf8: bytes) -> Iterator[np.ndarray]:
        """Yield n-gram hashes in chunks of bounded size, or nothing if the text has no letters."""
        text = utf8.decode(errors="replace")
        if not self._letter.search(text):
            return
        codes = self._codes.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        codes = codes[np.append(True, codes[1:] | codes[:-1] != 0)]
        for start in range(0, len(codes), CHARACTERS_PER_CHUNK):
            chunk = (
                codes[
                    start : start + CHARACTERS_PER_CHUNK + max(NGRAM_ORDERS) - 1
                ].astype(np.uint64)
                + 1
            )
            hashes = [chunk * HASH_MULTIPLIER]
            for length in range(1, max(NGRAM_ORDERS)):
                hashes.append((hashes[-1][:-1] + chunk[length:]) * HASH_MULTIPLIER)
            yield np.concatenate(
                [hashes[order - 1][:CHARACTERS_PER_CHUNK] for order in NGRAM_ORDERS]
            )


class _LanguageIdentifier:
    def __init__(self, languages: tuple[str, ...], filters: np.ndarray):
        self._languages = languages
        self._filters = filters
        self._ngrams = _NgramHasher()
        self._chance = (self._popcounts(filters) / 2**SLOT_BITS) ** NUM_PROBES

    def identify(self, text: bytes) -> tuple[str, float]:
        hits, n_ngrams = np.zeros(len(self._languages)), 0
        for hashes in self._ngrams.of(text):
            first_probe, second_probe = (
                self._filters.take(slots, axis=1) for slots in _slots(hashes)
            )
            hits += self._popcounts(first_probe & second_probe)
            n_ngrams += len(hashes)
        if not n_ngrams or not self._languages:
            return UNDETERMINED, 0.0
        scores = (hits / n_ngrams - self._chance) / (1 - self._chance)
        best_index = scores.argmax()
        return self._languages[best_index], min(max(scores[best_index], 0.0), 1.0)

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        """Count the masks that have each language's bit set."""
        return np.array(
            [
                np.count_nonzero(masks[n // 8] & 1 << n % 8)
                for n in range(len(self._languages))
            ]
        )


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Return the Bloom filter slots for each probe, using the high hash bits because they are the best mixed."""
    return [
        (hashes << SLOT_BITS * probe >> 64 - SLOT_BITS).view(np.int64)
        for probe in range(NUM_PROBES)
    ]


def _select_typical_ngrams(sample_df: DataFrame, max_ngrams: int) -> DataFrame:
    """Select the (`language`, `ngram`) pairs for the filters. N-grams count once per text to limit noise."""
    get_hasher = cache_per_worker(sample_df.sparkSession, _NgramHasher)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                texts = batch["text"].filter(lang_ids == lang_id).to_pylist()
                doc_ngrams = [
                    pa.array(hashes.view(np.int64)).unique()
                    for text in texts
                    for hashes in get_hasher().of(text)
                ]
                ngrams, doc_freqs = (
                    pa.chunked_array(doc_ngrams, pa.int64()).value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(ngrams), lang_id),
                        "ngram": ngrams,
                        "n": doc_freqs,
                    }
                )

    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "language int, ngram long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts_df.join(broadcast(totals_df), "language")
        .withColumn("rate", col("n") / col("total"))
        .filter(col("rate") * max_ngrams >= 1)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(col("rate") * DOMINANCE_RATIO > col("top_rate"))
        .select("language", "ngram")
    )

"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are words and their stems. The model also captures pairwise interactions, so it can learn that an insult is toxic
when it co-occurs with a mention of a group but harmless with a mention of a machine, which a linear model cannot.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from tempfile import TemporaryFile
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, xxhash64

from serieslake.llm.arrays import read_arrays, write_arrays
from serieslake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from serieslake.llm.frames import with_derived_columns
from serieslake.llm.words import ASCII_FOLDING, LOW_BYTE_MASKS, Words, mix64
from serieslake.llm.workers import (
    map_text_batches,
    cache_per_worker,
    prepare_text_column,
    unflatten,
)
from serieslake.scratch import staged

# Word prefixes of these byte lengths are also terms, so unseen inflections of a known insult still match.
STEM_BYTES = (4, 5, 6, 7, 8)
# Feature hashing: each term maps to a slot, and each slot has a linear weight and latent factors.
SLOT_BITS = 20
NUM_SLOTS = 2**SLOT_BITS
# Sparse matrix cell for one (text, slot) pair. `weight` is 1 + floor(log2(count)).
CELL_DTYPE = np.dtype([("slot", "<i4"), ("value", "<f4"), ("weight", "u1")])
# Non-ASCII punctuation and spaces: Latin-1, General Punctuation, and CJK Symbols and Punctuation.
UNICODE_SEPARATOR_REGEX = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# A slot's confidence reaches 0.5 at this log-likelihood ratio toward the toxic class, or at this document frequency.
HALF_TRUST_EVIDENCE, HALF_TRUST_TEXTS = 6, 50
# Smooth each term's toxic rate with this many pseudo-documents at the base rate.
PRIOR_DOCUMENTS = 10
# Number of training example partitions, which the driver fetches one at a time.
EXAMPLE_PARTS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Per-slot feature scales and factorization machine parameters (40 MB at rank 8)."""

    scales: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = read_arrays(spark, path)
        if len(arrays["scales"]) != NUM_SLOTS:
            raise ValueError(
                f"the model at {path} does not have {NUM_SLOTS} slots; train it again"
            )
        return cls(arrays.pop("scales"), FactorizationMachine(**arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_arrays(spark, path, scales=self.scales, **self.machine._asdict())

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _build_features(*_compute_sparse_cells(texts), self.scales)
        features_float64 = features._replace(values=features.values.astype(np.float64))
        return pa.array(self.machine.probabilities(features_float64).round(9))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, rank: int = 8
) -> ToxicityModel:
    """Train on all terms of the documents whose `doc_id` appears in `labels`, where `toxic` is 0 or 1.

    Identical texts are deduplicated into one example, which is toxic if at least half of their ids are. If there are
    more than `max_examples` distinct texts, a random sample of that size is used. Null labels and ids are ignored, an
    id with conflicting labels is treated as toxic, and an id's label applies to all of its texts.
    """
    texts = documents.select("doc_id", prepare_text_column().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    with TemporaryFile() as spill_file:
        with staged(
            _deduplicate_examples(texts, labels)
            .orderBy("text_hash")
            .limit(max_examples)
        ) as sample:
            rows = (
                texts.join(broadcast(sample), ["doc_id", "text_hash"])
                .repartition(EXAMPLE_PARTS, "text_hash")
                .dropDuplicates(["text_hash"])
                .select(
                    "text_hash",
                    "toxic",
                    map_text_batches(_pack_sparse_cells, "binary").alias("cells"),
                )
            )
            # Force a shuffle so that partitions are computed in parallel instead of one at a time as they are fetched.
            examples = _TrainingExamples(
                rows.repartition(EXAMPLE_PARTS).toLocalIterator(), spill_file
            )
        scales = _compute_feature_scales(examples)
        return ToxicityModel(
            scales,
            fit_factorization_machine(
                partial(examples.features, scales), examples.labels, NUM_SLOTS, rank
            ),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] for each full text, and `predicted`: 1 if `score >= threshold`, else 0.

    Only the text is used. Text that is null, empty or has no known features is scored from the model's bias alone.
    """
    get_model = cache_per_worker(
        documents.sparkSession, _model_from_arrays, model.scales, *model.machine
    )
    scores = map_text_batches(lambda texts: get_model().scores(texts), "double")
    return with_derived_columns(
        documents,
        scores,
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


class _TrainingExamples:
    """Labelled examples sorted by text hash. Cells are spilled to disk so that long texts do not exhaust memory."""

    def __init__(self, rows: Iterable[Row], spill_file: BinaryIO):
        entries = sorted(
            (row.text_hash, row.toxic, (spill_file.tell(), spill_file.write(row.cells)))
            for row in rows
        )
        self.labels = np.array([toxic for _, toxic, _ in entries], np.float32)
        self._file = spill_file
        self._places = [byte_range for _, _, byte_range in entries]

    def cells(self, index: int) -> np.ndarray:
        return np.frombuffer(self._read(index), CELL_DTYPE)

    def features(self, scales: np.ndarray, indices: np.ndarray) -> SparseRows:
        rows = [self._read(index) for index in indices]
        sizes = np.array([len(row) // CELL_DTYPE.itemsize for row in rows])
        return _build_features(sizes, np.frombuffer(b"".join(rows), CELL_DTYPE), scales)

    def _read(self, index: int) -> bytes:
        offset, size = self._places[index]
        self._file.seek(offset)
        return self._file.read(size)


def _model_from_arrays(scales: np.ndarray, *machine: np.ndarray) -> ToxicityModel:
    return ToxicityModel(scales, FactorizationMachine(*machine))


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `doc_id` and the `toxic` label for each labelled `text_hash`, without shuffling the text column."""
    labels_by_id = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    )
    return (
        texts.select("doc_id", "text_hash")
        .distinct()
        .join(labels_by_id, "doc_id")
        .groupBy("text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (2 * count_if("toxic") >= count("*")).alias("toxic"),
        )
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and slot of each term occurrence, and the word count of each text."""
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in texts.to_pylist()],
        pa.string(),
    )
    normalized = pc.replace_substring_regex(
        lowercased, UNICODE_SEPARATOR_REGEX, " "
    ).cast(pa.binary())
    words = Words([text.translate(ASCII_FOLDING) for text in normalized.to_pylist()])

    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    prefixes = words.heads(slice(None))
    term_rows = [word_rows]
    hashes = [words.hashes(slice(None))]
    for stem_length in STEM_BYTES:
        eligible_indices = np.flatnonzero(words.sizes >= stem_length)
        term_rows.append(word_rows[eligible_indices])
        hashes.append(
            mix64(~(prefixes[eligible_indices] & LOW_BYTE_MASKS[stem_length]))
        )
    return (
        np.concatenate(term_rows),
        (np.concatenate(hashes) >> 64 - SLOT_BITS).view(np.int64),
        words.counts,
    )


def _compute_sparse_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text cell counts and all cells. Values are log-scaled term counts with mild length normalization."""
    term_rows, slots, n_words = _hash_terms(texts)
    cell_keys, counts = np.unique(term_rows << SLOT_BITS | slots, return_counts=True)
    rows = cell_keys >> SLOT_BITS
    cells = np.empty(len(cell_keys), CELL_DTYPE)
    cells["slot"] = cell_keys & NUM_SLOTS - 1
    cells["value"] = np.log1p(counts) * ((100 / (n_words + 20)) ** 0.25)[rows]
    cells["weight"] = np.frexp(counts)[1]
    return np.bincount(rows, minlength=len(texts)), cells


def _pack_sparse_cells(texts: pa.Array) -> pa.Array:
    sizes, cells = _compute_sparse_cells(texts)
    return unflatten(
        cells.view(np.uint8), np.cumsum([0, *sizes]) * CELL_DTYPE.itemsize
    ).cast(pa.binary())


def _build_features(
    sizes: np.ndarray, cells: np.ndarray, scales: np.ndarray
) -> SparseRows:
    slots = cells["slot"].astype(np.intp)
    return SparseRows(sizes, slots, cells["value"] * scales.take(slots))


def _compute_feature_scales(examples: _TrainingExamples) -> np.ndarray:
    """Compute each slot's scale factor, which is positive if the slot occurs in any example.

    Rare, uninformative terms get small scales, so they have little effect unless training gives them large weights.
    All scales are zero if the examples contain fewer than two classes.
    """
    if len(np.unique(examples.labels)) < 2:
        return np.zeros(NUM_SLOTS, np.float32)
    base_rate, (doc_freq, total_weight, toxic_weight) = float(
        examples.labels.mean()
    ), np.zeros((3, NUM_SLOTS))
    for index, label in enumerate(examples.labels):
        cells = examples.cells(index)
        doc_freq[cells["slot"]] += 1
        total_weight[cells["slot"]] += cells["weight"]
        toxic_weight[cells["slot"]] += label * cells["weight"]

    def compute_llr_term(observed: np.ndarray, expected_rate: float) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1) / (np.maximum(total_weight, 1) * expected_rate)
        )

    toxic_rate = (toxic_weight + PRIOR_DOCUMENTS * base_rate) / (
        total_weight + PRIOR_DOCUMENTS
    )
    log_odds_ratio = np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)
    llr = (toxic_rate > base_rate) * (
        compute_llr_term(toxic_weight, base_rate)
        + compute_llr_term(total_weight - toxic_weight, 1 - base_rate)
    )
    llr_confidence = llr**4 / (llr**4 + HALF_TRUST_EVIDENCE**4)
    freq_confidence = doc_freq / (doc_freq + HALF_TRUST_TEXTS)
    return (
        np.maximum(llr_confidence, freq_confidence)
        + llr_confidence * log_odds_ratio / 3
    ).astype(np.float32)

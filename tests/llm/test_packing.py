import random
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pytest

from serieslake.llm.bins import best_two_fit, tightest_plan
from serieslake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from serieslake.llm.queries import SEQUENCE_TOKENIZER, sequence_layout
from serieslake.llm.tokens import Tokenizer
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    reference_token_ids,
    read_rows,
    table,
    unchanged_columns,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_packing(lengths, capacity, min_swapped):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        candidate_pairs = (
            pair
            for pair in combinations(remaining, 2)
            if sum(pair) <= swap_capacity and min(pair) >= min_swapped
        )
        best_pair = max(
            candidate_pairs, key=lambda pair: (sum(pair), min(pair)), default=()
        )
        if sum(best_pair) > current_bin[-1]:
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        yield tuple(sorted(current_bin, reverse=True))


def planned_bins(lengths, capacity, planner=tightest_plan):
    patterns = planner(Counter(lengths), capacity)
    return [
        tuple(Counter(pattern.pieces).elements())
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(SEQUENCE_TOKENIZER, [text for _, text in rows]),
        strict=True,
    ):
        ids = [*ids, 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            yield doc_id, chunk_index, start, end - start, ids[start:end]


def validated_sequence_lengths(packed_df, capacity):
    """Yield each sequence's chunk lengths, asserting that the chunks are contiguous and fit within `capacity`."""
    chunks_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        row_multiset(packed_df, "sequence_id", "offset", "length").elements()
    ):
        chunks_by_sequence[sequence_id].append((offset, length))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*chunks, strict=True)
        assert offsets == tuple(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
        yield lengths


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([5, 4, 4, 3, 2, 2], 10) == [(5, 3, 2), (4, 4, 2)]


@pytest.mark.parametrize("min_swapped", [0, 10])
@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_reference_implementation(seed, min_swapped):
    rng = random.Random(seed)
    lengths = [rng.randint(rng.choice([1, 6, 9]), 30) for _ in range(150)]
    bins = planned_bins(lengths, 40, partial(best_two_fit, min_swapped=min_swapped))
    assert Counter(bins) == Counter(reference_packing(lengths, 40, min_swapped))


def test_excluding_short_chunks_from_swaps_saves_bins_on_small_corpus(medium_dir):
    chunks = expected_pieces(read_rows(medium_dir, "documents", "doc_id", "text"), 1024)
    lengths = [len(ids) for *_, ids in chunks]
    assert len(planned_bins(lengths, 1024)) < len(
        planned_bins(lengths, 1024, best_two_fit)
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 1025)}
    assert len(list(best_two_fit(histogram, 1024))) < 3 * 1024


def test_assigns_every_chunk_according_to_plan(spark, as_on_large_data):
    rng = random.Random(1)
    rows = [(n, 0, rng.choice([7, rng.randint(1, 50)])) for n in range(2_000)] + 300 * [
        (None, None, 3)
    ]
    packed_df = pack_chunks(
        with_conflicting_columns(table(spark, rows, PIECE_SCHEMA).repartition(3)), 50
    )
    assert row_multiset(packed_df, "doc_id", "piece", "length") == Counter(rows)
    assert list(validated_sequence_lengths(packed_df, 50)) == planned_bins(
        [length for *_, length in rows], 50
    )
    assert unchanged_columns(packed_df) == set(CONFLICTING_NAMES)


@pytest.mark.parametrize("length", [0, 51, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 50"):
        pack_chunks(table(spark, [(1, 0, length)], PIECE_SCHEMA), 50)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_sequences_contain_every_token_exactly_once(make_documents, rows):
    documents = with_conflicting_columns(make_documents(rows))
    packed_df = pack_chunks(
        chunk_documents(documents, Tokenizer.load(SEQUENCE_TOKENIZER), 64, end_id=2), 64
    )
    expected = [
        (*metadata, np.array(ids, "<u2").tobytes())
        for *metadata, ids in expected_pieces(rows, 64)
    ]
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)

    unpacked = [
        (doc_id, sequence.ids[2 * (end - length) : 2 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            sequence.doc_ids,
            sequence.lengths,
            accumulate(sequence.lengths),
            strict=True,
        )
    ]
    assert Counter(unpacked) == Counter((doc_id, ids) for doc_id, *_, ids in expected)


def test_query_packs_corpus_with_high_utilization(spark, small_dir):
    layout_df = sequence_layout(spark, small_dir)
    chunks = expected_pieces(read_rows(small_dir, "documents", "doc_id", "text"), 1024)
    assert row_multiset(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in chunks
    )
    sequences = list(validated_sequence_lengths(layout_df, 1024))
    assert sum(map(sum, sequences)) > 0.96 * 1024 * len(sequences)

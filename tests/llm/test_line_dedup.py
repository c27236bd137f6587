import random
from collections import Counter

import pytest

from serieslake.llm.line_dedup import drop_repeated_lines
from serieslake.llm.repeats import find_duplicate_candidates
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    row_multiset,
    generate_text,
    unchanged_columns,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_freq = Counter(
        line
        for _, text in set(rows)
        for line in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("max_broadcast_words", [0, 2**20])
def test_matches_reference_implementation(
    make_documents, as_on_large_data, configure, max_broadcast_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(2)
    lines = [generate_text(n, 3) for n in range(300)]
    formatters = (str, str.upper, " {}\r".format, "{}\n".format)
    rows = [
        (n, "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=6)))
        for n in range(100, 300)
    ]
    rows += EDGE_CASE_DOCUMENTS

    documents = with_conflicting_columns(make_documents(rows))
    deduped_df = drop_repeated_lines(
        documents, min_documents=3, max_broadcast_words=max_broadcast_words
    )
    assert row_multiset(deduped_df, *RESULT_COLUMNS) == Counter(
        reference_line_dedup(rows, 3)
    )
    assert unchanged_columns(deduped_df) == set(CONFLICTING_NAMES)


def test_optionally_keeps_first_occurrence_and_short_lines(make_documents):
    rows = [
        (None, "shared\néé"),
        (5, "own\nShared\nshared\néé"),
        (9, "SHARED\néé\ntwice\ntwice"),
    ]
    deduped_df = drop_repeated_lines(
        make_documents(rows), min_documents=2, min_length=3, keep_first=True
    )
    assert row_multiset(deduped_df, *RESULT_COLUMNS).keys() == {
        (None, "éé", 2, 1),
        (5, "own\nShared\néé", 4, 1),
        (9, "éé\ntwice\ntwice", 4, 1),
    }


@pytest.mark.parametrize(
    ("expected_parts", "most_false"), [(32_000, 0.02 * 31_600), (10, 32_000)]
)
def test_candidates_include_all_duplicates_with_bounded_false_positives(
    make_documents, expected_parts, most_false
):
    rows = [
        (n, " ".join([f"again{n // 2}", *(f"once{n}-{k}" for k in range(79))]))
        for n in range(400)
    ]
    candidates = row_multiset(
        find_duplicate_candidates(make_documents(rows), bytes.split, expected_parts),
        "part",
    )
    assert all(candidates[(f"again{n}".encode(),)] == 2 for n in range(200))
    assert candidates.total() - 400 < most_false


def test_handles_empty_input(make_documents):
    assert row_multiset(drop_repeated_lines(make_documents([])), *RESULT_COLUMNS) == {}

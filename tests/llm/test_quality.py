import re
from collections import Counter

from pyspark.sql.functions import lit

from serieslake.llm.quality import (
    STATISTICS,
    BoilerplateThresholds,
    apply_quality_rules,
    add_text_statistics,
    remove_boilerplate,
)
from serieslake.llm.queries import quality_verdicts
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    table,
    unchanged_columns,
    with_conflicting_columns,
)

PAGE_SCHEMA = "doc_id long, site string, text string"


def test_text_statistics_match_hand_computed_values(make_documents):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n \n": (0, 0, 0, 0, 0, True),
        "é# <b>\té#\né#\n é#\né#": (5, 14, 7, 1, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a b c d e f x a b c d e f": (13, 13, 0, 0, 12, True),
        "a b c d e "
        + " ".join(map(str, range(10, 50)))
        + " a b c d e": (50, 90, 0, 0, 10, False),
    }
    stats_df = add_text_statistics(make_documents(list(enumerate(expected))))
    assert row_multiset(stats_df, "text", *STATISTICS, "base_failed") == Counter(
        (text, *row) for text, row in expected.items()
    )


def test_removes_boilerplate_lines_per_host(spark, as_on_large_data):
    thresholds = BoilerplateThresholds(max_documents=4, min_documents=3, max_share=0.5)
    bodies = {n: generate_text(n, 20) for n in range(40)}
    rows = [
        *((n, "large", f"{bodies[n]}\n\nPage  {n} of 9 ") for n in range(4)),
        (4, "large", "page 0 of 1\nfew words left\nPAGE 0 OF 1"),
        *(
            (n, "large", f"only four\n{bodies[n]}\nonly four")
            for n in (5, 6, 7, 8, 8, 8)
        ),
        *((n, None, f"Menu\n{bodies[n]}") for n in (20, 21, 22)),
        (23, None, f"Page 1 of 9\n{bodies[23]}"),
        *((n, "tiny", f"Menu\n{bodies[n]}") for n in (30, 31)),
    ]
    expected_changes = {
        **{n: (f"{bodies[n]}\n", 1, False) for n in range(4)},
        4: ("few words left", 2, True),
        **{n: (bodies[n], 1, False) for n in (20, 21, 22)},
    }
    cleaned_df = remove_boilerplate(table(spark, rows, PAGE_SCHEMA), "site", thresholds)
    assert row_multiset(
        cleaned_df, "doc_id", "text", "n_removed_lines", "depleted"
    ) == Counter(
        (doc_id, *expected_changes.get(doc_id, (text, 0, False)))
        for doc_id, _, text in rows
    )


def test_rejects_mostly_boilerplate_document(spark):
    boilerplate = generate_text(0, 100)
    rows = [
        (n, "site", f"{boilerplate}\n{generate_text(n, num_words)}")
        for n, num_words in [(1, 24), (2, 25), (3, 200)]
    ]
    result_df = apply_quality_rules(
        table(spark, [*rows, (4, "site", "too short")], PAGE_SCHEMA), "site"
    )
    assert row_multiset(result_df, "doc_id", "base_failed", "kept").keys() == {
        (1, False, False),
        (2, False, True),
        (3, False, True),
        (4, True, False),
    }


def test_verdict_query_does_not_shuffle_text_column(spark, small_dir, as_on_large_data):
    plan = get_physical_plan(quality_verdicts(spark, small_dir))
    downstream_operators = plan[: plan.index("ArrowEvalPython")].splitlines()
    assert not [
        line
        for line in downstream_operators
        if re.search(r"(Exchange|Sort).*\btext#", line)
    ]


def test_handles_edge_cases_and_empty_input(make_documents):
    documents = with_conflicting_columns(
        make_documents(EDGE_CASE_DOCUMENTS)
    ).withColumn("host", lit(None).cast("string"))
    result_df = apply_quality_rules(documents, "host")
    assert row_multiset(result_df, "doc_id", "text", "kept") == Counter(
        (doc_id, text, len((text or "").encode().split()) >= 10)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert unchanged_columns(result_df) == set(CONFLICTING_NAMES) - {"kept"}
    assert apply_quality_rules(documents.limit(0), "host").isEmpty()

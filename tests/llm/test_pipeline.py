from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from serieslake.llm.corpus import DOCUMENT_COLUMNS
from serieslake.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

FOOTER = generate_text(1_000_001, 60)
QUESTION = generate_text(1_000_002, 30)
CLEAN = [(n, generate_text(10_000 + n, 80)) for n in range(100, 200)]
# "blarg" is a synthetic stand-in for a toxic term.
TOXIC = [(n, f"{generate_text(10_000 + n, 80)} you blarg") for n in range(200, 230)]
WITH_FOOTER = [
    (n, f"{generate_text(10_000 + n, 40)}\n{FOOTER}") for n in range(300, 310)
]
EXACT_DUPLICATES = [(n, generate_text(10_400, 50)) for n in range(400, 415)]
NEAR_DUPLICATES = [
    (500, generate_text(10_500, 4_000)),
    (501, generate_text(10_500, 4_001)),
]
CONTAMINATED = [(600, f"{generate_text(10_600, 100)} {QUESTION}")]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *CLEAN,
    *TOXIC,
    *WITH_FOOTER,
    *EXACT_DUPLICATES,
    *NEAR_DUPLICATES,
    *CONTAMINATED,
]


@pytest.fixture
def make_corpus(spark, make_documents, tmp_path):
    def build_corpus(rows):
        null_string = lit(None).cast("string")
        metadata_columns = {
            "lang": null_string,
            "source": null_string,
            "n_chars": length("text").cast("long"),
        }
        labels = [(n, int(n >= 200)) for n in range(120, 222)]
        return write_corpus(
            tmp_path,
            documents=make_documents(rows).withColumns(metadata_columns),
            labels=table(spark, labels, "doc_id long, toxic int"),
            benchmark=table(spark, [(1, QUESTION)], "item_id long, text string"),
        )

    return build_corpus


def test_each_stage_removes_expected_documents(spark, make_corpus):
    corpus_dir = make_corpus(ROWS)
    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(
            stage(spark, with_conflicting_columns(docs), corpus_dir)
        )
        assert tuple(filtered_df.columns) == DOCUMENT_COLUMNS
        removed_ids[name] = {
            doc_id
            for (doc_id,) in row_multiset(docs, "doc_id")
            - row_multiset(filtered_df, "doc_id")
        }
        docs = filtered_df

    assert removed_ids == {
        "toxicity": set(range(200, 230)),
        "line_dedup": set(range(401, 415)),
        "near_dedup": {2, 3, None, 7, 501},
        "decontamination": {600},
    }
    assert row_multiset(docs.filter(col("text").contains(FOOTER)), "doc_id") == {
        (300,): 1
    }
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs), corpus_dir
    )
    assert row_multiset(packed_df.filter("piece = 0"), "doc_id") == row_multiset(
        docs, "doc_id"
    )


def test_failed_run_resumes_from_last_checkpoint(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
            condition
        )

    def run_stages(corpus_dir, *stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return row_multiset(
            corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(tmp_path)),
            "doc_id",
        )

    first = make_stage("first", "doc_id < 9")
    second = make_stage("second", "doc_id > 6")
    with pytest.raises(Exception, match="out of disk"):
        run_stages(
            small_dir,
            first,
            make_stage("second", "assert_true(doc_id < 5, 'out of disk') IS NULL"),
        )
    assert (
        run_stages(small_dir, first, second)
        == run_stages(small_dir, first, second)
        == {(7,): 1, (8,): 1}
    )
    assert started_stages == ["first", "second", "second"]

    run_stages(medium_dir, first, second)
    assert started_stages[3:] == ["first", "second"]


def test_empty_corpus_produces_no_sequences(spark, make_corpus):
    assert row_multiset(corpus_pipeline.run(spark, make_corpus([]))) == Counter()


def test_full_pipeline_retains_most_of_realistic_corpus(spark, medium_dir):
    first_chunks = row_multiset(
        corpus_pipeline.run(spark, medium_dir).filter("piece = 0"), "doc_id"
    )
    assert set(first_chunks.values()) == {1}
    assert (
        0.7
        < len(first_chunks)
        / spark.read.parquet(f"{medium_dir}/documents.parquet").count()
        < 0.9
    )

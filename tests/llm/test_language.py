from collections import Counter

import numpy as np
from pyspark.sql.functions import col, upper, when

from serieslake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from serieslake.llm.queries import language_predictions
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    read_rows,
    table,
    unchanged_columns,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "doc_id long, text string, lang string"
# Eleven synthetic languages, so the language bitmask needs more than one byte.
SYNTHETIC_LANGUAGES = {
    code: (f"{code[0]}a", f"{code[1]}o", "e")
    for code in "bm cn dp fq gr hs jt kv жд λφ 漢字".split()
}


def make_examples(languages, seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, SYNTHETIC_LANGUAGES[lang]), lang)
        for lang in languages
        for seed in seeds
    ]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out = language_predictions(spark, medium_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        > 0.98 * len(held_out)
        > 150
    )


def test_learns_many_languages_from_sample(spark):
    train_df = table(
        spark, make_examples(SYNTHETIC_LANGUAGES, range(60), 40), EXAMPLE_SCHEMA
    )
    model = train_language_model(train_df, documents_per_language=20)
    test_df = table(
        spark, make_examples(SYNTHETIC_LANGUAGES, range(100, 110), 6), EXAMPLE_SCHEMA
    ).withColumn("text", upper("text"))
    assert (
        identify_languages(test_df, model)
        .filter("lang_pred != lang OR score < 0.4")
        .isEmpty()
    )


def test_prediction_is_robust_to_saturated_filters(spark):
    model = train_language_model(
        table(spark, make_examples(["bm", "cn"], range(20), 40), EXAMPLE_SCHEMA)
    )
    noise = np.random.default_rng(1).random(model.filters.shape) < 0.8
    saturated_model = LanguageModel(model.languages, model.filters | noise)
    mixed_text = f"{generate_text(1, 300, SYNTHETIC_LANGUAGES['cn'])} {generate_text(2, 300, tuple('fghjklpqrstuvwxyz'))}"
    prediction = identify_languages(
        table(spark, [(1, mixed_text, None)], EXAMPLE_SCHEMA), saturated_model
    ).first()
    assert prediction.lang_pred == "cn"
    assert prediction.score < 0.8**2


def test_handles_edge_cases_and_empty_input(make_documents):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "12 + 3 = 15 🙂 ́")]
    documents = with_conflicting_columns(make_documents(rows)).withColumn(
        "lang", when(col("doc_id") < 7, "xx")
    )
    predictions_df = identify_languages(documents, train_language_model(documents))
    assert row_multiset(
        predictions_df.filter("score BETWEEN 0 AND 1"), "doc_id", "lang_pred"
    ) == Counter(
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    )
    assert unchanged_columns(predictions_df) == set(CONFLICTING_NAMES) - {"SCORE"}

    empty_model = train_language_model(documents.limit(0))
    assert row_multiset(
        identify_languages(documents, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): len(rows)}
    assert identify_languages(documents.limit(0), empty_model).isEmpty()

"""Test that saving and loading a model preserves its predictions. The toxic term "blarg" is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from serieslake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from serieslake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import row_multiset, generate_text, table

EXAMPLES = [
    (n, generate_text(n, 20) + n % 2 * " blarg", ("xx", "yy")[n % 2], n % 2)
    for n in range(60)
]
MODELS = {
    LanguageModel: (train_language_model, identify_languages),
    ToxicityModel: (
        lambda examples: train_toxicity_model(examples, examples),
        score_toxicity,
    ),
}


@pytest.mark.parametrize("taught", [len(EXAMPLES), 0])
@pytest.mark.parametrize("kind", MODELS)
def test_round_trip(spark, tmp_path, kind, taught):
    (train, predict), path = MODELS[kind], str(tmp_path / "model")
    examples = table(
        spark, EXAMPLES, "doc_id long, text string, lang string, toxic int"
    )
    model = train(examples.limit(taught))
    model.save(spark, path)
    assert row_multiset(predict(examples, kind.load(spark, path))) == row_multiset(
        predict(examples, model)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)

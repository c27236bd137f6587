import pytest

from tests.llm.corpora import table


@pytest.fixture
def make_documents(spark):
    """Return a factory that builds a three-partition DataFrame of documents from (doc_id, text) pairs."""
    return lambda rows: table(spark, rows, "doc_id long, text string").repartition(3)

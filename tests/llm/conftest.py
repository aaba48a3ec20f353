"""Small rows that the tests build, odd ones included."""

import pytest

WORDS = [f"word{i}" for i in range(400)]


@pytest.fixture
def table(spark):
    """A document table with a column that operators must ignore, though its name is one of theirs."""

    def make(texts):
        rows = [(i, text, "ignored") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)

    return make

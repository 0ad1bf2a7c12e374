"""Small tables for the corpus operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, numbered from 0, with an extra column of a clashing name."""

    def build(texts):
        rows = [(number, text, "extra") for number, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(2)

    return build

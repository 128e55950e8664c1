"""Small made-up documents for the operators."""

import pytest


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Nulls, empty and blank texts, a very long one, repeated rows, no letters, and
    columns that bear the operators' own names."""
    texts = [None, "", " \n", "word", "the same text again", "the same text again", "12 34!", "long words here " * 20_000]
    rows = [(i if i != 5 else 4, t, None if i == 3 else "en", None if i == 2 else "a", 7.0, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no number", "en", "a", 7.0, "mine")], "doc_id bigint, text string, lang string, source string, Score double, topic string")

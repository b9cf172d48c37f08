import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, features int, mix int"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents from (id, text) pairs, with extra columns whose names operators use too."""

    def make(rows, source=lambda i: "a"):
        return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "x", 1, 2) for i, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd():
    """Made-up texts with null, empty, repeated and very long ones."""
    return [(1, None), (2, ""), (3, "one two three four"), (3, "one two three four"), (None, "five six"), (4, "word " * 60_000), (5, "é" * 3 + "\n\nß ü")]

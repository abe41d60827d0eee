import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents; texts may be NULL."""

    def build(texts, first_id=0, lang="en", source="a"):
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build

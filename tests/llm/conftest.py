import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; doc_id counts from 0, lang may be given per text."""

    def build(texts, langs=None):
        langs = langs or [None] * len(texts)
        rows = [(i, t, g, "s", None if t is None else len(t)) for i, (t, g) in enumerate(zip(texts, langs, strict=True))]
        return spark.createDataFrame(rows, DOCUMENT)

    return build

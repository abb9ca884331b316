import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (text, lang, source) rows, ids from 0."""

    def build(rows):
        rows = [(r, None, None) if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(rows)],
            DOCUMENT,
        )

    return build

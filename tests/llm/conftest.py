import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of made-up texts, with columns whose names the operators use themselves."""
    def make(rows, **constants):
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return df.selectExpr("*", "1L AS n_chars", "'x' AS key", "7 AS size", "'y' AS score", "0 AS component")
    return make


#: Made-up documents with nulls in every column, empty texts, ties and repeated rows.
ODD_ROWS = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", "a"), (3, " \n\t", "en", "a"),
            (None, "One two three four", "en", None), (5, "one Two three four", None, "b"),
            (6, "one\ntwo\none\nÄpfel äpfel", "de", "b"), (7, "word " * 20_000, "en", "b")]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_ROWS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)

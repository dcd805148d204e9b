import pytest

TEXTS = "doc_id bigint, text string, lang string, source string, spans string, size string, id string, kept string"


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: null, empty, blank, repeated and very long texts, null labels, clashing column names."""
    long = "the cat sat on the mat again and again " * 4000
    rows = [
        (1, None, "en", "a", "x", "x", "x", "x"),
        (2, "", "en", "a", "x", "x", "x", "x"),
        (3, " \t\n ", None, None, "x", "x", "x", "x"),
        (4, "one two", "en", "b", "x", "x", "x", "x"),
        (5, "one two", "de", "b", "x", "x", "x", "x"),
        (6, long, "en", "a", "x", "x", "x", "x"),
        (7, long + "end", None, "c", "x", "x", "x", "x"),
        (8, "12 34 é\U0001f600 !!", "en", "\U0001f600", "x", "x", "x", "x"),
        (9, "a" * 100_000, "en", None, "x", "x", "x", "x"),
    ]
    return spark.createDataFrame(rows, TEXTS)


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.limit(0)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").collect()}

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, word string, member long, at int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, one very long text and unbroken run, repeats, and columns that clash."""
    plain = "the quick brown fox jumps over the lazy dog and runs far away from all of them today"
    texts = [None, "", " \n\t ", "one", plain, plain, plain.upper(), plain + " again", "word " * 30_000, "x" * 5_000,
             "der schnelle braune Fuchs springt über den faulen Hund", "1234 !!! ???", "日本語 😀 text"]
    rows = [(i, t, None if i % 3 == 0 else "en" if i % 2 else "de", None, None, 1.0, "word", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)

import pytest

#: Rows made up for these tests: nulls, empty and wordless texts, repeated rows, and columns with clashing names.
ODD = [(1, None, None, None, 0, "x"), (2, "", "en", "a", 0, "x"), (3, " \n\t ", "en", None, 4, None), (4, "one", "en", "a", 3, "x"),
       (4, "one", "en", "a", 3, "x"), (5, "word " * 3000, "en", "a", 15000, "y"), (6, "Écoute, le café est là 😀", "fr", "b", 24, "z"),
       (7, "mail me@site.org or +49 30 1234567 now", "xx-unknown", "b", 38, "z")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)

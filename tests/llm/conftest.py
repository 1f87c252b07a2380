import pytest

#: Made-up documents with the odd cases that every operator has to bear:
#: nulls in each column, empty, blank and very long texts, and repeated rows.
ODD = [
    (1, "The cat sat on the mat and looked at the old red door of the house.", "en", "a", 67),
    (2, "The cat sat on the mat and looked at the old red door of the house.", "en", "a", 67),
    (2, "The cat sat on the mat and looked at the old red door of the house.", "en", "a", 67),
    (3, None, None, None, None),
    (4, "", "en", "b", 0),
    (5, " \t\n", "en", "b", 3),
    (6, "word " * 40_000, "en", "b", 200_000),
    (7, "x" * 30_000, "en", None, 30_000),
    (None, "Ein Text ohne Nummer <|endoftext|> \U0001f600 日本語\u00a0ß", "de", "c", 40),
    (8, "Don't stop:  it's 2027!\r\n\x1c\x85 end", "en", "c", 33),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

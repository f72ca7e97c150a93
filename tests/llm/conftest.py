import pytest

SCHEMA = "doc_id long, text string, lang string, id long, start long, leaf string, fp string, key int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, repeated rows, and columns named like the operators' own."""
    long = " ".join(f"word{i % 977} and" for i in range(30_000))
    rows = [
        (1, "one two three four"),
        (1, "one two three four"),
        (1, "another text with the same id"),
        (None, "a text without an id"),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \n\t \n"),
        (5, long),
        (6, long + " end"),
        (7, "naïve Ünïcode \U0001f600 text\r\nwith lines\n\n"),
    ]
    return spark.createDataFrame([(i, t, None, 0, 0, "x", "y", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

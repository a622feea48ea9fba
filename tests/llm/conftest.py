"""Small document tables that the tests build."""

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # extra columns with names that operators may use themselves
    T.StructField("row", T.StringType()), T.StructField("version", T.IntegerType()), T.StructField("kept_id", T.LongType()),
])


def words(start: int, n: int) -> str:
    """Made-up words that no other call with other numbers shares."""
    return " ".join(f"w{start}x{i}" for i in range(n))


@pytest.fixture
def table(spark):
    def build(rows):
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or ""), "r", 1, 7) for i, t, lang, source in rows], SCHEMA
        )

    return build


@pytest.fixture
def odd_rows():
    """NULLs in every column, empty and blank texts, a very long text, and repeated rows."""
    return [
        (1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None), (4, "one", "en", "a"), (4, "one", "en", "a"),
        (None, words(1, 60), None, None), (5, words(2, 40_000), "de", "b"), (2**60 + 1, "é ß 漢字 😀 '", "de", "b"),
    ]

import pytest
from pyspark.sql import types as T

#: The columns of the documents table, and a column whose name operators use for themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, n_words bigint, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a documents table with nulls and clashing extra columns."""

    def make(texts, sources=None, ids=None):
        rows = [
            (ids[i] if ids else i, text, None, sources[i] if sources else None, None, "x", 7, None)
            for i, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, T._parse_datatype_string(SCHEMA)).repartition(3)

    return make

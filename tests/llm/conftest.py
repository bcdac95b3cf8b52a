import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeats, ties, a very long text and clashing column names."""
    rows = [(1, None, "x"), (2, "", None), (3, "One two three four five six.", "x"),
            (3, "One two three four five six.", "x"), (3, "one two three", "y"), (None, "No id here, only text.", None),
            (5, " \n\t ", "y"), (6, "word " * 60_000, "x"), (7, "é ß 日本語 😀 <|endoftext|>", "y"), (None, None, None)]
    extra = ["tokens", "kept", "quality", "ratio", "n", "s", "fingerprint", "root", "row", "first"]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("lang", T.StringType()),
                           *(T.StructField(name, T.StringType()) for name in extra)])
    return spark.createDataFrame([(*r, r[2], *extra) for r in rows], schema)

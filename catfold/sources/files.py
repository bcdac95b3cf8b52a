"""Corpus files exchanged with other tools: CSV with a header and a leading row index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quoting that round-trips commas, quotes, newlines and surrounding spaces. Spark trims
# field whitespace on write by default, which would change texts; it is turned off here.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write a corpus as CSV; array columns should be turned into JSON text first."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_corpus_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a corpus CSV with a declared schema; an empty field reads back as NULL. A JSON
    list column can be parsed with ``from_json(col, 'array<string>')``."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)

"""Token ids and attention masks for neural models, built with Spark expressions.

A word's id is a hash of the word, so ids need no vocabulary, no pass over the corpus and no
shuffle, a rare word keeps an id of its own, and a later run gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catfold.functions.text import WHITESPACE, strip_whitespace

PAD, CLS, SEP = 0, 2, 3
FIRST_WORD_ID = 4


def words(c: str) -> F.Column:
    x = F.lower(strip_whitespace(F.coalesce(F.col(c), F.lit(""))))
    return F.when(x == "", F.array().cast("array<string>")).otherwise(F.split(x, f"[{WHITESPACE}]+"))


def encode(df: DataFrame, text_col: str, max_length: int = 128, word_ids: int = 1 << 20) -> DataFrame:
    """``df`` with ``input_ids``, ``attention_mask`` and ``n_tokens``: start marker, one of
    ``word_ids`` ids per word, end marker, cut to ``max_length`` and padded to it."""
    ids = F.transform(F.slice(words(text_col), 1, max_length - 2),
                      lambda w: (F.pmod(F.xxhash64(w), F.lit(word_ids)) + FIRST_WORD_ID).cast("int"))
    marked = df.withColumn("_ids", F.concat(F.array(F.lit(CLS)), ids, F.array(F.lit(SEP))))
    padding = F.lit(max_length) - F.size("_ids")
    return marked.select(
        *df.columns, F.concat("_ids", F.array_repeat(F.lit(PAD), padding)).alias("input_ids"),
        F.concat(F.transform("_ids", lambda _: F.lit(1)), F.array_repeat(F.lit(0), padding)).alias("attention_mask"),
        F.size("_ids").alias("n_tokens"))

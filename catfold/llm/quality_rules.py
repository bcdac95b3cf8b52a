"""Quality rules for documents: counts of words and repetition, and an n-gram likelihood ratio.

The rules compare two multinomial models over hashed n-grams: one of trusted texts, one of the
whole corpus. A text's log-likelihood ratio, divided by its number of n-grams, tells how much
likelier it is among trusted texts. Every document is held against the same fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.llm import measures, spans
from catfold.llm.joins import free_prefix
from catfold.sources.tables import table_path

MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Mean log-likelihood ratio below which a text is rejected. Ordinary texts lie around 0.
MIN_RATIO = -0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measured(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, word_at = spans.spaced_words(data, offsets)
    points = (data & 0xC0) != 0x80
    return [np.diff(word_at), measures.sums(points & ~spans.ASCII_GAP[data], offsets),
            measures.sums(measures.SYMBOLS[data], offsets), measures.repeated_lines(data, offsets),
            measures.repeated_words(data, starts, ends, word_at)]


def rule_measures(text: Column, weights: np.ndarray) -> Column:
    """Struct of the counts in ``MEASURES`` and ``ratio``, the mean n-gram weight of the text."""
    @F.arrow_udf(f"struct<{', '.join(f'{m}: long' for m in MEASURES)}, ratio: double>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [[*_measured(data, offsets), measures.gram_weight(data, offsets, weights)]
                 for data, offsets in spans.blocks(texts)]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES) + [np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*MEASURES, "ratio"])

    return measure(text)


def target_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket between trusted texts and all of ``docs``.

    ``trusted`` has the ``doc_id`` of texts known to be good. All of them stand for the target,
    and the corpus side counts every document.
    Without trusted texts all weights are 0, so the ratio rejects nothing.
    """
    chosen = trusted.select("doc_id").dropna().distinct().withColumn("_trusted", F.lit(True))
    # Trusted ids grow with the corpus, so they are never broadcast.
    marked = docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left")
    target, corpus = measures.count_grams(marked.withColumn("_all", F.lit(True)), ["_trusted", "_all"])
    return measures.log_ratio(target, corpus) if target.any() else np.zeros(measures.BUCKETS)


def apply_rules(docs: DataFrame, weights: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the measures, ``ratio``, ``base_failed`` and ``kept``; no row is dropped.

    A text fails the base rules with fewer than 10 words, or if more than 20 % of its words lie
    in runs of five that occur again. Null or empty texts have no words, and so fail. Columns of
    the same names are replaced.
    """
    found = rule_measures(F.col("text"), weights)
    names = [*MEASURES, "ratio"]
    docs = docs.drop(*names, "base_failed", "kept")
    own = f"{free_prefix(docs)}measures"
    measured = docs.withColumn(own, found)
    return (measured.select("*", *(F.col(f"{own}.{n}").alias(n) for n in names)).drop(own)
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of documents that reviewers labelled as good and not toxic."""
    return spark.read.parquet(table_path(root, "labels")).where("quality = 1 and coalesce(toxic, 0) = 0")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for every document, to tune and audit filtering."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    weights = target_weights(docs, trusted_documents(spark, root))
    return apply_rules(docs, weights).drop("text")

"""Turns raw documents into token ids for training, stage by stage.

Every stage is a function of (spark, docs, root): ``docs`` are the documents that the stage before
kept, and ``root`` is the folder of the source tables. Each result is written before the next
stage reads it, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from catfold.llm import byte_bpe, decontamination, quality_classifier, quality_rules, simhash
from catfold.session import run_dir
from catfold.sources.tables import table_path


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves, or don't read like trusted ones."""
    weights = quality_rules.target_weights(docs, quality_rules.trusted_documents(spark, root))
    return quality_rules.apply_rules(docs, weights).where("kept").select(*docs.columns)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts that the classifier and their sites speak against. It learns from labelled
    source documents, since the rules leave hardly any bad ones."""
    source = spark.read.parquet(table_path(root, "documents"))
    model = quality_classifier.fit_text_model(source, spark.read.parquet(table_path(root, "labels")))
    return quality_classifier.classify(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold benchmark items, edited or not."""
    return decontamination.without_benchmark_copies(docs, spark.read.parquet(table_path(root, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document that is left. They are decoded as they are made, and a
    text that doesn't come back ends the run, since the text is dropped here."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return byte_bpe.encode_verified(docs.select("doc_id", "source", "text"), ranks)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents under ``root``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

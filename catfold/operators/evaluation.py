"""Classifier evaluation as aggregates: accuracy, confusion counts, per-class metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_by(df: DataFrame, keys: Sequence[str], truth: str, prediction: str) -> DataFrame:
    """Per key: n rows, correct rows and their share."""
    hit = (F.col(truth) == F.col(prediction))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def accuracy(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    return df.agg(F.avg((F.col(truth) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    return df.groupBy(truth, prediction).agg(F.count(F.lit(1)).alias("n"))


def per_class(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Support, predicted, hits, recall and precision for every class seen on either side.

    Each row contributes one count to its true class and one to its predicted class, so a
    single aggregation over the two sides gives all three counts.
    """
    sides = df.select(
        F.explode(F.array(
            F.struct(F.col(truth).alias("label"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                     (F.col(truth) == F.col(prediction)).cast("int").alias("h")),
            F.struct(F.col(prediction).alias("label"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                     F.lit(0).alias("h")),
        )).alias("x")).select("x.*")
    agg = sides.groupBy("label").agg(
        F.sum("s").cast("bigint").alias("support"), F.sum("p").cast("bigint").alias("predicted"),
        F.sum("h").cast("bigint").alias("hits"))
    return agg.select(
        "label", "support", "predicted", "hits",
        F.when(F.col("support") > 0, F.col("hits") / F.col("support")).alias("recall"),
        F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).alias("precision"))

"""Stored model outputs: choose one score row per post and model, derive probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catfold.functions.labels import decode_label
from catfold.functions.scores import average_logits, softmax, top_index
from catfold.operators.dedupe import keep_first
from catfold.taxonomy import Taxonomy


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """One row per (media_id, model_nm) among rows with logits: latest scored_at, then the
    smallest top index, then the smallest logits element by element."""
    scored = (model_scores.where(F.col("logits").isNotNull())
              .select("media_id", "model_nm", "acnt_id", "logits", "scored_at",
                      top_index("logits").alias("top_label_idx")))
    return keep_first(scored, ["media_id", "model_nm"],
                      [F.desc("scored_at"), F.asc("top_label_idx"), F.asc("logits")])


def post_labels(model_scores: DataFrame, taxonomy: Taxonomy, model_nm: str) -> DataFrame:
    """Per post the top label (media_id, top_label) of the same score row that
    ``post_predictions`` picks. The label is found where the scores are read, so no logits are
    shuffled and each task sends one small row per post."""
    best = F.max(F.struct("scored_at", "_place"))
    return (model_scores.where((F.col("model_nm") == model_nm) & F.col("logits").isNotNull())
            .select("media_id", "scored_at", (-top_index("logits")).alias("_place"))
            .groupBy("media_id").agg((-best["_place"]).alias("_index"))
            .select("media_id", decode_label("_index", taxonomy.labels).alias("top_label")))


def post_predictions(model_scores: DataFrame, taxonomy: Taxonomy,
                     model_nm: str | None = None) -> DataFrame:
    """Per post and model: probabilities, top index, top label and its probability."""
    src = model_scores if model_nm is None else model_scores.where(F.col("model_nm") == model_nm)
    chosen = latest_scores(src)
    with_probs = chosen.select(
        "media_id", "model_nm", "acnt_id", softmax("logits").alias("probabilities"), "top_label_idx",
        decode_label("top_label_idx", taxonomy.labels).alias("top_label"))
    return with_probs.withColumn("top_prob", F.get("probabilities", F.col("top_label_idx")))


def ensemble_predictions(model_scores: DataFrame, taxonomy: Taxonomy,
                         first: str = "three_field", second: str = "caption_only") -> DataFrame:
    """Soft voting: the mean of two models' chosen logits, then its argmax and probability."""
    chosen = latest_scores(model_scores.where(F.col("model_nm").isin(first, second)))
    a = chosen.where(F.col("model_nm") == first).select("media_id", F.col("logits").alias("a"))
    b = chosen.where(F.col("model_nm") == second).select("media_id", F.col("logits").alias("b"))
    avg = a.join(b, "media_id").select("media_id", average_logits("a", "b").alias("avg_logits"))
    ranked = avg.withColumn("top_label_idx", top_index("avg_logits"))
    return ranked.select(
        "media_id", "avg_logits", "top_label_idx",
        decode_label("top_label_idx", taxonomy.labels).alias("top_label"),
        F.get(softmax("avg_logits"), F.col("top_label_idx")).alias("top_prob"),
    )


def probability_columns(predictions: DataFrame, n_classes: int, prefix: str = "prob_") -> DataFrame:
    """One column per class id holding that class's probability."""
    return predictions.select(
        "media_id", *[F.get("probabilities", i).alias(f"{prefix}{i}") for i in range(n_classes)])

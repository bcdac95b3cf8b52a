"""Jobs over stored model outputs: predictions, ensembles and accuracy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.operators import evaluation as ev
from catfold.operators.predictions import ensemble_predictions as _ensemble
from catfold.operators.predictions import post_predictions as _post_predictions
from catfold.operators.predictions import probability_columns
from catfold.plans.corpus import reviewed_labels
from catfold.sources.tables import read_table, read_taxonomy


def post_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per post and model: probabilities, top label index, top label and its probability."""
    return _post_predictions(read_table(spark, root, "model_scores"), read_taxonomy(spark, root))


def ensemble_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Soft-voting ensemble of the three-field and caption-only models per post."""
    return _ensemble(read_table(spark, root, "model_scores"), read_taxonomy(spark, root))


def probability_wide(spark: SparkSession, root: str) -> DataFrame:
    """The three-field model's class probabilities, one column per class id."""
    tax = read_taxonomy(spark, root)
    preds = _post_predictions(read_table(spark, root, "model_scores"), tax, "three_field")
    return probability_columns(preds, len(tax))


def _reviewed_in_taxonomy(spark: SparkSession, root: str):
    tax = read_taxonomy(spark, root)
    reviewed = reviewed_labels(spark, root).where(F.col("reviewed_label").isin(list(tax.labels)))
    return tax, reviewed.select("media_id", "reviewed_label")


def held_out_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each stored model's top label against the reviewed labels."""
    tax, reviewed = _reviewed_in_taxonomy(spark, root)
    preds = _post_predictions(read_table(spark, root, "model_scores"), tax)
    joined = reviewed.join(preds.select("media_id", "model_nm", "top_label"), "media_id")
    return ev.accuracy_by(joined, ["model_nm"], "reviewed_label", "top_label")


def ensemble_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of both models and their ensemble on posts that all three score."""
    tax, reviewed = _reviewed_in_taxonomy(spark, root)
    scores = read_table(spark, root, "model_scores")
    preds = _post_predictions(scores, tax).select("media_id", "model_nm", "top_label")
    ens = _ensemble(scores, tax).select("media_id", F.lit("ensemble").alias("model_nm"), "top_label")
    # Every post in the ensemble has both model predictions, so the three share one post set.
    both = reviewed.join(ens.select("media_id"), "media_id")
    rows = both.join(preds.unionByName(ens), "media_id")
    return ev.accuracy_by(rows, ["model_nm"], "reviewed_label", "top_label").select(
        F.col("model_nm").alias("model"), "n", "correct", "accuracy")


def _three_field_pairs(spark: SparkSession, root: str) -> DataFrame:
    tax, reviewed = _reviewed_in_taxonomy(spark, root)
    preds = _post_predictions(read_table(spark, root, "model_scores"), tax, "three_field")
    return reviewed.join(preds.select("media_id", F.col("top_label").alias("predicted_label")),
                         "media_id")


def label_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of reviewed label against the three-field model's predicted label."""
    return ev.confusion(_three_field_pairs(spark, root), "reviewed_label", "predicted_label")


def per_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Support, predictions, hits, recall and precision per class of the three-field model."""
    return ev.per_class(_three_field_pairs(spark, root), "reviewed_label", "predicted_label")

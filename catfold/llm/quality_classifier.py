"""Quality of documents from their text and from the company they keep.

A text classifier gives each document a probability of being good. Those probabilities are added
up by site and by section of a site, and each level's mean is shrunk towards the level above:
a section towards its site, a site towards the corpus. How strongly follows from how much the
sites really differ (empirical Bayes), so a site with few documents says little and one with many
says a lot. A document's own verdict is its text's odds, moved by the odds of the rest of its section.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.llm import measures, spans
from catfold.llm.joins import free_prefix
from catfold.session import run_dir
from catfold.sources.tables import table_path

#: Labelled documents used for fitting, at most.
LABELLED_DOCUMENTS = 20_000
MIN_PROBABILITY = 0.5
#: Bounds of a text's probability, and of the number of documents a prior counts for.
MARGIN, MIN_PRIOR, MAX_PRIOR = 1e-4, 2.0, 1000.0
#: Column holding the site, and the one holding the section within it.
HOST, PATH = "source", "lang"


@dataclass(frozen=True)
class TextModel:
    """Weights of n-gram buckets, and a logistic model over a few features of the text."""

    grams: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -10, 10)
        odds = np.column_stack([np.ones(len(features)), scaled]) @ self.weights
        return np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), MARGIN, 1 - MARGIN)


def text_features(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """n-gram evidence, shares of repeated words, capitals and symbols, and word length."""
    starts, ends, word_at = spans.spaced_words(data, offsets)
    words = np.maximum(np.diff(word_at), 1)
    size = np.maximum(np.diff(offsets), 1)
    capitals = (data >= ord("A")) & (data <= ord("Z"))
    return np.column_stack([
        measures.gram_weight(data, offsets, grams),
        measures.repeated_words(data, starts, ends, word_at) / words,
        measures.sums(capitals, offsets) / size,
        measures.sums(measures.SYMBOLS[data], offsets) / size,
        np.log1p(np.diff(word_at))])


def _features(text: Column, grams: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [text_features(data, offsets, grams) for data, offsets in spans.blocks(texts)]
        flat = np.concatenate([*rows, np.zeros((0, 5))])
        return pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), 5).cast(pa.list_(pa.float64()))

    return features(text)


def _fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for a logistic model with a small penalty on its weights."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9),
                               x.T @ (good - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_text_model(docs: DataFrame, labels: DataFrame, max_labelled: int = LABELLED_DOCUMENTS) -> TextModel | None:
    """Fits the text classifier on up to ``max_labelled`` labelled documents (doc_id, quality),
    picked by a hash of the id. One half gives the n-gram weights, the other the logistic model.
    None if the labels don't hold both good and bad documents."""
    chosen = (labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
              .withColumn("_half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    path = run_dir(docs.sparkSession, "labelled_documents")
    sample.write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    halves = sample.withColumns({"_good": F.expr("_half = 0 and quality = 1"), "_bad": F.expr("_half = 0 and quality = 0")})
    good, bad = measures.count_grams(halves, ["_good", "_bad"])
    grams = measures.log_ratio(good, bad)
    rows = (sample.where("_half = 1").select(F.col("quality").cast("double").alias("good"),
                                             _features(F.col("text"), grams).alias("features")).toPandas())
    if not (good.any() and bad.any() and rows["good"].nunique() == 2):
        return None
    features = np.stack(rows["features"].to_numpy())
    mean, scale = features.mean(0), features.std(0) + 1e-6
    weights = _fit_logistic(np.clip((features - mean) / scale, -10, 10), rows["good"].to_numpy())
    return TextModel(grams, mean, scale, weights)


def text_quality(text: Column, model: TextModel | None) -> Column:
    """Probability that a text is good, by its own words; 1 - ``MARGIN`` without a model."""
    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        parts = [model.probabilities(text_features(data, offsets, model.grams)) for data, offsets in spans.blocks(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return F.lit(1 - MARGIN) if model is None else F.coalesce(quality(text), F.lit(0.5))


def _odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _prior_strength(groups: DataFrame, overall: float) -> float:
    """How many documents the level above counts for, from the spread of the groups' means
    beyond what chance gives (method of moments)."""
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - overall, 2)).alias("spread"),
        F.sum("n").alias("n"), F.sum(F.pow("n", 2) / 1.0).alias("n2"), F.count("*").alias("k")).first()
    if not row["n"] or row["k"] < 2:
        return MAX_PRIOR
    chance = overall * (1 - overall)
    between = (row["spread"] - (row["k"] - 1) * chance) / max(row["n"] - row["n2"] / row["n"], 1e-9)
    return float(min(max(chance / between - 1, MIN_PRIOR), MAX_PRIOR)) if between > 0 else MAX_PRIOR


def site_evidence(docs: DataFrame, host: str = HOST, path: str = PATH) -> tuple[DataFrame, float, float, float]:
    """Sums of ``_quality`` per section and site, the corpus mean, and both priors' strengths.

    One row per section, from map-side sums; a null site or section is a group of its own. The
    table is written first, so Spark broadcasts it only if it is small.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "site_evidence")
    (docs.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path"))
     .agg(F.count("*").alias("n"), F.sum("_quality").alias("s")).write.parquet(f"{folder}/paths"))
    paths = spark.read.parquet(f"{folder}/paths")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = paths.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    overall = total["s"] / total["n"] if total["n"] else 0.5
    (paths.alias("p").join(hosts.alias("h"), F.expr("p._host <=> h._host"))
     .select("p._host", "p._path", F.col("p.n").alias("_path_n"), F.col("p.s").alias("_path_s"),
             F.col("h.n").alias("_host_n"), F.col("h.s").alias("_host_s")).write.parquet(f"{folder}/joined"))
    return (spark.read.parquet(f"{folder}/joined"), overall,
            _prior_strength(hosts, overall), _prior_strength(paths, overall))


def classify(docs: DataFrame, model: TextModel | None, host: str = HOST, path: str = PATH,
             min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with ``text_quality``, ``site_quality``, ``quality`` and ``kept``; no row is dropped.

    ``site_quality`` is the shrunk mean of the other documents of the same section, so no
    document speaks for itself twice. Null and empty texts are judged like any other text.
    Columns of the same names are replaced.
    """
    docs = docs.drop("text_quality", "site_quality", "quality", "kept")
    own = free_prefix(docs)
    here = F.col(f"{own}quality")
    # The texts are read for the sites and again for the result: cheaper than a second copy of them.
    scored = docs.withColumn(f"{own}quality", text_quality(F.col("text"), model))
    sites, overall, host_prior, path_prior = site_evidence(
        scored.select(F.col(host).alias("host"), F.col(path).alias("path"), here.alias("_quality")), "host", "path")
    sites = sites.toDF(*(own + c.lstrip("_") for c in sites.columns))
    others = lambda level, prior, above: (F.col(f"{own}{level}_s") - here + prior * above) / (F.col(f"{own}{level}_n") - 1 + prior)
    host_mean = others("host", host_prior, F.lit(overall))
    site = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), others("path", path_prior, host_mean)))
    joined = scored.join(sites, F.col(host).eqNullSafe(F.col(f"{own}host")) & F.col(path).eqNullSafe(F.col(f"{own}path")))
    base = min(max(overall, MARGIN), 1 - MARGIN)
    odds = _odds(here) + _odds(F.col("site_quality")) - float(np.log(base / (1 - base)))
    return (joined.withColumn("site_quality", site).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select(*docs.columns, here.alias("text_quality"), "site_quality", "quality",
                    (F.col("quality") >= min_probability).alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text and its source, to filter a training corpus."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", HOST, PATH, "text")
    model = fit_text_model(docs, spark.read.parquet(table_path(root, "labels")))
    return classify(docs, model).drop("text")

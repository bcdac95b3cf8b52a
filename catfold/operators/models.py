"""Text classifiers on Spark ML: feature pipelines, training, scoring, persistence.

Training and scoring are distributed (MLlib); only the fitted model, whose size is set by
the feature space and the number of classes, lives on the driver. A saved bundle keeps the
pipeline and the ordered class labels side by side so a reloaded model decodes the same.
"""

from __future__ import annotations

import json

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from catfold.functions.labels import decode_label
from catfold.functions.scores import softmax, top_index
from catfold.functions.text import WHITESPACE
from catfold.sources.fs import read_text, write_text

FEATURES = "features"
LABEL = "label"


@dataclass(frozen=True)
class Learner:
    """A named classifier setting: the estimator family and its parameters."""

    name: str
    kind: str = "naive_bayes"
    smoothing: float = 1.0
    reg_param: float = 0.0
    max_iter: int = 50
    num_features: int = 1 << 16
    bigrams: bool = True

    def estimator(self, label_col: str = LABEL):
        if self.kind == "naive_bayes":
            return NaiveBayes(featuresCol=FEATURES, labelCol=label_col, smoothing=self.smoothing,
                              modelType="multinomial")
        if self.kind == "logistic":
            return LogisticRegression(featuresCol=FEATURES, labelCol=label_col,
                                      regParam=self.reg_param, maxIter=self.max_iter,
                                      family="multinomial")
        raise ValueError(f"unknown learner kind {self.kind}")


DEFAULT_LEARNER = Learner("naive_bayes")


def feature_stages(text_col: str, learner: Learner) -> list:
    """Lower-cased whitespace tokens (and adjacent-word bigrams) hashed into term counts.

    Tokens and bigrams come from one SQL stage; hashing needs no vocabulary pass, so the
    features are computed map-side in one step on any partition.
    """
    tokens = (f"filter(split(lower(coalesce(`{text_col}`, '')), r'[{WHITESPACE}]+'), "
              f"t -> t != '')")
    terms = "_tokens"
    if learner.bigrams:
        terms = ("concat(_tokens, CASE WHEN size(_tokens) > 1 THEN transform(sequence(1, size(_tokens) - 1), "
                 "i -> concat(_tokens[i - 1], ' ', _tokens[i])) ELSE array() END)")
    sql = SQLTransformer(statement=f"SELECT *, {terms} AS _terms FROM (SELECT *, {tokens} AS _tokens FROM __THIS__)")
    stages = [sql, HashingTF(inputCol="_terms", outputCol="_tf" if learner.kind == "logistic" else FEATURES,
                             numFeatures=learner.num_features)]
    if learner.kind == "logistic":
        stages.append(IDF(inputCol="_tf", outputCol=FEATURES))
    return stages


def with_class_count(df: DataFrame, label_col: str, n_classes: int) -> DataFrame:
    """Declare the label as nominal with ``n_classes`` values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": label_col}}
    return df.withColumn(label_col, F.col(label_col).cast("double")).withMetadata(label_col, meta)


class TextClassifier:
    """A fitted pipeline plus the class ids its outputs stand for.

    Spark's estimators number their outputs by the labels seen in training, so the model is
    trained on contiguous indices of the classes present and its raw scores are spread back
    over all ``n_classes`` ids; a class never seen in training scores -inf (probability 0).
    """

    def __init__(self, model: PipelineModel, classes: Sequence[int], n_classes: int):
        self.model = model
        self.classes = tuple(int(c) for c in classes)
        self.n_classes = n_classes

    def logits(self, df: DataFrame, out: str = "logits") -> DataFrame:
        scored = self.model.transform(df).select(*df.columns, vector_to_array("rawPrediction").alias("_raw"))
        pos = {c: i for i, c in enumerate(self.classes)}
        if list(self.classes) == list(range(self.n_classes)):
            return scored.withColumnRenamed("_raw", out)
        raw = F.col("_raw")
        full = F.array(*[raw[pos[c]] if c in pos else F.lit(float("-inf")) for c in range(self.n_classes)])
        return scored.select(*df.columns, full.alias(out))


def fit_classifier(train: DataFrame, text_col: str, label_col: str, n_classes: int,
                   learner: Learner = DEFAULT_LEARNER) -> TextClassifier:
    return fit_candidates(train, text_col, label_col, n_classes, [learner])[0]


def fit_candidates(train: DataFrame, text_col: str, label_col: str, n_classes: int,
                   learners: Sequence[Learner]) -> list[TextClassifier]:
    """One classifier per learner; learners with equal features share them."""
    data = train.where(F.col(label_col).isNotNull())
    # One row per class present: bounded by the number of classes.
    present = sorted(r[0] for r in data.select(label_col).distinct().collect())
    index = (F.array_position(F.array(*[F.lit(c) for c in present]), F.col(label_col)) - 1)
    data = with_class_count(data.withColumn("_class_index", index), "_class_index", len(present))
    shared: dict[tuple, tuple[PipelineModel, DataFrame]] = {}
    fitted = []
    for learner in learners:
        kind = (learner.kind, learner.num_features, learner.bigrams)
        if kind not in shared:
            features = Pipeline(stages=feature_stages(text_col, learner)).fit(data)
            rows = features.transform(data).select("_class_index", FEATURES)
            alone = sum((o.kind, o.num_features, o.bigrams) == kind for o in learners) == 1
            shared[kind] = features, rows if alone else rows.checkpoint(eager=True)
        features, rows = shared[kind]
        rows = with_class_count(rows, "_class_index", len(present))
        model = PipelineModel(stages=[*features.stages, learner.estimator("_class_index").fit(rows)])
        fitted.append(TextClassifier(model, present, n_classes))
    return fitted


def logits(model: TextClassifier, df: DataFrame, out: str = "logits") -> DataFrame:
    """Add the model's raw scores per class (margins or log-likelihoods) as array<double>."""
    return model.logits(df, out)


def predict(model: TextClassifier, df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add probabilities (softmax of the raw scores), top index and top label."""
    s = logits(model, df, "_logits")
    probs = softmax("_logits")
    idx = top_index("_logits")
    return s.select(*df.columns, probs.alias("probabilities"), idx.alias("top_label_idx"),
                    decode_label(idx, labels).alias("top_label")).drop("_logits")


class ClassifierBundle:
    """A fitted classifier saved together with its ordered class labels."""

    def __init__(self, model: TextClassifier, labels: Sequence[str], text_col: str):
        self.model = model
        self.labels = tuple(labels)
        self.text_col = text_col

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pipeline under ``model/`` and the taxonomy (labels in id order, the
        classes the model was trained on, the input column) as ``taxonomy.json``."""
        self.model.model.write().save(f"{path}/model")
        meta = {"labels": list(self.labels), "classes": list(self.model.classes),
                "text_col": self.text_col}
        write_text(spark, f"{path}/taxonomy.json", json.dumps(meta, ensure_ascii=False))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierBundle":
        meta = json.loads(read_text(spark, f"{path}/taxonomy.json"))
        model = TextClassifier(PipelineModel.load(f"{path}/model"), meta["classes"], len(meta["labels"]))
        return cls(model, meta["labels"], meta["text_col"])

    def predict(self, df: DataFrame) -> DataFrame:
        return predict(self.model, df, self.labels)


def score_external(df: DataFrame, text_col: str, make_predict_fn, labels: Sequence[str],
                   batch_size: int = 16) -> DataFrame:
    """Score rows with an externally trained model (for example an exported transformer).

    ``make_predict_fn()`` runs once per Python worker and returns ``predict(texts)``, which
    maps a NumPy array of strings to an array of shape (n, len(labels)) holding logits.
    Spark's ``predict_batch_udf`` feeds it Arrow batches of ``batch_size`` rows; the
    probabilities, top index and top label are then computed with JVM expressions.
    """
    udf = predict_batch_udf(make_predict_fn, return_type=ArrayType(DoubleType()),
                            batch_size=batch_size)
    scored = df.withColumn("_logits", udf(F.coalesce(F.col(text_col), F.lit(""))))
    with_probs = scored.withColumn("probabilities", softmax("_logits")).withColumn(
        "top_label_idx", top_index("_logits"))
    return with_probs.withColumn("top_label", decode_label("top_label_idx", labels)).drop("_logits")

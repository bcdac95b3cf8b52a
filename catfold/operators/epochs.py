"""A softmax classifier trained epoch by epoch, whose state can be measured and kept after each.

In an epoch every task runs stochastic gradient descent over its own rows from the same state;
the tasks' changes are then averaged into the next state. Only the state, whose size is set by
the hashed features and the classes, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catfold.operators.models import FEATURES, Learner, TextClassifier, feature_stages

TERMS = Learner("hashed_terms", num_features=1 << 15)
UNIT = "_unit_features"
#: Rows that one task learns from in an epoch. It depends on nothing but the number of rows, so
#: that a repeated run gives the same states.
TASK_ROWS = 100_000
#: Changes are added up as whole multiples of this, so their order doesn't matter.
STEP = 2.0 ** -32


class EpochTrainer:
    """Learns ``label_col`` (0 to ``n_classes`` - 1) from ``text_col``; ``key`` orders the rows."""

    def __init__(self, train: DataFrame, text_col: str, label_col: str, key: str, n_classes: int,
                 rate: float = 2.0):
        self.n_classes, self.rate, self.epoch = n_classes, rate, 0
        self.stages = [*feature_stages(text_col, TERMS), Normalizer(inputCol=FEATURES, outputCol=UNIT)]
        rows = PipelineModel(self.stages).transform(train).select(
            F.col(label_col).cast("int").alias("label"), UNIT, F.xxhash64(key).alias("place"), F.col(key).alias("key"))
        tasks = 1 + train.count() // TASK_ROWS
        self.rows = (rows.repartition(tasks, "place").sortWithinPartitions("place", "key")
                     .select("label", UNIT).checkpoint(eager=True))
        # One row per hashed term, and a last one for the intercepts.
        self.state = np.zeros((TERMS.num_features + 1, n_classes))

    def run_epoch(self) -> TextClassifier:
        """Passes once over all rows and returns the new state as a classifier."""
        self.epoch += 1
        spark = self.rows.sparkSession
        state = spark.sparkContext.broadcast(self.state)
        rate = self.rate / self.epoch

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _descend(batches, state.value, rate)

        changes = self.rows.mapInArrow(learn, "term int, change array<long>")
        # A term is averaged over the tasks that met it: one that is rare learns as fast as others.
        merged = changes.groupBy("term").agg(F.count("*").alias("tasks"), *[
            F.sum(F.col("change")[c]).alias(f"c{c}") for c in range(self.n_classes)]).toPandas()
        change = merged[[f"c{c}" for c in range(self.n_classes)]].to_numpy(float) * STEP
        self.state[merged["term"]] += change / merged[["tasks"]].to_numpy()
        state.unpersist()
        return self._classifier()

    def _classifier(self) -> TextClassifier:
        context = self.rows.sparkSession.sparkContext
        weights = DenseMatrix(self.n_classes, TERMS.num_features, self.state[:-1].ravel())
        # Python has no constructor for a model with given coefficients.
        model = LogisticRegressionModel(context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
            f"epoch_{self.epoch}", _py2java(context, weights), _py2java(context, DenseVector(self.state[-1])), self.n_classes, True))
        return TextClassifier(PipelineModel([*self.stages, model.setFeaturesCol(UNIT)]), range(self.n_classes), self.n_classes)


def _descend(batches: Iterator[pa.RecordBatch], start: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    """One pass of gradient descent on the cross-entropy; yields the change of every term met."""
    state = start.copy()
    met = np.zeros(len(state), bool)
    for batch in batches:
        vectors = batch.column(1)
        terms, values = vectors.field("indices"), vectors.field("values")
        for label, at, x in zip(batch.column(0).to_pylist(), terms, values):
            at = np.append(at.values.to_numpy(), len(state) - 1)
            x = np.append(x.values.to_numpy(), 1.0)
            scores = x @ state[at]
            slope = np.exp(scores - scores.max())
            slope /= slope.sum()
            slope[label] -= 1
            state[at] -= rate * np.outer(x, slope)
            met[at] = True
    found = np.flatnonzero(met)
    change = np.rint((state[found] - start[found]) / STEP).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * state.shape[1], change.ravel())],
        ["term", "change"])

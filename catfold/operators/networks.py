"""Neural networks trained elsewhere, as ONNX files, in the place of a Spark classifier."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from catfold.sources.fs import qualified


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class ExternalNetwork:
    """A network with one input, the whole numbers that ``encode`` makes of a text, and one
    output, a logit per class.

    Spark takes the file to every executor once; files used in one session need different names. Each
    text is scored by itself, without padding, so its scores don't depend on its neighbours.
    """

    def __init__(self, path: str, text_col: str, encode: Callable[[str], np.ndarray] = code_points):
        self.path, self.text_col, self.encode = path, text_col, encode

    def logits(self, df: DataFrame, out: str = "logits") -> DataFrame:
        spark = df.sparkSession
        spark.sparkContext.addFile(qualified(spark, self.path))
        name, encode = posixpath.basename(self.path), self.encode

        def load():
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1  # Spark runs one task per core
            network = onnxruntime.InferenceSession(SparkFiles.get(name), options, providers=["CPUExecutionProvider"])
            source = network.get_inputs()[0].name

            def score(texts: np.ndarray) -> np.ndarray:
                return np.stack([network.run(None, {source: encode(text)})[0].ravel().astype(float) for text in texts])

            return score

        score = predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=256)
        return df.withColumn(out, score(F.coalesce(self.text_col, F.lit(""))))

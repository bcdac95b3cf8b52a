"""Score expressions over logit arrays: softmax, argmax, soft voting, multi-hot targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(logits: Column | str) -> Column:
    """exp(x_i) / sum(exp(x)), computed after subtracting the maximum for stability.

    One ``aggregate`` pass: the row maximum is computed once in the initial state, the sum
    of exponentials accumulates, and the finish step divides; O(n) per row. A -inf entry
    (a class a model cannot output) gets probability 0.
    """
    x = _col(logits)
    init = F.struct(F.array_max(x).alias("m"), F.lit(0.0).cast("double").alias("s"))
    return F.aggregate(
        x, init,
        lambda acc, v: F.struct(acc["m"].alias("m"), (acc["s"] + F.exp(v - acc["m"])).alias("s")),
        lambda acc: F.transform(x, lambda v: F.exp(v - acc["m"]) / acc["s"]))


def top_index(scores: Column | str) -> Column:
    """0-based position of the largest value, the first on ties; NULL for NULL or empty."""
    x = _col(scores)
    return (F.array_position(x, F.array_max(x)) - F.lit(1)).cast("int")


def average_logits(a: Column | str, b: Column | str) -> Column:
    """Element-wise mean of two logit vectors (soft voting before softmax)."""
    return F.zip_with(_col(a), _col(b), lambda x, y: (x + y) / F.lit(2.0))


def multi_hot(labels: Column | str, classes: Sequence[str]) -> Column:
    """1.0 at each class position whose label is in ``labels``, else 0.0; NULL counts as []."""
    arr = F.coalesce(_col(labels), F.array().cast("array<string>"))
    return F.array(*[
        F.when(F.array_contains(arr, F.lit(c)), F.lit(1.0)).otherwise(F.lit(0.0)) for c in classes
    ])
